"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLE_NAMES = ["parking_stays", "bay_shapes", "bay_rules", "holiday_dates", "node_vectors"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), places) for v in value.toArray())
    return value


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql: str, places: int = 6, ordered: bool = False) -> None:
    """Equal column names and equal multisets (or sequences) of rounded rows."""
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, places)
    want_cols = [c[0] for c in con.sql(sql).description]
    assert df.columns == want_cols, (df.columns, want_cols)
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).items())[:5]
    extra = list((g - w).items())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(got)} vs {len(want)})"
