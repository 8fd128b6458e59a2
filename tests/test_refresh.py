"""Stored tables after deliveries against tables built afresh from all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.operators import ingest, refresh as store
from curbside.operators.features import feature_table
from curbside.plans import refresh
from curbside.sources import tables
from tests.sql_check import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(refresh.nightly_refresh(spark, tables_dir), duck(tables_dir), refresh.NIGHTLY_REFRESH_SQL)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_deliveries_in_parts_and_after_a_stop_equal_a_fresh_build(spark, sf_tiny, tmp_path, monkeypatch):
    raw = tables.read_stays(spark, sf_tiny).cache()
    others = tables.read_rules(spark, sf_tiny), tables.read_holiday_table(spark, sf_tiny)
    path, cuts = str(tmp_path), ["2019-01-01", "2020-02-10", "2020-05-20", "2021-01-01"]
    parts = [raw.where((F.col("received_at") >= a) & (F.col("received_at") < b)) for a, b in zip(cuts, cuts[1:])]
    store.refresh(parts[0], path, "0", *others)
    with monkeypatch.context() as m:  # stops before the features
        m.setattr(store, "feature_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(parts[1], path, "1", *others)
    store.refresh(parts[1], path, "1", *others)
    store.refresh(parts[2], path, "2", *others)
    store.refresh(raw.limit(0), path, "3", *others)
    clean = ingest.collapse_deliveries(raw)
    stored = store._stored(spark, path, raw)
    assert _rows(store.clean_stays(stored).select(clean.columns)) == _rows(clean)
    assert _rows(store.read_features(spark, path)) == _rows(feature_table(clean, *others))
    assert stored.where("status = 'quarantine'").agg(F.sum("deliveries")).first()[0] == ingest.quarantine_rows(raw).count()


def test_a_refresh_reads_and_replaces_only_the_days_it_touches(spark, sf_tiny, tmp_path):
    raw = tables.read_stays(spark, sf_tiny)
    others = tables.read_rules(spark, sf_tiny), tables.read_holiday_table(spark, sf_tiny)
    store.refresh(raw, str(tmp_path), "0", *others)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "usage").glob("day=*/*.parquet")}
    one_day = raw.where(F.to_date("arrival_time") == "2020-03-05")
    store.refresh(one_day, str(tmp_path), "1", *others)
    kept = {f for f, t in before.items() if f.exists() and f.stat().st_mtime_ns == t}
    assert {f.parent.name for f in before.keys() - kept} == {"day=2020-03-05"}
    stored = store._stored(spark, str(tmp_path), raw)
    days = store.days_of(stored, "1")
    plan = store.clean_stays(stored, days)._jdf.queryExecution().executedPlan().toString()
    assert len(days) == 1 and "day#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_stays_of_one_delivery_are_not_shuffled_again(spark, sf_tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "ROWS_PER_TASK", 20)  # so days are shared by several tasks
    raw = tables.read_stays(spark, sf_tiny).where(F.to_date("arrival_time").between("2020-03-04", "2020-03-06"))
    twice = raw.union(raw)
    store.add_delivery(twice, str(tmp_path), "0")
    stored = store._stored(spark, str(tmp_path), raw)
    stays = store.clean_stays(stored, store.days_of(stored, "0"))
    assert "Exchange" not in stays._jdf.queryExecution().executedPlan().toString()
    clean = ingest.collapse_deliveries(twice)
    assert _rows(stays.select(clean.columns)) == _rows(clean)
    merged = ingest.validate_and_collapse(store.deal_by_day(raw), "_day", "_part")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_day" in plan and "hashpartitioning(device_id" not in plan
