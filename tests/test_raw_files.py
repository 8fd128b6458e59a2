"""From raw CSV files to tables and the dashboard."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside import __main__ as cli
from curbside.operators import geo, usage
from curbside.plans import raw_files
from curbside.sources import tables


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def raw_dir(spark, odd_dir, tmp_path_factory) -> str:
    """The odd tables as raw files, with made-up text that CSV readers like to damage."""
    folder = str(tmp_path_factory.mktemp("raw"))
    stays = tables.read_stays(spark, odd_dir)
    texts = ["", " ", "a,b", 'say "P"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", "é’—", "\ttab ", "#x", "NULL", "\\N", None]
    few = stays.limit(1).withColumn("sign", F.explode(F.array([F.lit(t) for t in texts]))).withColumn("side_name", F.col("sign"))
    tables.write_sessions_csv(stays.union(few.select(stays.columns)), f"{folder}/{tables.STAYS}.csv")
    for name in (tables.SHAPES, tables.RULES):
        tables.export_csv(tables.read_table(spark, odd_dir, name), f"{folder}/{name}.csv")
    dates = tables.read_holiday_table(spark, odd_dir).select(F.coalesce(F.col("holiday").cast("string"), F.lit("")).alias("holiday"))
    tables.export_csv(dates, f"{folder}/{tables.HOLIDAYS}.csv")
    return folder


def test_import_keeps_every_value_and_replaces_tables(spark, odd_dir, raw_dir, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        loaded = raw_files.import_raw_files(spark, raw_dir, "2020-07-01 00:00:00", out)
    assert {r[0] for r in loaded.select("received_at").distinct().collect()} == {dt.datetime(2020, 7, 1)}
    original = tables.read_stays(spark, odd_dir)
    assert [(f.name, f.dataType) for f in loaded.schema] == [(f.name, f.dataType) for f in original.schema]
    assert loaded.count() == original.count() + 14
    assert original.select(tables.STAY_COLUMNS).exceptAll(loaded.select(tables.STAY_COLUMNS)).isEmpty()
    extra = loaded.select(tables.STAY_COLUMNS).exceptAll(original.select(tables.STAY_COLUMNS)).collect()
    want = {"", " ", "a,b", 'say "P"', '"', "back\\slash\\", "two\nlines", "cr\r\nlf", "é’—", "\ttab ", "#x", "NULL", "\\N", None}
    assert {r["sign"] for r in extra} >= want - {None} and all(r["sign"] == r["side_name"] for r in extra if r["sign"] in want - {None})
    for name in (tables.SHAPES, tables.RULES, tables.HOLIDAYS):
        assert _rows(tables.read_table(spark, out, name)) == _rows(tables.read_table(spark, odd_dir, name))


def test_fields_that_cannot_be_read_are_null(spark, tmp_path):
    (tmp_path / "parking_stays.csv").write_text(
        ",".join(tables.STAY_COLUMNS) + "\n" + '7,nonsense,01/31/2020 12:00:05 AM,x,M1,,"",,,,,,,,,,12,1,1\n')
    row = raw_files.raw_stays(spark, str(tmp_path)).first()
    assert (row.device_id, row.arrival_time, row.departure_time, row.duration_minutes) == (7, None, dt.datetime(2020, 1, 31, 0, 0, 5), None)
    assert (row.street_marker, row.sign, row.area_name, row.bay_id, row.vehicle_present) == ("M1", "", None, 12, 1)


def test_dashboard_takes_its_parameters_from_the_command_line(spark, raw_dir, tmp_path):
    def run(*options: str):
        assert cli.main(["usage_dashboard", raw_dir, "--out", f"{tmp_path}/result", *options]) == 0
        return spark.read.parquet(f"{tmp_path}/result")

    stays = raw_files.raw_stays(spark, raw_dir)
    choice = ["--start", "2020-03-01", "--end", "2020-03-20", "--flag", "in_violation", "--heatmap_path", f"{tmp_path}/heat"]
    got = run(*choice, "--order_by", "total", "--n", "3")
    top = usage.top_bays(stays, "2020-03-01", "2020-03-20", "in_violation", "total", 3)
    assert _rows(got.where("panel = 'top'").select(top.columns)) == _rows(top) and top.count() == 3
    points = geo.bay_points(tables.read_shapes_csv(spark, f"{raw_dir}/{tables.SHAPES}.csv"))
    heat = usage.usage_heatmap(stays, points, "2020-03-01", "2020-03-20", "in_violation")
    assert _rows(got.where("panel = 'heatmap'").select(heat.columns)) == _rows(heat)
    assert spark.read.text(f"{tmp_path}/heat").where("value = 'bay_id,latitude,longitude,total'").count() >= 1
    assert run(*choice, "--n", "0").where("panel = 'top'").count() == 0
    assert run("--start", "2031-01-01", "--end", "2031-01-31").count() == 0
    with pytest.raises(SystemExit):
        cli.main(["usage_dashboard", raw_dir, "--n", "many"])


def test_raw_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_CSV_FILE", 500)
    stays = spark.range(0, 1800, 1, 1).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) if f.name in ("device_id", "sign")
                                                else F.lit(None).cast(f.dataType).alias(f.name) for f in tables.SESSION_CSV_SCHEMA])
    tables.write_sessions_csv(stays, f"{tmp_path}/stays")
    tables.export_csv(stays.select("device_id"), f"{tmp_path}/devices")
    for files in (tables.read_sessions_csv(spark, f"{tmp_path}/stays"), spark.read.csv(f"{tmp_path}/devices", header=True)):
        assert files.count() == 1800
        assert files.groupBy(F.input_file_name()).count().where("count > 500").isEmpty()
