"""Feed validation and ingest jobs against reference SQL, plus rerun and merge laws."""

from __future__ import annotations

import pytest

from curbside.operators import ingest
from curbside.plans import quality_sql as sql
from curbside.session import run_dir
from curbside.sources import tables


def test_copies_in_several_loads_are_one_stay_also_without_some_values(spark, sf_tiny):
    import datetime as dt
    t = dt.datetime.fromisoformat
    # made-up deliveries: a stay that lacks most values comes four times in three loads, another one once
    stay = {"device_id": 1, "arrival_time": t("2020-01-01 08:00:00"), "departure_time": t("2020-01-01 09:00:00"), "bay_id": 5}
    schema, base = tables.read_stays(spark, sf_tiny).schema, run_dir(spark, "test-copies")
    for load, received in {"a": ["2020-01-03", "2020-01-02"], "b": ["2020-01-01"], "c": ["2020-01-04"], "d": []}.items():
        rows = [stay | {"received_at": t(day)} for day in received] + [stay | {"sign": "", "received_at": t("2020-01-05")}] * (load == "c")
        ingest.ingest_load(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema), base, load)
    got = ingest.read_clean_stays(spark, base).select("bay_id", "sign", "first_received_at", "deliveries").collect()
    assert sorted(map(tuple, got), key=repr) == [(5, "", t("2020-01-05"), 1), (5, None, t("2020-01-01"), 4)]


def test_gaps_carry_long_stays_across_buckets(spark):
    import datetime as dt
    from curbside.operators import quality as ops
    t = dt.datetime.fromisoformat
    # made-up stays of one sensor: a three-day stay covers the quiet hours after it
    rows = [(1, 9, t("2020-01-01 08:00:00"), t("2020-01-04 08:00:00")),
            (1, 9, t("2020-01-02 09:00:00"), t("2020-01-02 10:00:00")),
            (1, 9, t("2020-01-06 09:00:00"), t("2020-01-06 10:00:00")),
            (1, 9, t("2020-01-06 09:00:00"), t("2020-01-06 10:00:00")),
            (2, 9, t("2020-01-01 08:00:00"), t("2020-01-01 09:00:00"))]
    df = spark.createDataFrame(rows, "bay_id bigint, device_id bigint, arrival_time timestamp, "
                                     "departure_time timestamp")
    got = [(r.bay_id, r.gap_start, r.gap_end, r.gap_hours)
           for r in ops.sensor_gaps(df, 24.0, bucket_seconds=3600).collect()]
    assert got == [(1, t("2020-01-04 08:00:00"), t("2020-01-06 09:00:00"), 49.0)]
