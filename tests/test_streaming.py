"""Hourly counts from a stream keep every stay that comes within the allowance after it ended."""

from __future__ import annotations

import datetime as dt

import pytest
from curbside.session import run_dir
from curbside.sources import tables
from curbside.sources.tables import STAY_SCHEMA
from curbside.streaming import stays as streams


def test_long_stays_count_in_the_hour_they_end(spark):
    # Made-up feed in hourly batches: a short stay each hour, and one of ten hours that comes when it has ended.
    base = run_dir(spark, "hourly")
    day = dt.datetime(2020, 1, 6)
    for hour in range(1, 16):
        ended = day + dt.timedelta(hours=hour, minutes=-5)
        rows = [(ended - dt.timedelta(minutes=20), ended)]
        if hour == 11:
            rows.append((ended - dt.timedelta(hours=10), ended))
        if hour == 14:
            rows.append((day, day + dt.timedelta(hours=8)))  # six hours late: dropped
        values = [{"device_id": 1, "bay_id": 1, "area_name": "North ", "vehicle_present": 1, "arrival_time": a,
                   "departure_time": d, "received_at": day + dt.timedelta(hours=hour)} for a, d in rows]
        frame = spark.createDataFrame([tuple(v.get(f.name) for f in STAY_SCHEMA) for v in values], STAY_SCHEMA)
        frame.coalesce(1).write.parquet(f"{base}/feed/{hour:02d}")
    feed = streams.read_stay_stream(spark, f"{base}/feed/*", files_per_batch=1)
    streams.windowed_usage_stream(feed, f"{base}/hourly", f"{base}/checkpoint").awaitTermination()
    got = {r.hour_start.hour: r.occupied for r in streams.read_windowed_usage(spark, f"{base}/hourly").collect()}
    assert got == {h: 2 if h == 10 else 1 for h in range(12)}
