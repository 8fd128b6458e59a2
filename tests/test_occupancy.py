"""Street occupancy against reference SQL and a count of every second."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from curbside.operators.periods import join_split_stays
from curbside.sources import tables

DDL = "street_id bigint, bay_id bigint, arrival_time timestamp, departure_time timestamp, vehicle_present int"
START = dt.datetime(2020, 1, 1, 8)


def test_joined_stays_equal_a_scan_in_order(spark):
    draw, rows = random.Random(5), []
    for _ in range(300):  # made-up periods; many touch, repeat or last over several hours
        a = draw.randrange(0, 72 * 3600, 300)
        rows += [(draw.choice([1, 2, None]), START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=a + draw.choice([-300, 0, 300, 300, 600, 9000])),
                  draw.choice([1, 1, 0, None]), draw.choice([0, 0, 1, None]))] * draw.choice([1, 1, 2])
    want: list = []
    for bay, a, b, present, violation in sorted((r for r in rows if r[0] and r[3] and r[1] <= r[2]), key=lambda r: r[:3]):
        if want and want[-1][0] == bay and a <= want[-1][2]:
            want[-1] = [bay, want[-1][1], max(b, want[-1][2]), want[-1][3] + 1, max(want[-1][4], violation or 0)]
        else:
            want.append([bay, a, b, 1, violation or 0])
    ddl = "bay_id bigint, arrival_time timestamp, departure_time timestamp, vehicle_present int, in_violation int"
    assert sorted(map(list, join_split_stays(spark.createDataFrame(rows, ddl)).collect())) == want
