"""Dashboard jobs against their reference SQL, plus hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside.operators import usage
from curbside.plans import dashboard as d
from tests.sql_check import assert_same_rows, duck

CASES = [
    ("top_bays_by_total", d.TOP_BAYS_BY_TOTAL_SQL, True),
    ("top_bays_by_daily_average", d.TOP_BAYS_BY_DAILY_AVERAGE_SQL, True),
    ("top_bays_report", d.TOP_BAYS_REPORT_SQL, True),
    ("active_stays_by_date", d.ACTIVE_STAYS_BY_DATE_SQL, False),
    ("active_stays_by_instant", d.ACTIVE_STAYS_BY_INSTANT_SQL, False),
    ("daily_bay_usage", d.DAILY_BAY_USAGE_SQL, False),
    ("bay_centroids", d.BAY_CENTROIDS_SQL, False),
    ("locate_bays", d.LOCATE_BAYS_SQL, False),
    ("group_centres", d.GROUP_CENTRES_SQL, False),
    ("usage_heatmap_with_unlocated", d.USAGE_HEATMAP_WITH_UNLOCATED_SQL, False),
    ("heatmap_export", d.HEATMAP_EXPORT_SQL, False),
    ("bay_hourly_profile", d.BAY_HOURLY_PROFILE_SQL, False),
    ("bay_turnover", d.BAY_TURNOVER_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(d, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), sql, places=7 if "centr" in name else 6,
                     ordered=ordered)


def _stay(bay, arrive, depart, flag=1):
    return (bay, dt.datetime.fromisoformat(arrive), dt.datetime.fromisoformat(depart), flag, flag)


def test_top_bays_span_and_zero_days(spark):
    rows = [
        _stay(1, "2020-01-05 10:00:00", "2020-01-07 09:00:00"),
        _stay(1, "2020-01-06 10:00:00", "2020-01-06 11:00:00"),
        # reversed stay: departure date before arrival date gives a zero-day span
        _stay(2, "2020-01-10 10:00:00", "2020-01-09 09:00:00"),
        _stay(None, "2020-01-10 10:00:00", "2020-01-10 11:00:00"),
        _stay(3, "2020-02-01 10:00:00", "2020-02-01 11:00:00"),
        _stay(4, "2020-01-31 23:00:00", "2020-02-01 01:00:00", flag=0),
    ]
    df = spark.createDataFrame(
        rows, "bay_id bigint, arrival_time timestamp, departure_time timestamp, "
              "in_violation int, vehicle_present int")
    got = [tuple(r) for r in usage.top_bays(df, "2020-01-01", "2020-01-31", "in_violation",
                                             "total", 10).collect()]
    assert got == [(1, 1, 3, 2, 2 / 3), (2, 2, 0, 1, None), (3, None, 1, 1, 1.0)]


def test_active_stays_grains(spark):
    rows = [_stay(1, "2020-01-31 09:00:00", "2020-01-31 10:00:00"),
            _stay(2, "2019-12-31 23:00:00", "2020-01-01 00:00:00"),
            _stay(3, "2019-12-30 23:00:00", "2019-12-31 23:59:59")]
    df = spark.createDataFrame(
        rows, "bay_id bigint, arrival_time timestamp, departure_time timestamp, "
              "in_violation int, vehicle_present int")
    by_date = {r.bay_id for r in usage.active_stays(df, "2020-01-01", "2020-01-31",
                                                    "in_violation").collect()}
    by_instant = {r.bay_id for r in usage.active_stays(
        df, "2020-01-01 00:00:00", "2020-01-31 00:00:00", "vehicle_present",
        grain="instant").collect()}
    assert by_date == {1, 2}
    assert by_instant == {2}


def test_heatmap_counts_each_outline_row(spark):
    stays = spark.createDataFrame(
        [_stay(1, "2020-01-02 10:00:00", "2020-01-02 11:00:00")] * 3
        + [_stay(2, "2020-01-02 10:00:00", "2020-01-02 11:00:00")],
        "bay_id bigint, arrival_time timestamp, departure_time timestamp, "
        "in_violation int, vehicle_present int")
    points = spark.createDataFrame([(1, 1.0, 2.0), (1, 1.0, 2.0), (2, None, None)],
                                   "bay_id bigint, latitude double, longitude double")
    got = usage.usage_heatmap(stays, points, "2020-01-01 00:00:00", "2020-01-31 00:00:00",
                              "vehicle_present")
    assert [tuple(r) for r in got.collect()] == [(1, 1.0, 2.0, 6)]
    kept = usage.usage_heatmap(stays, points, "2020-01-01 00:00:00", "2020-01-31 00:00:00",
                               "vehicle_present", keep_unlocated=True)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 1.0, 2.0, 6), (2, None, None, 1)]


def test_group_centre_is_plain_mean(spark):
    pts = spark.createDataFrame([(7, 0.0, 0.0), (7, 6.0, 0.0), (7, 0.0, 3.0), (8, None, None)],
                                "rd_seg_id bigint, latitude double, longitude double")
    got = {r.rd_seg_id: tuple(r)[1:] for r in usage.group_centres(pts, "rd_seg_id").collect()}
    assert got == {7: (3, 2.0, 1.0), 8: (0, None, None)}


def test_top_bays_plan_has_no_python(spark, sf_small):
    plan = d.top_bays_by_total(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "TakeOrderedAndProject" in plan


def test_centroid_hand_worked_examples(spark):
    from curbside.functions.geometry import add_centroid
    df = spark.createDataFrame([("POLYGON ((0 0, 4 0, 4 2, 0 2, 0 0))",),
                                ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",),
                                ("MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 12 0, 12 2, 10 2, 10 0)))",),
                                ("POLYGON EMPTY",), (None,), ("POINT (1 2)",),
                                ("MULTIPOLYGON (((140.61 -36.41, 140.62",),
                                ("POLYGON ((0 0, 1 1, 2 2, 0 0))",)], "g string")
    got = [(r.latitude, r.longitude) for r in add_centroid(df, "g").collect()]
    assert got[0] == (1.0, 2.0)
    assert got[1] == pytest.approx((61 / 30, 61 / 30))
    assert got[2] == (1.0, 6.0)
    assert got[3:] == [(None, None)] * 5


def _ring_area_centroid(pts):
    """Exact area and centroid of a ring, with rational arithmetic."""
    a = cx = cy = 0
    for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
        c = x1 * y2 - x2 * y1
        a += c
        cx += (x1 + x2) * c
        cy += (y1 + y2) * c
    return abs(a) / 2, cx / (3 * a), cy / (3 * a)


def test_centroids_match_an_exact_rational_shoelace(spark):
    from fractions import Fraction

    import numpy as np

    from curbside.functions.geometry import add_centroid
    rng = np.random.default_rng(11)

    def star(cx, cy, r, n):
        angles = np.sort(rng.uniform(0, 2 * np.pi, n))
        radii = r * rng.uniform(0.5, 1.0, n)
        return [(float(cx + a * np.cos(t)), float(cy + a * np.sin(t))) for t, a in zip(angles, radii)]

    def ring_text(pts):
        return "(" + ", ".join(f"{x:.9f} {y:.9f}" for x, y in pts + pts[:1]) + ")"

    rows, want = [], []
    for i in range(40):
        # made-up outlines near city coordinates: one or two parts, some with a hole
        parts = []
        for _ in range(1 + i % 2):
            cx, cy = 140.6 + rng.uniform(-0.05, 0.05), -36.4 + rng.uniform(-0.05, 0.05)
            outer = star(cx, cy, 2e-4, int(rng.integers(3, 300)))
            holes = [star(cx, cy, 3e-5, 8)] if i % 3 == 0 else []
            parts.append((outer, holes))
        w = wx = wy = Fraction(0)
        for outer, holes in parts:
            for k, ring in enumerate([outer] + holes):
                area, x, y = _ring_area_centroid(
                    [(Fraction(f"{a:.9f}"), Fraction(f"{b:.9f}")) for a, b in ring])
                sign = 1 if k == 0 else -1
                w, wx, wy = w + sign * area, wx + sign * area * x, wy + sign * area * y
        bodies = ["(" + ", ".join(ring_text(r) for r in [o] + h) + ")" for o, h in parts]
        text = ("POLYGON " + bodies[0]) if len(bodies) == 1 else \
            "MULTIPOLYGON (" + ", ".join(bodies) + ")"
        rows.append((i, text))
        want.append((i, float(wy / w), float(wx / w)))
    df = spark.createDataFrame(rows, "id int, g string")
    got = {r.id: (r.latitude, r.longitude) for r in add_centroid(df, "g").collect()}
    for i, lat, lon in want:
        assert got[i] == (pytest.approx(lat, abs=1e-9), pytest.approx(lon, abs=1e-9))
