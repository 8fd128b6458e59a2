"""Rule resolution and feature tables against reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside.functions.text_flags import EXEMPTION_FLAGS, RULE_TYPE_FLAGS, with_rule_type_flags
from curbside.operators import rules as ops
from curbside.plans import rule_sql as sql
from curbside.plans import rules as r
from tests.sql_check import assert_same_rows, duck

CASES = [
    ("valid_stays", sql.VALID_STAYS_SQL),
    ("stays_with_calendar", sql.STAYS_WITH_CALENDAR_SQL),
    ("resolve_stay_rules", sql.RESOLVE_STAY_RULES_SQL),
    ("rule_match_summary", sql.RULE_MATCH_SUMMARY_SQL),
    ("violation_rate_by_rule_type", sql.VIOLATION_RATE_BY_RULE_TYPE_SQL),
    ("split_label_balance", sql.SPLIT_LABEL_BALANCE_SQL),
    ("overstay_minutes", sql.OVERSTAY_MINUTES_SQL),
    ("rule_compliance_by_street", sql.RULE_COMPLIANCE_BY_STREET_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, query):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(r, name)(spark, tables_dir), duck(tables_dir), query)


def test_feature_tables_match_reference_sql_but_for_the_flags(spark, sf_small):
    features = r.build_feature_tables(spark, sf_small)
    assert_same_rows(features.drop(*RULE_TYPE_FLAGS, *EXEMPTION_FLAGS), duck(sf_small),
                     sql.FEATURES_WITHOUT_FLAGS_SQL)


@pytest.mark.parametrize("text,flags", [
    (None, ""), ("", ""), ("2P Meter", "meter letter_p"), ("Loading Zone 30M", "loading_zone"),
    ("1P TICKET DISABLED", "disabled ticket letter_p"), ("Clearway", "clearway"),
    ("No Stopping", "no_stopping"), ("No Parking", "no_parking letter_p"), ("NoStopping", ""),
])
def test_rule_type_flags_of_texts_worked_by_hand(spark, text, flags):
    row = with_rule_type_flags(spark.createDataFrame([(text,)], "type_desc string")).first()
    assert {f for f in RULE_TYPE_FLAGS if row[f]} == set(flags.split())


RULE_SCHEMA = ", ".join(
    ["bay_id bigint", "device_id bigint"]
    + [f"{f}{n} {t}" for f, t in [("description", "string"), ("disability_ext", "int"),
                                  ("duration", "int"), ("effective_on_ph", "int"),
                                  ("end_time", "string"), ("exemption", "string"),
                                  ("from_day", "int"), ("start_time", "string"),
                                  ("to_day", "int"), ("type_desc", "string")]
       for n in range(1, 7)])


def _record(bay, device, *slots):
    """slots: (from_day, to_day, start, end, effective_on_ph, type_desc) per slot."""
    values = {}
    for n in range(1, 7):
        s = slots[n - 1] if n <= len(slots) else None
        values.update({
            f"description{n}": None, f"disability_ext{n}": None, f"duration{n}": 60 if s else None,
            f"effective_on_ph{n}": s[4] if s else None, f"end_time{n}": s[3] if s else None,
            f"exemption{n}": None, f"from_day{n}": s[0] if s else None,
            f"start_time{n}": s[2] if s else None, f"to_day{n}": s[1] if s else None,
            f"type_desc{n}": s[5] if s else None})
    cols = [c.split()[0] for c in RULE_SCHEMA.split(", ")]
    row = {"bay_id": bay, "device_id": device, **values}
    return tuple(row[c] for c in cols)


def _stays(spark, rows):
    return spark.createDataFrame(
        [(b, 9, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(d), 0, 1)
         for b, a, d in rows],
        "bay_id bigint, device_id bigint, arrival_time timestamp, departure_time timestamp, "
        "in_violation int, vehicle_present int")


def test_hand_worked_rule_cases(spark):
    rules = spark.createDataFrame([
        # bay 1: weekdays 07:30-18:30 in slot 1, whole day Saturday in slot 2
        _record(1, 100, (1, 5, "07:30:00", "18:30:00", 0, "2P Meter"),
                (6, 6, "00:00:00", "00:00:00", 1, "Loading Zone")),
        # bay 2: wraps Friday..Monday; overnight window never matches on its own
        _record(2, 200, (5, 1, "09:00:00", "17:00:00", 1, "1P"),
                (0, 6, "22:00:00", "06:00:00", 1, "No Stopping")),
        # bay 3: a record with every slot empty
        _record(3, 300),
        # bay 4: two devices with the same slot; the smaller device wins
        _record(4, 402, (0, 6, "00:00:00", "00:00:00", 1, "A")),
        _record(4, 401, (0, 6, "00:00:00", "00:00:00", 1, "B")),
        # bay 5: malformed times never match
        _record(5, 500, (0, 6, "7:30", "24:00:00", 1, "Bad")),
    ], RULE_SCHEMA)
    holidays = spark.createDataFrame([(dt.date(2020, 1, 27),), (dt.date(2020, 1, 27),), (None,)],
                                     "holiday date")
    stays = _stays(spark, [
        (1, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # Wednesday in window -> slot 1
        (1, "2020-01-08 19:00:00", "2020-01-08 20:00:00"),  # Wednesday evening -> no match
        (1, "2020-01-08 06:00:00", "2020-01-08 08:00:00"),  # departure in window -> slot 1
        (1, "2020-01-11 12:00:00", "2020-01-11 12:30:00"),  # Saturday, end 00:00 -> slot 2
        (1, "2020-01-27 09:00:00", "2020-01-27 10:00:00"),  # holiday Monday, slot 1 off
        (2, "2020-01-06 10:00:00", "2020-01-06 11:00:00"),  # Monday within Fri..Mon -> slot 1
        (2, "2020-01-08 23:00:00", "2020-01-08 23:30:00"),  # overnight window -> no match
        (3, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # record, no slot -> no match
        (4, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # device 401 wins
        (5, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # malformed -> no match
        (None, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # no bay -> no record
        (7, "2020-01-08 09:00:00", "2020-01-08 10:00:00"),  # unknown bay -> no record
    ])
    got = [(row.bay_id, row.slot, row.type_desc, row.no_br_record, row.is_holiday, row.week_day)
           for row in ops.resolve_rules(stays, rules, holidays).collect()]
    assert got == [
        (1, 1, "2P Meter", 0, 0, 3), (1, None, None, 0, 0, 3), (1, 1, "2P Meter", 0, 0, 3),
        (1, 2, "Loading Zone", 0, 0, 6), (1, None, None, 0, 1, 1), (2, 1, "1P", 0, 0, 1),
        (2, None, None, 0, 0, 3), (3, None, None, 0, 0, 3), (4, 1, "B", 0, 0, 3),
        (5, None, None, 0, 0, 3), (None, None, None, 1, 0, 3), (7, None, None, 1, 0, 3)]


def test_unpivot_counts_used_slots_of_distinct_records(spark, odd_dir):
    from curbside.sources import tables
    raw = tables.read_rules(spark, odd_dir)
    slots = ops.unpivot_rules(raw)
    used = sum(sum(1 for n in range(1, 7) if row[f"from_day{n}"] is not None)
               for row in raw.distinct().collect())
    assert slots.count() == used
