"""Reference SQL (DuckDB dialect) for rule resolution and the feature tables.

Written in a different form from the Spark operators: slots are unpivoted
with UNION ALL, candidate slots are joined per stay and the winner picked by
``row_number``. Agreement between the two forms is the check.
"""

from __future__ import annotations

_CLOCK = ("CASE WHEN regexp_full_match({t}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
          "THEN CAST(substr({t}, 1, 2) AS INTEGER) * 3600 + CAST(substr({t}, 4, 2) AS INTEGER) * 60 "
          "+ CAST(substr({t}, 7, 2) AS INTEGER) END")

_SLOT_SELECT = """
  SELECT bay_id, device_id, {n} AS slot, from_day{n} AS from_day, to_day{n} AS to_day,
         {start} AS start_s, {end} AS end_s, duration{n} AS duration,
         effective_on_ph{n} AS effective_on_ph, disability_ext{n} AS disability_ext,
         exemption{n} AS exemption, type_desc{n} AS type_desc, description{n} AS description
  FROM rule_records WHERE from_day{n} IS NOT NULL"""

RULE_SLOTS_CTE = """
rule_records AS (SELECT DISTINCT * FROM bay_rules),
rule_slots AS (""" + "\n  UNION ALL".join(
    _SLOT_SELECT.format(n=n, start=_CLOCK.format(t=f"start_time{n}"),
                        end=_CLOCK.format(t=f"end_time{n}")) for n in range(1, 7)) + """
)"""

_SOD = "(hour({c}) * 3600 + minute({c}) * 60 + second({c}))"

RESOLVED_CTE = RULE_SLOTS_CTE + f""",
holiday_set AS (SELECT DISTINCT holiday FROM holiday_dates WHERE holiday IS NOT NULL),
stays_numbered AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, p.*,
         CASE WHEN h.holiday IS NULL THEN 0 ELSE 1 END AS is_holiday,
         CAST(dayofweek(p.arrival_time) AS INTEGER) AS week_day,
         {_SOD.format(c='p.arrival_time')} AS t_arrive,
         {_SOD.format(c='p.departure_time')} AS t_depart
  FROM parking_stays p LEFT JOIN holiday_set h ON CAST(p.arrival_time AS DATE) = h.holiday
  WHERE p.arrival_time IS NOT NULL AND p.departure_time IS NOT NULL
),
slot_candidates AS (
  SELECT s.rid, r.*,
         row_number() OVER (PARTITION BY s.rid ORDER BY r.slot, r.device_id) AS pick
  FROM stays_numbered s JOIN rule_slots r ON s.bay_id = r.bay_id
  WHERE (((s.week_day - r.from_day) % 7) + 7) % 7 <= (((r.to_day - r.from_day) % 7) + 7) % 7
    AND ((s.t_arrive BETWEEN r.start_s AND CASE WHEN r.end_s = 0 THEN 86399 ELSE r.end_s END)
      OR (s.t_depart BETWEEN r.start_s AND CASE WHEN r.end_s = 0 THEN 86399 ELSE r.end_s END))
    AND (s.is_holiday = 0 OR r.effective_on_ph = 1)
),
record_bays AS (SELECT DISTINCT bay_id FROM bay_rules),
resolved AS (
  SELECT s.*, CASE WHEN b.bay_id IS NULL THEN 1 ELSE 0 END AS no_br_record,
         w.slot, w.start_s, w.end_s, w.duration, w.effective_on_ph, w.disability_ext,
         w.exemption, w.type_desc
  FROM stays_numbered s
  LEFT JOIN (SELECT * FROM slot_candidates WHERE pick = 1) w ON s.rid = w.rid
  LEFT JOIN record_bays b ON s.bay_id = b.bay_id
)"""

FEATURES_CTE = RESOLVED_CTE + """,
features AS (
  SELECT CASE WHEN CAST(arrival_time AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-04-30'
              THEN 'train' ELSE 'test' END AS split,
         bay_id, arrival_time, departure_time, in_violation, vehicle_present, is_holiday,
         week_day, no_br_record, start_s, end_s, effective_on_ph, duration, disability_ext
  FROM resolved
  WHERE CAST(arrival_time AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-05-31'
    AND duration_minutes >= 0 AND arrival_time <= departure_time
)"""

VALID_STAYS_SQL = """
SELECT * FROM parking_stays
WHERE CAST(arrival_time AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2020-04-30'
  AND duration_minutes >= 0 AND arrival_time <= departure_time
"""

STAYS_WITH_CALENDAR_SQL = """
WITH holiday_set AS (SELECT DISTINCT holiday FROM holiday_dates WHERE holiday IS NOT NULL)
SELECT p.bay_id, p.device_id, p.arrival_time, p.departure_time, p.received_at,
       CASE WHEN h.holiday IS NULL THEN 0 ELSE 1 END AS is_holiday,
       CAST(dayofweek(p.arrival_time) AS INTEGER) AS week_day
FROM parking_stays p LEFT JOIN holiday_set h ON CAST(p.arrival_time AS DATE) = h.holiday
"""

INGEST_BAY_RULES_SQL = f"""
WITH {RULE_SLOTS_CTE}
SELECT bay_id, device_id, slot, from_day, to_day, start_s, end_s, duration, effective_on_ph,
       disability_ext, exemption, type_desc, description
FROM rule_slots
"""

RESOLVE_STAY_RULES_SQL = f"""
WITH {RESOLVED_CTE}
SELECT bay_id, device_id, arrival_time, departure_time, in_violation, vehicle_present,
       is_holiday, week_day, no_br_record, slot, start_s, end_s, duration, effective_on_ph,
       disability_ext, exemption, type_desc
FROM resolved
"""

RULE_MATCH_SUMMARY_SQL = f"""
WITH {RESOLVED_CTE},
outcomes(outcome) AS (VALUES ('no_record'), ('no_match'), ('slot_1'), ('slot_2'), ('slot_3'),
                             ('slot_4'), ('slot_5'), ('slot_6')),
counted AS (
  SELECT CASE WHEN no_br_record = 1 THEN 'no_record' WHEN slot IS NULL THEN 'no_match'
              ELSE 'slot_' || CAST(slot AS VARCHAR) END AS outcome, COUNT(*) AS stays
  FROM resolved GROUP BY 1
)
SELECT o.outcome, COALESCE(c.stays, 0) AS stays
FROM outcomes o LEFT JOIN counted c ON o.outcome = c.outcome
"""

VIOLATION_RATE_BY_RULE_TYPE_SQL = f"""
WITH {RESOLVED_CTE}
SELECT lower(type_desc) AS rule_type, COUNT(*) AS stays,
       COUNT(in_violation) AS labelled,
       COUNT(*) FILTER (WHERE in_violation = 1) AS violations,
       CASE WHEN COUNT(in_violation) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE in_violation = 1) AS DOUBLE) / COUNT(in_violation)
       END AS violation_rate
FROM resolved GROUP BY 1
"""

FEATURES_WITHOUT_FLAGS_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""

SPLIT_LABEL_BALANCE_SQL = f"""
WITH {FEATURES_CTE},
splits(split) AS (VALUES ('train'), ('test')),
counted AS (
  SELECT split, COUNT(*) AS rows, COUNT(*) FILTER (WHERE in_violation = 1) AS violations,
         COUNT(*) FILTER (WHERE vehicle_present = 1) AS occupied
  FROM features GROUP BY split
)
SELECT s.split, COALESCE(c.rows, 0) AS rows, COALESCE(c.violations, 0) AS violations,
       COALESCE(c.occupied, 0) AS occupied,
       CASE WHEN COALESCE(c.rows, 0) = 0 THEN NULL
            ELSE CAST(c.violations AS DOUBLE) / c.rows END AS violation_rate
FROM splits s LEFT JOIN counted c ON s.split = c.split
"""

OVERSTAY_MINUTES_SQL = f"""
WITH {RESOLVED_CTE},
m AS (SELECT *, CAST(floor((epoch(departure_time) - epoch(arrival_time)) / 60) AS BIGINT)
                  AS stay_minutes
      FROM resolved WHERE duration IS NOT NULL)
SELECT bay_id, arrival_time, departure_time, slot, type_desc, duration AS allowed_minutes,
       stay_minutes, CAST(greatest(stay_minutes - duration, 0) AS BIGINT) AS overstay_minutes
FROM m
"""

RULE_COMPLIANCE_BY_STREET_SQL = f"""
WITH {RESOLVED_CTE}
SELECT street_id, lower(type_desc) AS rule_type, COUNT(in_violation) AS labelled,
       COUNT(*) FILTER (WHERE in_violation = 1) AS violations,
       CASE WHEN COUNT(in_violation) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE in_violation = 1) AS DOUBLE) / COUNT(in_violation)
       END AS violation_rate
FROM resolved GROUP BY 1, 2
"""
