"""Reference SQL (DuckDB dialect) for feed validation and the ingest jobs."""

from __future__ import annotations

from curbside.plans.dashboard import _CURRENT_BAYS_CTE
from curbside.plans.rule_sql import INGEST_BAY_RULES_SQL as _RULES_SQL
from curbside.plans.similarity_sql import BAY_VECTORS_CTE

_STAY_COLUMNS = ("device_id, arrival_time, departure_time, duration_minutes, street_marker, "
                 "sign_plate_id, sign, area_name, street_id, street_name, between_street1_id, "
                 "between_street1, between_street2_id, between_street2, side_of_street, "
                 "side_name, bay_id, in_violation, vehicle_present")

_ISSUES = ["null_bay", "null_arrival", "null_departure", "null_flag", "reversed", "multi_day",
           "duration_mismatch", "out_of_span", "late", "repeat", "redelivery"]

STAY_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT
    COUNT(*) FILTER (WHERE bay_id IS NULL) AS null_bay,
    COUNT(*) FILTER (WHERE arrival_time IS NULL) AS null_arrival,
    COUNT(*) FILTER (WHERE departure_time IS NULL) AS null_departure,
    COUNT(*) FILTER (WHERE in_violation IS NULL OR vehicle_present IS NULL) AS null_flag,
    COUNT(*) FILTER (WHERE departure_time < arrival_time) AS reversed,
    COUNT(*) FILTER (WHERE departure_time > arrival_time + INTERVAL 24 HOUR) AS multi_day,
    COUNT(*) FILTER (WHERE abs(duration_minutes
        - trunc((epoch(departure_time) - epoch(arrival_time)) / 60)) > 1) AS duration_mismatch,
    COUNT(*) FILTER (WHERE CAST(arrival_time AS DATE) < DATE '2020-01-01'
                        OR CAST(arrival_time AS DATE) > DATE '2020-05-31') AS out_of_span,
    COUNT(*) FILTER (WHERE received_at > departure_time + INTERVAL 24 HOUR) AS late,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM parking_stays)) AS repeat,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM parking_stays))
      - (SELECT COUNT(*) FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM parking_stays))
      AS redelivery
  FROM parking_stays
)
""" + "UNION ALL\n".join(f"SELECT '{i}' AS issue, CAST({i} AS BIGINT) AS rows FROM c\n"
                         for i in _ISSUES)

LATE_STAYS_SQL = """
SELECT bay_id, device_id, arrival_time, departure_time, received_at,
       (epoch_us(received_at) - epoch_us(departure_time)) / 3.6e9 AS delay_hours
FROM parking_stays
WHERE departure_time IS NOT NULL AND received_at > departure_time + INTERVAL 24 HOUR
"""

BAY_DEVICE_HISTORY_SQL = """
WITH s AS (SELECT * FROM parking_stays WHERE bay_id IS NOT NULL AND arrival_time IS NOT NULL),
d AS (SELECT bay_id, COUNT(DISTINCT device_id) AS devices_for_bay FROM s GROUP BY bay_id)
SELECT s.bay_id, s.device_id, COUNT(*) AS stays, MIN(arrival_time) AS first_arrival,
       MAX(arrival_time) AS last_arrival, MAX(d.devices_for_bay) AS devices_for_bay
FROM s JOIN d ON s.bay_id = d.bay_id
GROUP BY s.bay_id, s.device_id
"""

BAY_COVERAGE_SQL = f"""
WITH {BAY_VECTORS_CTE}
SELECT s.bay_id, COUNT(*) AS stays,
       CASE WHEN s.bay_id IN (SELECT bay_id FROM bay_shapes WHERE the_geom IS NOT NULL)
            THEN 1 ELSE 0 END AS has_shape,
       CASE WHEN s.bay_id IN (SELECT bay_id FROM bay_rules) THEN 1 ELSE 0 END AS has_rules,
       CASE WHEN s.bay_id IN (SELECT bay_id FROM bay_vectors) THEN 1 ELSE 0 END AS has_vector
FROM parking_stays s WHERE s.bay_id IS NOT NULL
GROUP BY s.bay_id
"""

INGEST_SENSOR_STAYS_SQL = f"""
SELECT {_STAY_COLUMNS}, MIN(received_at) AS first_received_at, COUNT(*) AS deliveries
FROM parking_stays
WHERE bay_id IS NOT NULL AND arrival_time IS NOT NULL AND departure_time IS NOT NULL
  AND departure_time >= arrival_time
GROUP BY ALL
"""

# The merge must end with exactly the table a single ingest over all deliveries gives.
MERGE_LATE_STAYS_SQL = INGEST_SENSOR_STAYS_SQL

INGEST_BAY_SHAPES_SQL = f"""
WITH {_CURRENT_BAYS_CTE}
SELECT bay_id, the_geom, marker_id, meter_id, try_strptime(last_edit, '%Y%m%d%H%M%S') AS last_edit,
       rd_seg_id, rd_seg_dsc, latitude, longitude
FROM current_bays
"""

INGEST_BAY_RULES_SQL = _RULES_SQL

INGEST_HOLIDAYS_SQL = "SELECT DISTINCT holiday FROM holiday_dates WHERE holiday IS NOT NULL"


SENSOR_GAP_REPORT_SQL = """
WITH v AS (
  SELECT bay_id, device_id, arrival_time, departure_time,
         MAX(departure_time) OVER (
           PARTITION BY bay_id, device_id ORDER BY arrival_time, departure_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM parking_stays
  WHERE bay_id IS NOT NULL AND device_id IS NOT NULL AND arrival_time IS NOT NULL
    AND departure_time >= arrival_time
)
SELECT bay_id, device_id, gap_start, arrival_time AS gap_end,
       (epoch(arrival_time) - epoch(gap_start)) / 3600.0 AS gap_hours
FROM v WHERE (epoch(arrival_time) - epoch(gap_start)) / 3600.0 > 24
"""
