"""Reference SQL (DuckDB dialect) for the exact training jobs."""

from __future__ import annotations

from curbside.plans.rule_sql import FEATURES_CTE
from curbside.plans.similarity_sql import BAY_VECTORS_CTE

_SOD = "(hour(arrival_time) * 3600 + minute(arrival_time) * 60 + second(arrival_time))"


def _log_scale(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 0.0 WHEN {col} <= -1 THEN NULL "
            f"ELSE ln({col} + 1) / 8 END")


TRAIN_ROWS_CTE = FEATURES_CTE + f""",
scaled AS (
  SELECT *, COALESCE(in_violation, 0) AS in_violation_0, COALESCE(vehicle_present, 0) AS vehicle_present_0,
         COALESCE(effective_on_ph, 0) AS effective_on_ph_0, week_day / 6.0 AS week_day_scaled,
         {_log_scale('duration')} AS log_duration,
         {_log_scale('disability_ext')} AS log_disability_ext,
         COALESCE(({_SOD} - start_s) / 3600.0 / 24.0, 0.0) AS hr_from_start,
         COALESCE((end_s - {_SOD}) / 3600.0 / 24.0, 0.0) AS hr_to_end,
         hour(arrival_time) / 24.0 AS hr
  FROM features
)"""

IMPUTE_AND_SCALE_SQL = f"""
WITH {TRAIN_ROWS_CTE}
SELECT bay_id, arrival_time, departure_time, in_violation_0 AS in_violation,
       vehicle_present_0 AS vehicle_present, effective_on_ph_0 AS effective_on_ph,
       week_day_scaled AS week_day, log_duration, log_disability_ext
FROM scaled WHERE split = 'train'
"""

WINDOW_POSITION_SQL = f"""
WITH {TRAIN_ROWS_CTE}
SELECT bay_id, arrival_time, departure_time, hr_from_start, hr_to_end, hr
FROM scaled WHERE split = 'train' AND hr_from_start >= 0 AND hr_to_end >= 0
"""

ATTACH_EMBEDDINGS_SQL = f"""
WITH {BAY_VECTORS_CTE}
SELECT s.bay_id, s.arrival_time, s.departure_time, v.emb
FROM parking_stays s LEFT JOIN bay_vectors v ON s.bay_id = v.bay_id
"""

_TEST_ROWS = f"""
WITH {FEATURES_CTE},
t AS (SELECT COALESCE(vehicle_present, 0) AS a, COALESCE(in_violation, 0) AS y
      FROM features WHERE split = 'test')"""

REWARD_SUMMARY_SQL = _TEST_ROWS + """
SELECT COUNT(*) AS rows,
       AVG(CASE WHEN a = 1 AND y = 1 THEN 10.0 WHEN a = 0 AND y = 0 THEN 1.0 ELSE 0.0 END)
         AS mean_reward,
       AVG(CAST(a AS DOUBLE)) AS action_rate
FROM t
"""

CONFUSION_COUNTS_SQL = _TEST_ROWS + """
SELECT COUNT(*) FILTER (WHERE a = 1 AND y = 1) AS tp, COUNT(*) FILTER (WHERE a = 1 AND y = 0) AS fp,
       COUNT(*) FILTER (WHERE a = 0 AND y = 0) AS tn, COUNT(*) FILTER (WHERE a = 0 AND y = 1) AS fn
FROM t
"""

CONSTANT_POLICY_REWARDS_SQL = _TEST_ROWS + """,
c AS (SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE y = 1) AS pos,
             COUNT(*) FILTER (WHERE y = 0) AS neg FROM t)
SELECT 'always_act' AS policy, rows,
       CASE WHEN rows = 0 THEN NULL ELSE 10.0 * pos / rows END AS mean_reward FROM c
UNION ALL
SELECT 'never_act' AS policy, rows,
       CASE WHEN rows = 0 THEN NULL ELSE 1.0 * neg / rows END AS mean_reward FROM c
"""
