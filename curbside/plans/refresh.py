"""The nightly update of the stored stays, usage and features, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import refresh
from curbside.session import run_dir
from curbside.sources import tables

CUTOFF = "2020-05-31 00:00:00"


def nightly_refresh(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, out_path: str | None = None) -> DataFrame:
    """Build the tables from what was delivered before ``cutoff``, then update them with the rest; return the daily usage."""
    store = out_path or run_dir(spark, "store")
    raw, split = tables.read_stays(spark, tables_dir), F.lit(cutoff).cast("timestamp")
    others = tables.read_rules(spark, tables_dir), tables.read_holiday_table(spark, tables_dir)
    refresh.refresh(raw.where(F.col("received_at") < split), store, "first", *others)
    refresh.refresh(raw.where(F.col("received_at") >= split), store, "from-" + "".join(filter(str.isdigit, cutoff)), *others)
    return refresh.read_usage(spark, store)


NIGHTLY_REFRESH_SQL = """
WITH clean AS (
  SELECT DISTINCT * EXCLUDE (received_at) FROM parking_stays
  WHERE bay_id IS NOT NULL AND arrival_time <= departure_time
)
SELECT bay_id, CAST(arrival_time AS DATE) AS day, COUNT(*) AS stays,
       COUNT(*) FILTER (WHERE vehicle_present = 1) AS occupied, COUNT(*) FILTER (WHERE in_violation = 1) AS violations
FROM clean GROUP BY 1, 2
"""
