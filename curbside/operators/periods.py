"""Join the periods that a bay's sensor reports for one parked car into one stay.

Periods are grouped by bay and the hour they start in, so a bay with very many periods spreads over tasks. What an hour must know
of earlier ones is the latest departure and the last start of a stay: one row per bay and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_split_stays(stays: DataFrame) -> DataFrame:
    """One row per chain of occupied periods of a bay that overlap or follow without a gap.

    Periods without a bay or a time, vacant ones and those that end before they begin are left out. Repeats count in ``periods``.
    """
    bucket = ["bay_id", "hour"]
    distinct = (stays.where("bay_id IS NOT NULL AND vehicle_present = 1 AND arrival_time <= departure_time")
                .groupBy("bay_id", "arrival_time", "departure_time")
                .agg(F.count(F.lit(1)).alias("rows"), F.max(F.coalesce((F.col("in_violation") == 1).cast("int"), F.lit(0))).alias("violation"))
                .withColumn("hour", F.date_trunc("hour", "arrival_time")))
    own = Window.partitionBy(*bucket).orderBy("arrival_time", "departure_time")
    earlier_hours = Window.partitionBy("bay_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    reached = (distinct.groupBy(*bucket).agg(F.max("departure_time").alias("reach"))
               .select(*bucket, F.max("reach").over(earlier_hours).alias("reach_before")))
    covered = F.greatest("reach_before", F.max("departure_time").over(own.rowsBetween(Window.unboundedPreceding, -1)))
    marked = distinct.join(reached, bucket).withColumn(
        "opens", F.when(F.coalesce(F.col("arrival_time") > covered, F.lit(True)), F.col("arrival_time")))
    opened = (marked.groupBy(*bucket).agg(F.max("opens").alias("opened"))
              .select(*bucket, F.max("opened").over(earlier_hours).alias("opened_before")))
    begun = F.coalesce(F.max("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)), "opened_before")
    return (marked.join(opened, bucket).withColumn("begun", begun).groupBy("bay_id", "begun")
            .agg(F.max("departure_time").alias("departure_time"), F.sum("rows").alias("periods"), F.max("violation").alias("in_violation"))
            .select("bay_id", F.col("begun").alias("arrival_time"), "departure_time", "periods", "in_violation"))
