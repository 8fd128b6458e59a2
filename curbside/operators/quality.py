"""Feed validation: issue counts, late deliveries, sensor history, table coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension
from curbside.sources.tables import STAY_COLUMNS

DAY_SECONDS = 86400
DAY_MICROS = DAY_SECONDS * 1_000_000
SPAN = ("2020-01-01", "2020-05-31")
ISSUES = ["null_bay", "null_arrival", "null_departure", "null_flag", "reversed", "multi_day",
          "duration_mismatch", "out_of_span", "late", "repeat", "redelivery"]


def whole_minutes(arrival: Column, departure: Column) -> Column:
    """Whole minutes from arrival to departure, rounded toward zero."""
    seconds = F.unix_seconds(departure) - F.unix_seconds(arrival)
    return F.when(seconds >= 0, F.floor(seconds / 60)).otherwise(-F.floor(-seconds / 60))


def is_late(received_at: Column, departure: Column) -> Column:
    """Delivered more than a day after the stay ended."""
    return (F.unix_micros(received_at) - F.unix_micros(departure)) > DAY_MICROS


def issue_flags(span=SPAN) -> dict[str, Column]:
    arrive, depart = F.col("arrival_time"), F.col("departure_time")
    return {
        "null_bay": F.col("bay_id").isNull(),
        "null_arrival": arrive.isNull(),
        "null_departure": depart.isNull(),
        "null_flag": F.col("in_violation").isNull() | F.col("vehicle_present").isNull(),
        "reversed": depart < arrive,
        "multi_day": (F.unix_seconds(depart) - F.unix_seconds(arrive)) > DAY_SECONDS,
        "duration_mismatch": F.abs(F.col("duration_minutes") - whole_minutes(arrive, depart)) > 1,
        "out_of_span": ((F.to_date(arrive) < F.to_date(F.lit(span[0])))
                        | (F.to_date(arrive) > F.to_date(F.lit(span[1])))),
        "late": is_late(F.col("received_at"), depart),
    }


def stay_quality_report(stays: DataFrame, span=SPAN) -> DataFrame:
    """Rows affected by each known data problem, one row per issue (zeros included).

    One aggregation chain, no join: rows are first grouped on all 20 columns
    (per-row issues summed per group), then on the 19 stay columns, then to a
    single row; repeats and redeliveries fall out of the group counts.
    """
    flags = issue_flags(span)
    per_row = [F.count_if(c).alias(n) for n, c in flags.items()]
    exact = stays.groupBy(*STAY_COLUMNS, "received_at").agg(
        F.count(F.lit(1)).alias("_rows"), *per_row)
    per_stay = exact.groupBy(*STAY_COLUMNS).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_exact"),
        *[F.sum(n).alias(n) for n in flags])
    total = per_stay.agg(
        F.sum("_rows").alias("_rows"), F.sum("_exact").alias("_exact"),
        F.count(F.lit(1)).alias("_stays"), *[F.sum(n).alias(n) for n in flags])
    counts = total.select(
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in flags],
        F.coalesce(F.col("_rows") - F.col("_exact"), F.lit(0)).cast("bigint").alias("repeat"),
        F.coalesce(F.col("_exact") - F.col("_stays"), F.lit(0)).cast("bigint").alias("redelivery"))
    return counts.unpivot([], ISSUES, "issue", "rows")


def late_stays(stays: DataFrame) -> DataFrame:
    """Rows delivered more than 24 hours after departure, with the delay in hours."""
    delay = (F.unix_micros("received_at") - F.unix_micros("departure_time")) / 3.6e9
    return (stays.where(F.col("departure_time").isNotNull()
                        & is_late(F.col("received_at"), F.col("departure_time")))
            .select("bay_id", "device_id", "arrival_time", "departure_time", "received_at",
                    delay.alias("delay_hours")))


def bay_device_history(stays: DataFrame) -> DataFrame:
    """Per bay and sensor: stays, first and last arrival, and sensors seen at the bay."""
    per_device = (stays.where(F.col("bay_id").isNotNull() & F.col("arrival_time").isNotNull())
                  .groupBy("bay_id", "device_id")
                  .agg(F.count(F.lit(1)).alias("stays"),
                       F.min("arrival_time").alias("first_arrival"),
                       F.max("arrival_time").alias("last_arrival")))
    # After aggregation a bay has one row per sensor, so this window is small per bay.
    return per_device.withColumn(
        "devices_for_bay", F.count("device_id").over(Window.partitionBy("bay_id")))


def _flag_present(keys: DataFrame, name: str) -> tuple[DataFrame, str]:
    return keys.select("bay_id").distinct().withColumn(name, F.lit(1)), name


def bay_coverage(stays: DataFrame, shapes: DataFrame, rules: DataFrame,
                 bay_vectors: DataFrame) -> DataFrame:
    """For each bay with stays: its stays and whether it has an outline, rules and a vector."""
    out = (stays.where(F.col("bay_id").isNotNull()).groupBy("bay_id")
           .agg(F.count(F.lit(1)).alias("stays")))
    for keys, name in [(shapes.where(F.col("the_geom").isNotNull()), "has_shape"),
                       (rules, "has_rules"), (bay_vectors, "has_vector")]:
        present, col = _flag_present(keys, name)
        out = out.join(present, "bay_id", "left").withColumn(
            col, F.coalesce(F.col(col), F.lit(0)))
    return out.select("bay_id", "stays", "has_shape", "has_rules", "has_vector")


def sensor_gaps(stays: DataFrame, min_hours: float = 24.0, bucket_seconds: int = 3600) -> DataFrame:
    """Silent periods longer than ``min_hours`` per bay and sensor.

    A gap runs from the latest departure of all earlier stays of the bay and
    sensor (by arrival) to the next arrival. Rows need both times with
    departure not before arrival. To avoid ordering a whole bay in one task,
    stays are cut into arrival-time buckets: each bucket's carried-in end is
    the running maximum departure over earlier buckets, a window over one
    row per bucket; inside a bucket the stays are ordered on their own.
    """
    key = ["bay_id", "device_id"]
    valid = (stays.where(F.col("bay_id").isNotNull() & F.col("device_id").isNotNull()
                         & F.col("arrival_time").isNotNull()
                         & (F.col("departure_time") >= F.col("arrival_time")))
             .select(*key, "arrival_time", "departure_time",
                     F.floor(F.unix_seconds("arrival_time") / bucket_seconds).alias("_bucket")))
    buckets = valid.groupBy(*key, "_bucket").agg(F.max("departure_time").alias("_bucket_end"))
    earlier = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(*key, "_bucket", F.max("_bucket_end").over(earlier).alias("_carry"))
    rows = join_dimension(valid, carried, [*key, "_bucket"], "inner")
    before = (Window.partitionBy(*key, "_bucket").orderBy("arrival_time", "departure_time")
              .rowsBetween(Window.unboundedPreceding, -1))
    gap_start = F.greatest(F.col("_carry"), F.max("departure_time").over(before))
    gaps = rows.withColumn("gap_start", gap_start).withColumn(
        "gap_hours", (F.unix_seconds("arrival_time") - F.unix_seconds("gap_start")) / 3600.0)
    return (gaps.where(F.col("gap_hours") > min_hours)
            .select(*key, "gap_start", F.col("arrival_time").alias("gap_end"), "gap_hours"))
