"""Usage analytics over sensor stays: active stays, top-N bays, heatmaps, daily usage.

All aggregations here are plain ``groupBy`` aggregations, so Spark combines
partial counts on the map side before the shuffle: a bay that reports a third
of all rows still sends one partial row per task, never its raw rows. Joins to
bay outlines happen after aggregation, on one row per bay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_date(value) -> Column:
    return value if isinstance(value, Column) else F.to_date(F.lit(str(value)))


def as_instant(value) -> Column:
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(str(value)))


def active_stays(stays: DataFrame, start, end, flag: str, grain: str = "date") -> DataFrame:
    """Stays with ``flag`` = 1 that touch the range [start, end].

    ``grain="date"`` compares calendar dates, so the whole end day counts;
    ``grain="instant"`` compares timestamps, so the range stops at the first
    moment of the end value. NULL flags or times never qualify.
    """
    if grain == "date":
        touches = ((F.to_date("departure_time") >= as_date(start))
                   & (F.to_date("arrival_time") <= as_date(end)))
    elif grain == "instant":
        touches = ((F.col("departure_time") >= as_instant(start))
                   & (F.col("arrival_time") <= as_instant(end)))
    else:
        raise ValueError(f"grain must be 'date' or 'instant', not {grain!r}")
    return stays.where((F.col(flag) == 1) & touches)


def bay_usage_totals(active: DataFrame) -> DataFrame:
    """Per bay: operating_days (span of the stays in days, plus 1), total and daily_average.

    The span is not clipped to the range and can be 0 or negative for reversed
    stays; the average is NULL when the span is 0.
    """
    agg = (active.groupBy("bay_id")
           .agg(F.min(F.to_date("arrival_time")).alias("first_day"),
                F.max(F.to_date("departure_time")).alias("last_day"),
                F.count(F.lit(1)).alias("total")))
    days = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select(
        "bay_id",
        days.alias("operating_days"),
        F.col("total"),
        F.try_divide(F.col("total").cast("double"), days).alias("daily_average"),
    )


def top_bays(stays: DataFrame, start, end, flag: str, order_by: str = "total",
             n: int = 10) -> DataFrame:
    """The n bays with the largest ``order_by`` (total or daily_average) over the range.

    Ties go to the smaller bay id, NULL bay last; rank numbers rows from 1.
    Spark plans the sort-and-limit as a per-task top-n merged once, so only
    n rows per task reach the final sort.
    """
    if order_by not in ("total", "daily_average"):
        raise ValueError("order_by must be 'total' or 'daily_average'")
    ordering = [F.col(order_by).desc_nulls_last(), F.col("bay_id").asc_nulls_last()]
    totals = bay_usage_totals(active_stays(stays, start, end, flag, grain="date"))
    top = totals.orderBy(*ordering).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int"))
    return ranked.select("rank", "bay_id", "operating_days", "total",
                         "daily_average").orderBy("rank")


def usage_heatmap(stays: DataFrame, located_shapes: DataFrame, start, end, flag: str,
                  keep_unlocated: bool = False) -> DataFrame:
    """Flagged stays per (bay_id, latitude, longitude) of the bay's outline rows.

    ``located_shapes`` holds one row per outline row with bay_id, latitude and
    longitude. Every stay pairs with every outline row of its bay, so repeated
    outline rows count a stay again. Stays are counted per bay first and the
    counts joined to the outlines, which keeps a hot bay from skewing the join.
    With ``keep_unlocated`` stays without an outline row (NULL bay included)
    and outlines without a centroid group under NULL coordinates; without it
    both are dropped.
    """
    per_bay = (active_stays(stays, start, end, flag, grain="instant")
               .groupBy("bay_id").agg(F.count(F.lit(1)).alias("stays")))
    points = located_shapes.select("bay_id", "latitude", "longitude")
    if keep_unlocated:
        paired = per_bay.join(points, "bay_id", "left")
    else:
        paired = (per_bay.join(points.where(F.col("latitude").isNotNull()
                                            & F.col("longitude").isNotNull()), "bay_id", "inner"))
    return (paired.groupBy("bay_id", "latitude", "longitude")
            .agg(F.sum("stays").cast("bigint").alias("total")))


def daily_bay_usage(stays: DataFrame) -> DataFrame:
    """Per bay and arrival date: stays, occupied stays and violations.

    Rows need bay_id and arrival_time; NULL flags count in ``stays`` only.
    """
    return (stays.where(F.col("bay_id").isNotNull() & F.col("arrival_time").isNotNull())
            .groupBy("bay_id", F.to_date("arrival_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count_if(F.col("vehicle_present") == 1).alias("occupied"),
                 F.count_if(F.col("in_violation") == 1).alias("violations")))


def locate_bays(points: DataFrame, bay_ids) -> DataFrame:
    """Rows of ``points`` (bay_id, latitude, longitude) whose bay is in ``bay_ids``.

    ``bay_ids`` is a list of ids (an IN filter pushed to the scan) or a
    DataFrame with a bay_id column (a left-semi join).
    """
    if isinstance(bay_ids, DataFrame):
        return points.join(bay_ids.select("bay_id"), "bay_id", "left_semi")
    return points.where(F.col("bay_id").isin([int(b) for b in bay_ids]))


def group_centres(points: DataFrame, by: str) -> DataFrame:
    """One centre per group: the plain mean of the located points.

    ``bays`` counts the points with both coordinates; groups without any get
    NULL coordinates.
    """
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (points.groupBy(by)
            .agg(F.count_if(located).alias("bays"),
                 F.avg(F.when(located, F.col("latitude"))).alias("latitude"),
                 F.avg(F.when(located, F.col("longitude"))).alias("longitude")))


def hourly_profile(stays: DataFrame, start, end, flag: str = "vehicle_present") -> DataFrame:
    """Per bay and hour of day (0-23) of arrival: flagged stays arriving in [start, end] by date."""
    day = F.to_date("arrival_time")
    return (stays.where((F.col(flag) == 1) & F.col("bay_id").isNotNull()
                        & day.between(as_date(start), as_date(end)))
            .groupBy("bay_id", F.hour("arrival_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("stays")))


def bay_turnover(stays: DataFrame) -> DataFrame:
    """Per bay and arrival date: occupied stays, their occupied hours, and stays per hour.

    Only occupied stays with both times and departure not before arrival count;
    a stay's whole length counts on its arrival date. turnover is NULL when the
    occupied hours are 0.
    """
    seconds = F.unix_seconds("departure_time") - F.unix_seconds("arrival_time")
    occupied = stays.where((F.col("vehicle_present") == 1) & F.col("bay_id").isNotNull()
                           & (F.col("departure_time") >= F.col("arrival_time")))
    return (occupied.groupBy("bay_id", F.to_date("arrival_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("stays"), (F.sum(seconds) / 3600.0).alias("occupied_hours"))
            .withColumn("turnover", F.try_divide(F.col("stays").cast("double"), F.col("occupied_hours"))))
