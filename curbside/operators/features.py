"""Feature tables and the repeatable training sample.

``feature_table`` labels each valid stay with its period (train or test) in a
single scan, with no join: periods are a short list of date ranges turned
into one CASE expression. Random draws are keyed hashes of the row's own
values, so a draw never depends on partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import seconds_of_day
from curbside.functions.random_draw import uniform
from curbside.functions.skew import join_dimension
from curbside.functions.text_flags import (EXEMPTION_FLAGS, RULE_TYPE_FLAGS,
                                           exemption_flag_columns, rule_type_flag_columns)
from curbside.operators.rules import resolve_rules

# Feature periods by arrival date, inclusive.
DEFAULT_PERIODS = [("train", "2020-01-01", "2020-04-30"), ("test", "2020-05-01", "2020-05-31")]

FEATURE_COLUMNS = (
    ["split", "bay_id", "arrival_time", "departure_time", "in_violation", "vehicle_present",
     "is_holiday", "week_day", "no_br_record", "start_s", "end_s", "effective_on_ph",
     "duration", "disability_ext"] + RULE_TYPE_FLAGS + EXEMPTION_FLAGS)

# Columns that identify a feature row for keyed draws.
DRAW_KEY = ["split", "bay_id", "arrival_time", "departure_time", "in_violation",
            "vehicle_present"]


def period_of(arrival: Column, periods) -> Column:
    """Name of the period whose inclusive date range holds the arrival date, else NULL."""
    day = F.to_date(arrival)
    expr = None
    for name, start, end in periods:
        cond = day.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def feature_table(stays: DataFrame, rules: DataFrame, holidays: DataFrame,
                  periods=DEFAULT_PERIODS) -> DataFrame:
    """Valid stays of every period with calendar, applied rule and keyword flags.

    Valid means arrival date in a period, duration_minutes >= 0 and arrival not
    after departure; repeats are kept.
    """
    valid = (stays.select("bay_id", "device_id", "arrival_time", "departure_time",
                          "duration_minutes", "in_violation", "vehicle_present")
             .withColumn("split", period_of(F.col("arrival_time"), periods))
             .where(F.col("split").isNotNull()
                    & (F.col("duration_minutes") >= 0)
                    & (F.col("arrival_time") <= F.col("departure_time"))))
    resolved = resolve_rules(valid, rules, holidays)
    return resolved.select(
        *[c for c in FEATURE_COLUMNS if c not in RULE_TYPE_FLAGS + EXEMPTION_FLAGS],
        *rule_type_flag_columns(F.col("type_desc")),
        *exemption_flag_columns(F.col("exemption")))


def random_instant(df: DataFrame, seed: int = 42, key: list[str] | None = None) -> DataFrame:
    """Add ``instant``: a whole second drawn uniformly from [arrival_time, departure_time]."""
    key = key or [c for c in DRAW_KEY if c in df.columns]
    a = F.unix_seconds(F.col("arrival_time"))
    span = F.unix_seconds(F.col("departure_time")) - a
    u = uniform(seed, "instant", *key)
    return df.withColumn("instant", F.timestamp_seconds(a + F.floor(u * (span + 1)).cast("long")))


def stay_minutes(df: DataFrame) -> Column:
    return (F.unix_seconds(F.col("departure_time"))
            - F.unix_seconds(F.col("arrival_time"))) / 60.0


def thin_by_duration(df: DataFrame, seed: int = 42, cutoff: float = 0.99,
                     key: list[str] | None = None) -> DataFrame:
    """Keep a stay when minutes * u > cutoff for two independent draws.

    So a stay is kept with probability (1 - cutoff / minutes)^2 and never when
    it lasts ``cutoff`` minutes or less.
    """
    key = key or [c for c in DRAW_KEY if c in df.columns]
    minutes = stay_minutes(df)
    return df.where((minutes * uniform(seed, "thin-1", *key) > cutoff)
                    & (minutes * uniform(seed, "thin-2", *key) > cutoff))


def log_scale(c: Column) -> Column:
    """ln(x + 1) / 8; 0 when x is NULL; NULL when x <= -1."""
    return F.when(c.isNull(), F.lit(0.0)).otherwise(F.try_divide(F.log1p(c.cast("double")), F.lit(8.0)))


def impute_and_scale(df: DataFrame) -> DataFrame:
    """Fill NULL flags with 0 and bring the rule's numbers and the weekday into [0, 1]."""
    return (df.withColumn("in_violation", F.coalesce("in_violation", F.lit(0)))
            .withColumn("vehicle_present", F.coalesce("vehicle_present", F.lit(0)))
            .withColumn("effective_on_ph", F.coalesce("effective_on_ph", F.lit(0)))
            .withColumn("log_duration", log_scale(F.col("duration")))
            .withColumn("log_disability_ext", log_scale(F.col("disability_ext")))
            .withColumn("week_day", F.col("week_day") / 6.0))


def window_position(df: DataFrame, moment: str = "instant", drop_outside: bool = True) -> DataFrame:
    """Place ``moment`` in its rule's daily window, in fractions of a day.

    hr_from_start = (t - start_s) / 86400 (0 without a start), hr_to_end =
    (end_s - t) / 86400 (0 without an end; a midnight end of 0 gives a negative
    value) and hr = whole hour / 24. Rows with a negative distance are dropped, unless
    ``drop_outside`` is false, as for rows that are all to be scored.
    """
    t = seconds_of_day(F.col(moment))
    placed = (df.withColumn("hr_from_start",
                          F.coalesce((t - F.col("start_s")) / 3600.0 / 24.0, F.lit(0.0)))
            .withColumn("hr_to_end", F.coalesce((F.col("end_s") - t) / 3600.0 / 24.0, F.lit(0.0)))
            .withColumn("hr", F.hour(F.col(moment)) / 24.0))
    if not drop_outside:
        return placed
    return placed.where((F.col("hr_from_start") >= 0) & (F.col("hr_to_end") >= 0))


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                     key: list[str] | None = None) -> DataFrame:
    """Keep each row with probability ``fraction``, repeatably and without replacement."""
    key = key or [c for c in DRAW_KEY if c in df.columns]
    return df.where(uniform(seed, "sample", *key) < fraction)


def attach_embeddings(df: DataFrame, bay_vectors: DataFrame,
                      rows_per_task: int = 2_000_000) -> DataFrame:
    """Add the bay's vector as ``emb`` (NULL when the bay has none); hot bays are spread."""
    return join_dimension(df, bay_vectors.select("bay_id", "emb"), "bay_id", "left",
                          rows_per_task)


def training_sample(features: DataFrame, bay_vectors: DataFrame, split: str = "train",
                    fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Random moment, thinning, scaling, window position, bay vector, then a Bernoulli sample."""
    rows = features.where(F.col("split") == split)
    rows = thin_by_duration(random_instant(rows, seed), seed)
    rows = window_position(impute_and_scale(rows), moment="instant")
    rows = attach_embeddings(rows, bay_vectors)
    return bernoulli_sample(rows, fraction, seed, key=DRAW_KEY + ["instant"])
