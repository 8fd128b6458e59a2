"""Keep stored tables current: pass a delivery of sensor rows on to clean stays, daily usage and features.

A store has three datasets, each partitioned by the stays' arrival date:

* ``stays``: per day and delivery, the clean stays in it (and the bad rows, as quarantine). Readers of some days skip
  the others, and combine a day's deliveries into one row per stay;
* ``usage``: counts per bay and day;
* ``features``: the model's rows of every valid stay, with the rule that applied.

A delivery first becomes partitions of its own in ``stays``. The days found there are the only ones that can have changed, so
the other two datasets are recomputed for these days alone and replace them. Every step replaces what an earlier try
wrote. A refresh that stopped anywhere is repeated with the same rows and name, and leaves what one run would have left.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.skew import hot_keys
from curbside.operators import ingest
from curbside.operators.features import FEATURE_COLUMNS, feature_table
from curbside.operators.usage import daily_bay_usage
from curbside.sources.tables import STAY_COLUMNS

USAGE_DDL = "bay_id bigint, stays bigint, occupied bigint, violations bigint, day date"


# A day with more raw rows than this is shared by several tasks, and stored in as many files.
ROWS_PER_TASK = 200_000


def _replace_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def _replace_days(df: DataFrame, path: str) -> None:
    # Rows of a day meet in one task, or in several if there are too many for one.
    _replace_partitions(df.hint("rebalance", "day"), path, "day")


def deal_by_day(raw: DataFrame) -> DataFrame:
    """Raw rows dealt out by ``_day`` and ``_part``: few tasks hold rows of a day, and one holds all copies of a stay.

    So copies can be merged, and days written, after moving the rows once.
    """
    rows = raw.withColumn("_day", F.coalesce(F.to_date("arrival_time"), F.lit("1900-01-01").cast("date")))
    large = F.broadcast(hot_keys(rows, "_day", ROWS_PER_TASK))  # at most one row for each ROWS_PER_TASK
    part = F.pmod(F.xxhash64(*STAY_COLUMNS), F.coalesce("_fanout", F.lit(1)))
    tasks = max(1, -(-rows.count() // ROWS_PER_TASK))
    return rows.join(large, "_day", "left").withColumn("_part", part).drop("_fanout").repartition(tasks, "_day", "_part")


def add_delivery(raw: DataFrame, store: str, delivery: str) -> None:
    """Validate raw rows and store them under the delivery's name, beside those of other deliveries."""
    rows = ingest.validate_and_collapse(deal_by_day(raw), "_day", "_part")
    rows = rows.withColumns({"day": F.to_date("arrival_time"), "delivery": F.lit(delivery)})
    _replace_partitions(rows, f"{store}/stays", "status", "delivery", "day")


def _stored(spark: SparkSession, store: str, like: DataFrame) -> DataFrame:
    schema = ingest.validate_and_collapse(like).schema.add("delivery", "string").add("day", "date")
    return spark.read.schema(schema).parquet(f"{store}/stays")


def days_of(stored: DataFrame, delivery: str) -> list[dt.date]:
    """The arrival dates among a delivery's clean stays, read from the names of its partitions."""
    days = stored.where((F.col("status") == ingest.CLEAN) & (F.col("delivery") == delivery)).select("day").distinct()
    return sorted(r["day"] for r in days.collect())  # one for each date, not for each row


def clean_stays(stored: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """One row per stay over all deliveries, of some days or all.

    Days that only one delivery has stays of are read as stored: they have one row per stay already.
    """
    rows = stored.where(F.col("status") == ingest.CLEAN)
    if days is not None:
        rows = rows.where(F.col("day").isin(days))
    found = Counter(r["day"] for r in rows.select("day", "delivery").distinct().collect())  # from the partitions' names
    once = [day for day, deliveries in found.items() if deliveries == 1]
    if not once:
        return ingest.combine_loads(rows)
    single = rows.where(F.col("day").isin(once)).select(*ingest.CLEAN_COLUMNS)
    return single if len(once) == len(found) else single.unionByName(ingest.combine_loads(rows.where(~F.col("day").isin(once))))


def refresh(raw: DataFrame, store: str, delivery: str, rules: DataFrame, holidays: DataFrame) -> None:
    """Bring the store's tables up to date with a delivery. The first one builds them."""
    spark = raw.sparkSession
    add_delivery(raw, store, delivery)
    stored = _stored(spark, store, raw)
    stays = clean_stays(stored, days_of(stored, delivery))
    _replace_days(daily_bay_usage(stays), f"{store}/usage")
    features = feature_table(stays, rules, holidays).withColumn("day", F.to_date("arrival_time"))
    _replace_days(features, f"{store}/features")


def read_usage(spark: SparkSession, store: str) -> DataFrame:
    """Clean stays, occupied ones and violations per bay and arrival date."""
    return spark.read.schema(USAGE_DDL).parquet(f"{store}/usage").select("bay_id", "day", "stays", "occupied", "violations")


def read_features(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/features").select(*FEATURE_COLUMNS)
