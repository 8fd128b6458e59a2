"""Ingest of raw sensor stays: validation, quarantine, collapsing repeated deliveries.

One pass over a batch of raw rows does all of it: a single aggregation
groups good rows per stay (the 19 stay columns, NULLs equal) and bad rows per
exact copy, keeping the earliest delivery time and the number of copies.
Both land in one Parquet dataset, partitioned by ``status`` (clean or
quarantine) and by ``load`` (the first build, each later merge, each
streaming micro-batch), so the raw batch is scanned once. A load is written
by replacing only its own partitions: repeating an interrupted load replaces
what it wrote instead of adding to it. Reading the clean table combines the
loads per stay (min and sum), which is exactly the table a single build over
all deliveries would give.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.tables import STAY_COLUMNS

CLEAN_COLUMNS = STAY_COLUMNS + ["first_received_at", "deliveries"]
CLEAN, QUARANTINE, PUBLISHED = "clean", "quarantine", "published"
# Stays are wide and mostly differ, so a task that merges copies holds nearly all of its rows at once: under 100 MB of them.
ROWS_PER_TASK = 125_000


def bad_reason() -> Column:
    """Why a raw stay row cannot be ingested, or NULL when it is good."""
    return (F.when(F.col("bay_id").isNull(), F.lit("null_bay"))
            .when(F.col("arrival_time").isNull(), F.lit("null_arrival"))
            .when(F.col("departure_time").isNull(), F.lit("null_departure"))
            .when(F.col("departure_time") < F.col("arrival_time"), F.lit("reversed")))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Bad rows with their reason."""
    return raw.withColumn("reason", bad_reason()).where(F.col("reason").isNotNull())


def collapse_deliveries(raw: DataFrame) -> DataFrame:
    """Good rows grouped per stay (19 columns, NULLs equal): first delivery time and copy count."""
    good = raw.where(bad_reason().isNull())
    return good.groupBy(*STAY_COLUMNS).agg(F.min("received_at").alias("first_received_at"),
                                           F.count(F.lit(1)).alias("deliveries"))


def validate_and_collapse(raw: DataFrame, *dealt_by: str) -> DataFrame:
    """One aggregation for both outputs: clean stays and quarantined copies.

    Good rows group per stay; bad rows group per exact copy (their delivery
    time is part of the key), so the quarantine keeps every bad row as
    (row, number of copies). A group of copies, however large, is merged
    map-side before the shuffle. Rows already dealt out to tasks by the columns
    ``dealt_by``, which must be equal for all copies of a row, aren't shuffled again.
    """
    reason = bad_reason()
    copy_of = F.when(reason.isNull(), F.lit(None).cast("timestamp")).otherwise(F.col("received_at"))
    grouped = (raw.select(*STAY_COLUMNS, "received_at", reason.alias("reason"),
                          copy_of.alias("_copy_of"), *dealt_by)
               .groupBy(*STAY_COLUMNS, "reason", "_copy_of", *dealt_by)
               .agg(F.min("received_at").alias("first_received_at"),
                    F.count(F.lit(1)).alias("deliveries")))
    status = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    return grouped.withColumn("status", status).drop("_copy_of", *dealt_by)


def deal_out(rows: DataFrame) -> DataFrame:
    """Rows dealt out to tasks that get about as many each, however many there are, and all copies of a stay in one of them.

    Copies are then merged without moving rows again. Merging them before rows move would hold a whole file split in a task.
    """
    tasks = max(1, -(-rows.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, *STAY_COLUMNS)


def combine_loads(loads: DataFrame) -> DataFrame:
    """One row per stay from partial aggregates of any number of loads."""
    return loads.groupBy(*STAY_COLUMNS).agg(F.min("first_received_at").alias("first_received_at"),
                                            F.sum("deliveries").cast("bigint").alias("deliveries"))


# The build of datasets that only ever grow by loads, such as a stream's.
FIRST_BUILD = "build-0"


def new_build() -> str:
    """A name for a full build that sorts after all earlier ones."""
    return f"build-{time.time_ns():020d}"


def write_load(df: DataFrame, path: str, load_id: str, build: str = FIRST_BUILD) -> None:
    """Write one load into a build of the dataset, replacing only that load's partitions."""
    (df.withColumn("build", F.lit(build)).withColumn("load", F.lit(load_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("build", "status", "load").parquet(path))


def publish(spark: SparkSession, path: str, build: str) -> None:
    """Show a build to readers once all its loads are written. Until then they see the one before."""
    columns = spark.read.parquet(path).drop("build", "status", "load").schema
    mark = spark.createDataFrame([tuple(None for _ in columns)], columns).withColumn("status", F.lit(PUBLISHED))
    write_load(mark, path, PUBLISHED, build)


def last_build(spark: SparkSession, path: str) -> str:
    """The last published build; it leaves all earlier loads behind, and later loads join it."""
    marks = spark.read.parquet(path).where(F.col("status") == PUBLISHED)
    return marks.agg(F.max("build")).first()[0] or FIRST_BUILD


def open_build(spark: SparkSession, path: str) -> str:
    """The build that a stream's loads join, also where no table is stored yet."""
    try:
        return last_build(spark, path)
    except AnalysisException:  # no such folder, or an empty one
        return FIRST_BUILD


def latest_build(spark: SparkSession, path: str) -> DataFrame:
    """The loads of the last full build."""
    return spark.read.parquet(path).where(F.col("build") == last_build(spark, path))


def ingest_load(raw: DataFrame, path: str, load_id: str, build: str = FIRST_BUILD) -> None:
    """Validate a batch of raw rows and write it as one load of the stays dataset."""
    write_load(validate_and_collapse(raw), path, load_id, build)


def read_clean_stays(spark: SparkSession, path: str, single_load: bool = False) -> DataFrame:
    """The clean stays table: one row per stay over all loads.

    ``single_load`` says the dataset holds exactly one load, which is already
    one row per stay, so no combining aggregation is needed.
    """
    loads = latest_build(spark, path).where(F.col("status") == CLEAN).select(*CLEAN_COLUMNS)
    if single_load:
        return loads
    return combine_loads(deal_out(loads)).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every bad raw row with its reason, copies repeated as delivered."""
    bad = latest_build(spark, path).where(F.col("status") == QUARANTINE)
    return bad.select(*STAY_COLUMNS, F.col("first_received_at").alias("received_at"), "reason",
                      F.explode(F.sequence(F.lit(1), F.col("deliveries").cast("int"))).alias("_n")
                      ).drop("_n")


def compact_clean_stays(spark: SparkSession, clean_path: str, out_path: str) -> DataFrame:
    """Rewrite a clean stays table with many loads as one load at ``out_path``.

    Readers of the compacted copy skip the per-stay combine of many loads; the
    original folder is left as it is for its owner to retire. Only the clean
    stays are copied.
    """
    write_load(read_clean_stays(spark, clean_path).withColumn("status", F.lit(CLEAN)), out_path,
               "compacted")
    return read_clean_stays(spark, out_path, single_load=True)
