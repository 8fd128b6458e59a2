"""Structured Streaming jobs over the sensor feed.

The feed lands as Parquet files in a folder, in delivery order. Each job
reads it with the file source, keeps its progress (and any aggregation
state) in a checkpoint folder, and writes each micro-batch with
``foreachBatch`` into a table partition named after the batch id. A batch
replayed after a failure rewrites its own partition, so restarts never lose
or double a row.

* ``ingest_stay_stream``: the clean stays table, built from per-batch loads
  exactly as the batch ingest builds it; stateless, so it scales with the
  feed and not with the number of stays ever seen.
* ``daily_usage_stream`` / ``violation_totals_stream``: stateful
  aggregations in update mode; each batch writes the keys it changed and a
  reader keeps the newest version of each key. No watermark: a row however
  late still updates its own day.
* ``windowed_usage_stream``: hourly windows on departure time with a
  watermark; each hour is emitted once when the watermark passes it and
  rows arriving after that are dropped. The feed delivers a stay when it has
  ended, so the allowance runs from the departure and long stays count too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbside.operators import ingest
from curbside.operators.usage import daily_bay_usage
from curbside.sources.tables import STAY_SCHEMA


def read_stay_stream(spark: SparkSession, landing: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """The sensor feed as a stream of raw stay rows from Parquet files under ``landing``."""
    reader = spark.readStream.schema(STAY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df: DataFrame, write_batch, checkpoint: str, mode: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()


def batch_id(epoch: int) -> str:
    return f"batch-{epoch:012d}"


def ingest_stay_stream(stream: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Validate, quarantine and collapse each batch into one load of the stays dataset.

    The loads join the dataset's last build, so the stream goes on where a batch job left off.
    """
    build = ingest.open_build(stream.sparkSession, path)

    def write(batch: DataFrame, epoch: int) -> None:
        ingest.ingest_load(batch, path, batch_id(epoch), build)
    return _start(stream, write, checkpoint, "append", available_now, processing_time)


def _write_versions(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("version", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(path))
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key of a table written by an update-mode stream."""
    versions = spark.read.parquet(path)
    cols = [c for c in versions.columns if c not in keys and c != "version"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*cols), "version").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def compact_versions(spark: SparkSession, path: str, keys: list[str], out_path: str) -> DataFrame:
    """Write the newest version of every key as a single version at ``out_path``.

    The copy holds one row per key under the highest version seen, so a
    stream restarted on it keeps adding newer versions above it.
    """
    top = spark.read.parquet(path).agg(F.max("version")).first()[0]
    (read_latest(spark, path, keys).withColumn("version", F.lit(top).cast("long"))
     .write.mode("overwrite").partitionBy("version").parquet(out_path))
    return read_latest(spark, out_path, keys)


def daily_usage_stream(stream: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Per bay and arrival date: stays, occupied and violations, updated by every batch."""
    return _start(daily_bay_usage(stream), _write_versions(table_path), checkpoint, "update",
                  available_now, processing_time)


def read_daily_usage(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["bay_id", "day"]).select(
        "bay_id", "day", "stays", "occupied", "violations")


def violation_totals(stays: DataFrame) -> DataFrame:
    """Per bay: rows seen, violations and the latest arrival (rows without a bay skipped)."""
    return (stays.where(F.col("bay_id").isNotNull()).groupBy("bay_id")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count_if(F.col("in_violation") == 1).alias("violations"),
                 F.max("arrival_time").alias("last_arrival")))


def violation_totals_stream(stream: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Running per-bay totals of stays and violations."""
    return _start(violation_totals(stream), _write_versions(table_path), checkpoint, "update",
                  available_now, processing_time)


def read_violation_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return read_latest(spark, table_path, ["bay_id"]).select(
        "bay_id", "stays", "violations", "last_arrival")


def area_key(area: F.Column) -> F.Column:
    """Area names folded to one spelling: trimmed and lower-cased."""
    return F.lower(F.trim(area))


def hourly_area_usage(stays: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Occupied stays per area and hour of departure, closed once the watermark passes the hour."""
    occupied = stays.where((F.col("vehicle_present") == 1) & F.col("departure_time").isNotNull())
    return (occupied.withWatermark("departure_time", lateness)
            .groupBy(area_key(F.col("area_name")).alias("area"),
                     F.window("departure_time", "1 hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("occupied"))
            .select("area", F.col("hour.start").alias("hour_start"),
                    F.col("hour.end").alias("hour_end"), "occupied"))


def windowed_usage_stream(stream: DataFrame, table_path: str, checkpoint: str,
                          lateness: str = "2 hours", available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Append each closed hour's counts; rows behind the watermark are dropped."""
    return _start(hourly_area_usage(stream, lateness), _write_versions(table_path), checkpoint,
                  "append", available_now, processing_time)


def read_windowed_usage(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("area", "hour_start", "hour_end", "occupied")
