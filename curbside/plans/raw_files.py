"""From the raw CSV files of the feed to tables and to the usage dashboard.

A folder of raw files holds ``parking_stays.csv``, ``bay_shapes.csv``, ``bay_rules.csv`` and ``holiday_dates.csv``, each one file
or a folder of files with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import geo, usage
from curbside.session import run_dir, use_wall_clock
from curbside.sources import tables

DELIVERED_AT = "2020-07-01 00:00:00"


def raw_stays(spark: SparkSession, raw_dir: str, delivered_at: str = DELIVERED_AT) -> DataFrame:
    """The stays of the raw files, all received at ``delivered_at``: the files don't say when."""
    use_wall_clock(spark)
    stays = tables.read_sessions_csv(spark, f"{raw_dir}/{tables.STAYS}.csv")
    return stays.withColumn("received_at", F.lit(delivered_at).cast("timestamp"))


def import_raw_files(spark: SparkSession, raw_dir: str, delivered_at: str = DELIVERED_AT, out_path: str | None = None) -> DataFrame:
    """Load the four raw files into a folder of tables for all other jobs, replacing earlier ones; return the stays.

    A field that can't be read as its type is NULL, and its record stays. A run that fails may leave some tables
    replaced and others not; run it again.
    """
    out = out_path or run_dir(spark, "tables")
    found = {
        tables.STAYS: raw_stays(spark, raw_dir, delivered_at),
        tables.SHAPES: tables.read_shapes_csv(spark, f"{raw_dir}/{tables.SHAPES}.csv"),
        tables.RULES: tables.read_rules_csv(spark, f"{raw_dir}/{tables.RULES}.csv"),
        tables.HOLIDAYS: tables.read_holidays_csv(spark, f"{raw_dir}/{tables.HOLIDAYS}.csv"),
    }
    for name, table in found.items():
        tables.write_table(table, f"{out}/{name}.parquet")
    return tables.read_stays(spark, out)


def usage_dashboard(spark: SparkSession, raw_dir: str, start: str = "2020-01-01", end: str = "2020-01-31", flag: str = "vehicle_present",
                    order_by: str = "daily_average", n: int = 10, heatmap_path: str | None = None) -> DataFrame:
    """Both usage pages from raw files: the top n bays, and the heatmap of all located bays, also written as CSV.

    The top bays count stays on all dates from ``start`` to ``end``; the heatmap stops where ``end`` begins.
    """
    stays = raw_stays(spark, raw_dir)
    points = geo.bay_points(tables.read_shapes_csv(spark, f"{raw_dir}/{tables.SHAPES}.csv"))
    path = heatmap_path or run_dir(spark, "heatmap")
    tables.export_csv(usage.usage_heatmap(stays, points, f"{start} 00:00:00", f"{end} 00:00:00", flag), path)
    heatmap = spark.read.csv(path, header=True, schema="bay_id bigint, latitude double, longitude double, total bigint")
    top = usage.top_bays(stays, start, end, flag, order_by, n)
    columns = ["panel", "rank", "bay_id", "operating_days", "total", "daily_average", "latitude", "longitude"]
    return (top.withColumn("panel", F.lit("top")).unionByName(heatmap.withColumn("panel", F.lit("heatmap")), allowMissingColumns=True)
            .select(*columns))
