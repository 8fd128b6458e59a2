"""Readers and writers for the five sensor tables and the derived tables.

Columnar Parquet is the working format: scans push filters and column
selections down, and every job below reads only the columns it needs.
Raw feed files arrive as CSV with a header; their readers bind columns by
position to a fixed schema, so a malformed value becomes NULL instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.session import use_wall_clock

STAYS = "parking_stays"
SHAPES = "bay_shapes"
RULES = "bay_rules"
HOLIDAYS = "holiday_dates"
VECTORS = "node_vectors"

# The 19 columns that describe one sensor stay; received_at is delivery metadata.
STAY_COLUMNS = [
    "device_id", "arrival_time", "departure_time", "duration_minutes", "street_marker",
    "sign_plate_id", "sign", "area_name", "street_id", "street_name",
    "between_street1_id", "between_street1", "between_street2_id", "between_street2",
    "side_of_street", "side_name", "bay_id", "in_violation", "vehicle_present",
]

# Field groups of one restriction slot, in the order the feed lays them out.
RULE_FIELDS = [
    ("description", T.StringType()), ("disability_ext", T.IntegerType()),
    ("duration", T.IntegerType()), ("effective_on_ph", T.IntegerType()),
    ("end_time", T.StringType()), ("exemption", T.StringType()),
    ("from_day", T.IntegerType()), ("start_time", T.StringType()),
    ("to_day", T.IntegerType()), ("type_desc", T.StringType()),
]
RULE_SLOTS = 6


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder, with times read as wall clock."""
    use_wall_clock(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAYS)


def read_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHAPES)


def read_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULES)


def read_holiday_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOLIDAYS)


def read_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VECTORS)


# ---------------------------------------------------------------- raw CSV feeds

SESSION_CSV_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("departure_time", T.TimestampType()),
    T.StructField("duration_minutes", T.IntegerType()),
    T.StructField("street_marker", T.StringType()),
    T.StructField("sign_plate_id", T.LongType()),
    T.StructField("sign", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("street_id", T.LongType()),
    T.StructField("street_name", T.StringType()),
    T.StructField("between_street1_id", T.LongType()),
    T.StructField("between_street1", T.StringType()),
    T.StructField("between_street2_id", T.LongType()),
    T.StructField("between_street2", T.StringType()),
    T.StructField("side_of_street", T.IntegerType()),
    T.StructField("side_name", T.StringType()),
    T.StructField("bay_id", T.LongType()),
    T.StructField("in_violation", T.IntegerType()),
    T.StructField("vehicle_present", T.IntegerType()),
])

# The stored sensor table: the 19 feed columns plus the delivery time.
STAY_SCHEMA = T.StructType(
    SESSION_CSV_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

SHAPE_CSV_SCHEMA = T.StructType([
    T.StructField("the_geom", T.StringType()),
    T.StructField("marker_id", T.StringType()),
    T.StructField("meter_id", T.StringType()),
    T.StructField("bay_id", T.LongType()),
    T.StructField("last_edit", T.StringType()),
    T.StructField("rd_seg_id", T.LongType()),
    T.StructField("rd_seg_dsc", T.StringType()),
])

RULE_CSV_SCHEMA = T.StructType(
    [T.StructField("bay_id", T.LongType()), T.StructField("device_id", T.LongType())]
    + [T.StructField(f"{name}{slot}", dtype)
       for name, dtype in RULE_FIELDS for slot in range(1, RULE_SLOTS + 1)])

HOLIDAY_CSV_SCHEMA = T.StructType([T.StructField("holiday", T.DateType())])

# How raw CSV files hold text, so that every value survives: a quote is doubled, a field may hold line breaks, blanks count, and
# an empty field is NULL while a quoted empty one is an empty text. Files with line breaks in fields can't be split between
# tasks, so a feed should come in many; ours have a bounded number of rows each.
ROWS_PER_CSV_FILE = 250_000
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_READ = CSV_TEXT | {"multiLine": True, "mode": "PERMISSIVE", "nullValue": "\0", "emptyValue": ""}

# Timestamp layout of the sensor feed, e.g. 01/31/2020 09:05:00 PM.
SESSION_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
HOLIDAY_DATE_FORMAT = "yyyy-MM-dd"


def read_sessions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of the raw sensor feed: 19 columns, 12-hour timestamps."""
    return spark.read.csv(path, schema=SESSION_CSV_SCHEMA, timestampFormat=SESSION_TIME_FORMAT, **CSV_READ)


def read_shapes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of the bay outline file; last_edit stays text (yyyyMMddHHmmss)."""
    return spark.read.csv(path, schema=SHAPE_CSV_SCHEMA, **CSV_READ)


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed scan of the 62-column restriction file; times stay HH:mm:ss text."""
    return spark.read.csv(path, schema=RULE_CSV_SCHEMA, **CSV_READ)


def read_holidays_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, schema=HOLIDAY_CSV_SCHEMA, dateFormat=HOLIDAY_DATE_FORMAT, **CSV_READ)


def write_sessions_csv(df: DataFrame, path: str) -> None:
    """Write stays in the raw feed layout (used to exchange data with the feed)."""
    df.select(*STAY_COLUMNS).write.mode("overwrite").options(
        timestampFormat=SESSION_TIME_FORMAT, maxRecordsPerFile=ROWS_PER_CSV_FILE, **CSV_TEXT).csv(path)


# ---------------------------------------------------------------- derived tables

def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path``; a rerun never appends."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as a CSV folder with a header line, replacing earlier output."""
    df.write.mode("overwrite").options(dateFormat=HOLIDAY_DATE_FORMAT, maxRecordsPerFile=ROWS_PER_CSV_FILE, **CSV_TEXT).csv(path)


def write_embeddings(vectors: DataFrame, path: str) -> None:
    """Store node vectors (node_index, node_type, node_name, emb) as Parquet."""
    write_table(vectors, path)


def read_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Reload stored vectors; needs no other table."""
    return spark.read.parquet(path)


def write_graph(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Store a graph as two Parquet tables: ``nodes`` and ``edges`` (src, dst ids)."""
    write_table(nodes, f"{path}/nodes")
    write_table(edges, f"{path}/edges")


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/edges")


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Expose DataFrames to ad-hoc SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_table_folder(spark: SparkSession, tables_dir: str) -> None:
    """Register the five sensor tables of a folder as temporary views."""
    register_views(spark, **{name: read_table(spark, tables_dir, name)
                             for name in (STAYS, SHAPES, RULES, HOLIDAYS, VECTORS)})
