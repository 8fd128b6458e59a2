"""Dashboard jobs: top-N bays, active stays, heatmaps, bay positions, daily usage.

Each job takes a SparkSession and a folder holding the sensor tables as
Parquet, applies the dashboard's standing parameters and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the tables as views; the test suite runs them in DuckDB as an independent
check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from curbside.operators import geo, usage
from curbside.plans.centroid_sql import CENTROID_CTE
from curbside.session import run_dir
from curbside.sources import tables

JANUARY = ("2020-01-01", "2020-01-31")
APRIL = ("2020-04-01", "2020-04-30")
JANUARY_INSTANTS = ("2020-01-01 00:00:00", "2020-01-31 00:00:00")
APRIL_INSTANTS = ("2020-04-01 00:00:00", "2020-04-30 00:00:00")
MAP_BAYS = [7734, 1015, 2015, 3144, 4194]


def top_bays_report(spark: SparkSession, tables_dir: str, start: str = JANUARY[0],
                    end: str = JANUARY[1], flag: str = "vehicle_present",
                    order_by: str = "daily_average", n: int = 10) -> DataFrame:
    """The dashboard's top-N table: busiest bays by daily average of occupied stays."""
    return usage.top_bays(tables.read_stays(spark, tables_dir), start, end, flag, order_by, n)


def top_bays_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 bays by number of stays in violation during January 2020."""
    return usage.top_bays(tables.read_stays(spark, tables_dir), *JANUARY, "in_violation",
                          "total", 10)


def top_bays_by_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 bays by violations per operating day during April 2020."""
    return usage.top_bays(tables.read_stays(spark, tables_dir), *APRIL, "in_violation",
                          "daily_average", 10)


def active_stays_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays in violation touching January 2020, whole end day included."""
    return usage.active_stays(tables.read_stays(spark, tables_dir), *JANUARY,
                              "in_violation", grain="date")


def active_stays_by_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied stays overlapping January 2020 as instants, ending at 2020-01-31 00:00."""
    return usage.active_stays(tables.read_stays(spark, tables_dir), *JANUARY_INSTANTS,
                              "vehicle_present", grain="instant")


def daily_bay_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bay and arrival date: stays, occupied stays and violations."""
    return usage.daily_bay_usage(tables.read_stays(spark, tables_dir))


def bay_hourly_profile(spark: SparkSession, tables_dir: str, start: str = JANUARY[0],
                       end: str = JANUARY[1]) -> DataFrame:
    """Occupied stays per bay and arrival hour of day in January 2020: each bay's daily rhythm."""
    return usage.hourly_profile(tables.read_stays(spark, tables_dir), start, end)


def bay_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied stays per occupied hour, per bay and day: how well time limits rotate parkers."""
    return usage.bay_turnover(tables.read_stays(spark, tables_dir))


def bay_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid of every outline row, as latitude and longitude."""
    shapes = tables.read_shapes(spark, tables_dir).select("bay_id", "last_edit", "the_geom")
    return geo.bay_centroids(shapes)


def locate_bays(spark: SparkSession, tables_dir: str, bay_ids=None) -> DataFrame:
    """Map-marker positions of a set of bays, one row per outline row."""
    points = geo.bay_points(tables.read_shapes(spark, tables_dir))
    return usage.locate_bays(points, MAP_BAYS if bay_ids is None else bay_ids)


def group_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One centre per road segment: mean position of its current bays."""
    current = geo.current_bays(tables.read_shapes(spark, tables_dir))
    return usage.group_centres(current, "rd_seg_id").select(
        "rd_seg_id", "bays", "latitude", "longitude")


def usage_heatmap_with_unlocated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied stays per bay and outline centroid in April 2020, unlocated bays kept."""
    return usage.usage_heatmap(
        tables.read_stays(spark, tables_dir), geo.bay_points(tables.read_shapes(spark, tables_dir)),
        *APRIL_INSTANTS, "vehicle_present", keep_unlocated=True)


HEATMAP_SCHEMA = T.StructType([
    T.StructField("bay_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("total", T.LongType())])


def heatmap_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Occupied stays per located outline in January 2020, written as CSV for the map.

    Returns the rows read back from the written CSV folder.
    """
    heat = usage.usage_heatmap(
        tables.read_stays(spark, tables_dir), geo.bay_points(tables.read_shapes(spark, tables_dir)),
        *JANUARY_INSTANTS, "vehicle_present", keep_unlocated=False)
    path = out_path or run_dir(spark, "heatmap_export")
    tables.export_csv(heat, path)
    return spark.read.csv(path, header=True, schema=HEATMAP_SCHEMA)


# ------------------------------------------------------------------ reference SQL

_TOP_BAYS_SQL = """
WITH q AS (
  SELECT bay_id, CAST(arrival_time AS DATE) AS a, CAST(departure_time AS DATE) AS d
  FROM parking_stays
  WHERE {flag} = 1
    AND CAST(departure_time AS DATE) >= DATE '{start}'
    AND CAST(arrival_time AS DATE) <= DATE '{end}'
), g AS (
  SELECT bay_id, CAST(date_diff('day', MIN(a), MAX(d)) + 1 AS INTEGER) AS operating_days,
         COUNT(*) AS total
  FROM q GROUP BY bay_id
), s AS (
  SELECT bay_id, operating_days, total,
         CASE WHEN operating_days = 0 THEN NULL
              ELSE CAST(total AS DOUBLE) / operating_days END AS daily_average
  FROM g
)
SELECT CAST(row_number() OVER (ORDER BY {order_by} DESC NULLS LAST, bay_id ASC NULLS LAST)
            AS INTEGER) AS rank,
       bay_id, operating_days, total, daily_average
FROM s
ORDER BY rank
LIMIT 10
"""

TOP_BAYS_BY_TOTAL_SQL = _TOP_BAYS_SQL.format(
    flag="in_violation", start=JANUARY[0], end=JANUARY[1], order_by="total")
TOP_BAYS_BY_DAILY_AVERAGE_SQL = _TOP_BAYS_SQL.format(
    flag="in_violation", start=APRIL[0], end=APRIL[1], order_by="daily_average")
TOP_BAYS_REPORT_SQL = _TOP_BAYS_SQL.format(
    flag="vehicle_present", start=JANUARY[0], end=JANUARY[1], order_by="daily_average")

ACTIVE_STAYS_BY_DATE_SQL = f"""
SELECT * FROM parking_stays
WHERE in_violation = 1
  AND CAST(departure_time AS DATE) >= DATE '{JANUARY[0]}'
  AND CAST(arrival_time AS DATE) <= DATE '{JANUARY[1]}'
"""

ACTIVE_STAYS_BY_INSTANT_SQL = f"""
SELECT * FROM parking_stays
WHERE vehicle_present = 1
  AND arrival_time <= TIMESTAMPTZ '{JANUARY_INSTANTS[1]}+00'
  AND departure_time >= TIMESTAMPTZ '{JANUARY_INSTANTS[0]}+00'
"""

DAILY_BAY_USAGE_SQL = """
SELECT bay_id, CAST(arrival_time AS DATE) AS day, COUNT(*) AS stays,
       COUNT(*) FILTER (WHERE vehicle_present = 1) AS occupied,
       COUNT(*) FILTER (WHERE in_violation = 1) AS violations
FROM parking_stays
WHERE bay_id IS NOT NULL AND arrival_time IS NOT NULL
GROUP BY 1, 2
"""

BAY_CENTROIDS_SQL = f"""
WITH {CENTROID_CTE}
SELECT bay_id, last_edit, the_geom, latitude, longitude FROM shape_centroids
"""

LOCATE_BAYS_SQL = f"""
WITH {CENTROID_CTE}
SELECT bay_id, latitude, longitude FROM shape_centroids
WHERE bay_id IN ({', '.join(str(b) for b in MAP_BAYS)})
"""

_CURRENT_BAYS_CTE = f"""{CENTROID_CTE},
current_bays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY bay_id
      ORDER BY try_strptime(last_edit, '%Y%m%d%H%M%S') DESC NULLS LAST,
               the_geom DESC NULLS LAST, marker_id DESC NULLS LAST, meter_id DESC NULLS LAST,
               rd_seg_id DESC NULLS LAST, rd_seg_dsc DESC NULLS LAST) AS pick
    FROM shape_centroids)
  WHERE pick = 1
)"""

GROUP_CENTRES_SQL = f"""
WITH {_CURRENT_BAYS_CTE}
SELECT rd_seg_id,
       COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS bays,
       AVG(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
       AVG(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
FROM current_bays GROUP BY rd_seg_id
"""

_HEATMAP_SQL = """
WITH {cte}
SELECT s.bay_id, c.latitude, c.longitude, COUNT(*) AS total
FROM parking_stays s
{join} JOIN shape_centroids c ON s.bay_id = c.bay_id
WHERE s.vehicle_present = 1
  AND s.arrival_time <= TIMESTAMPTZ '{end}+00'
  AND s.departure_time >= TIMESTAMPTZ '{start}+00'
  {extra}
GROUP BY 1, 2, 3
"""

HEATMAP_EXPORT_SQL = _HEATMAP_SQL.format(
    cte=CENTROID_CTE, join="", start=JANUARY_INSTANTS[0], end=JANUARY_INSTANTS[1],
    extra="AND c.latitude IS NOT NULL AND c.longitude IS NOT NULL")
USAGE_HEATMAP_WITH_UNLOCATED_SQL = _HEATMAP_SQL.format(
    cte=CENTROID_CTE, join="LEFT", start=APRIL_INSTANTS[0], end=APRIL_INSTANTS[1], extra="")

BAY_HOURLY_PROFILE_SQL = f"""
SELECT bay_id, CAST(hour(arrival_time) AS INTEGER) AS hour, COUNT(*) AS stays
FROM parking_stays
WHERE vehicle_present = 1 AND bay_id IS NOT NULL
  AND CAST(arrival_time AS DATE) BETWEEN DATE '{JANUARY[0]}' AND DATE '{JANUARY[1]}'
GROUP BY 1, 2
"""

BAY_TURNOVER_SQL = """
WITH o AS (
  SELECT bay_id, CAST(arrival_time AS DATE) AS day,
         epoch(departure_time) - epoch(arrival_time) AS seconds
  FROM parking_stays
  WHERE vehicle_present = 1 AND bay_id IS NOT NULL AND departure_time >= arrival_time
)
SELECT bay_id, day, COUNT(*) AS stays, SUM(seconds) / 3600.0 AS occupied_hours,
       CASE WHEN SUM(seconds) = 0 THEN NULL ELSE COUNT(*) / (SUM(seconds) / 3600.0) END AS turnover
FROM o GROUP BY 1, 2
"""
