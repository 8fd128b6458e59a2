"""Bay outlines: centroids, the current version of each bay, located points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.geometry import add_centroid

# Layout of last_edit in the outline feed, e.g. 20160719225758.
LAST_EDIT_FORMAT = "yyyyMMddHHmmss"


def bay_centroids(shapes: DataFrame, wkt_col: str = "the_geom") -> DataFrame:
    """Add latitude and longitude (planar area-weighted centroid) to every outline row."""
    return add_centroid(shapes, wkt_col)


def current_bays(shapes: DataFrame) -> DataFrame:
    """One row per bay: its latest outline version, with its centroid.

    last_edit is parsed from yyyyMMddHHmmss (other text gives NULL, which ranks
    lowest). Remaining ties go to the greatest (the_geom, marker_id, meter_id,
    rd_seg_id, rd_seg_dsc). The pick is a ``max`` over a struct, an aggregate
    Spark merges map-side, so a bay with many versions costs one partial row
    per task.
    """
    versions = shapes.withColumn(
        "last_edit", F.try_to_timestamp(F.col("last_edit"), F.lit(LAST_EDIT_FORMAT)))
    latest = (versions.groupBy("bay_id")
              .agg(F.max(F.struct("last_edit", "the_geom", "marker_id", "meter_id",
                                  "rd_seg_id", "rd_seg_dsc")).alias("v")))
    picked = latest.select(
        "bay_id", "v.the_geom", "v.marker_id", "v.meter_id", "v.last_edit",
        "v.rd_seg_id", "v.rd_seg_dsc")
    return bay_centroids(picked)


def bay_points(shapes: DataFrame) -> DataFrame:
    """(bay_id, latitude, longitude) for every outline row, repeats kept."""
    return bay_centroids(shapes.select("bay_id", "the_geom")).select(
        "bay_id", "latitude", "longitude")
