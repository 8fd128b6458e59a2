"""Planar centroids of WKT bay outlines, computed with Spark array expressions.

``add_centroid`` runs inside the JVM with higher-order array functions, in a
few projections: one row in, one row out, no Python worker, no shuffle. A ring's centroid
comes from the shoelace sums, taken relative to the ring's first vertex so
that small bays at large coordinates keep their precision. Outer rings weigh
by their area, holes by minus theirs, and the parts of a MULTIPOLYGON add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_POINT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_POINT}(?:\s*,\s*{_POINT})*+\s*\)"
_POLY = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*+\s*\)"
# A complete, well-formed WKT polygon or multipolygon (anything else has no centroid).
POLYGON_PATTERN = rf"^\s*(?i:POLYGON)\s*{_POLY}\s*$"
MULTIPOLYGON_PATTERN = rf"^\s*(?i:MULTIPOLYGON)\s*\(\s*{_POLY}(?:\s*,\s*{_POLY})*+\s*\)\s*$"

_POLYGON_BODY = r"^\s*(?i:POLYGON)\s*\(\s*\((.*)\)\s*\)\s*$"
_MULTIPOLYGON_BODY = r"^\s*(?i:MULTIPOLYGON)\s*\(\s*\(\s*\((.*)\)\s*\)\s*\)\s*$"
_PART_SEPARATOR = r"\)\s*\)\s*,\s*\(\s*\("
_RING_SEPARATOR = r"\)\s*,\s*\("


def _parse_ring(ring_text: Column, role: Column) -> Column:
    """struct(role, pts) with pts the ring's vertices as struct(x, y)."""
    pts = F.transform(
        F.split(F.trim(ring_text), r"\s*,\s*"),
        lambda t: F.struct(F.get(F.split(F.trim(t), r"\s+"), 0).try_cast("double").alias("x"),
                           F.get(F.split(F.trim(t), r"\s+"), 1).try_cast("double").alias("y")))
    return F.struct(role.alias("role"), pts.alias("pts"))


def _ring_moments(ring: Column) -> Column:
    """Shoelace sums of one parsed ring, relative to its first vertex (x0, y0)."""
    pts = ring["pts"]
    n = F.size(pts)
    x0 = F.get(pts, 0)["x"]
    y0 = F.get(pts, 0)["y"]

    def add_edge(acc, i):
        j = F.when(i + 1 == n, F.lit(0)).otherwise(i + 1)
        x1 = F.get(pts, i)["x"] - x0
        y1 = F.get(pts, i)["y"] - y0
        x2 = F.get(pts, j)["x"] - x0
        y2 = F.get(pts, j)["y"] - y0
        cross = x1 * y2 - x2 * y1
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["sx"] + (x1 + x2) * cross).alias("sx"),
                        (acc["sy"] + (y1 + y2) * cross).alias("sy"))

    # Shoelace over every edge i -> i+1, wrapping to the first vertex.
    sums = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")),
        add_edge)
    return F.struct(ring["role"].alias("role"), x0.alias("x0"), y0.alias("y0"),
                    sums["a2"].alias("a2"), sums["sx"].alias("sx"), sums["sy"].alias("sy"))


def _weighted(m: Column) -> Column:
    """struct(w, wx, wy): w = role * |area|, and w times the ring centroid.

    w * (centroid - first vertex) reduces to role * sign(a2) * moment / 6.
    """
    w = m["role"] * F.abs(m["a2"]) / 2.0
    return F.struct(w.alias("w"),
                    (w * m["x0"] + m["role"] * F.signum(m["a2"]) * m["sx"] / 6.0).alias("wx"),
                    (w * m["y0"] + m["role"] * F.signum(m["a2"]) * m["sy"] / 6.0).alias("wy"))


def add_centroid(df: DataFrame, wkt_col: str = "the_geom", lat_col: str = "latitude",
                 lon_col: str = "longitude") -> DataFrame:
    """Add the planar area-weighted centroid of a WKT outline column.

    latitude is the centroid's y and longitude its x. Both are NULL when the
    text is NULL, EMPTY, truncated or malformed, neither POLYGON nor
    MULTIPOLYGON, or of zero area. The work is split into projections that
    each evaluate once: rings, their shoelace sums, the weighted total, the ratio.
    """
    geom = F.col(wkt_col)
    is_polygon = geom.rlike(POLYGON_PATTERN)
    is_multi = geom.rlike(MULTIPOLYGON_PATTERN)
    parts = (F.when(is_polygon, F.array(F.regexp_extract(geom, _POLYGON_BODY, 1)))
             .when(is_multi, F.split(F.regexp_extract(geom, _MULTIPOLYGON_BODY, 1),
                                     _PART_SEPARATOR)))
    rings = F.flatten(F.transform(
        parts,
        lambda part: F.transform(
            F.split(part, _RING_SEPARATOR),
            lambda text, k: _parse_ring(text, F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))))))
    total = F.aggregate(
        F.transform(F.col("_centroid_moments"), _weighted),
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, r: F.struct((acc["w"] + r["w"]).alias("w"),
                                (acc["wx"] + r["wx"]).alias("wx"),
                                (acc["wy"] + r["wy"]).alias("wy")))
    w = F.col("_centroid_total.w")
    return (df.withColumn("_centroid_rings", rings)
            .withColumn("_centroid_moments", F.transform("_centroid_rings", _ring_moments))
            .withColumn("_centroid_total", total)
            .withColumn(lat_col, F.when(w != 0.0, F.col("_centroid_total.wy") / w))
            .withColumn(lon_col, F.when(w != 0.0, F.col("_centroid_total.wx") / w))
            .drop("_centroid_rings", "_centroid_moments", "_centroid_total"))
