"""Reference SQL (DuckDB dialect) for outline centroids, shared by the located queries.

``CENTROID_CTE`` defines ``shape_centroids``: every bay_shapes row with its
planar area-weighted centroid as latitude and longitude. It is written with
list lambdas, independently of the Spark expression in
``curbside.functions.geometry``, so the two can check each other.
"""

from __future__ import annotations

_NUM = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
_PT = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_PT}(\s*,\s*{_PT})*\s*\)"
_POLY = rf"\(\s*{_RING}(\s*,\s*{_RING})*\s*\)"
_POLYGON = rf"\s*(?i:POLYGON)\s*{_POLY}\s*"
_MULTI = rf"\s*(?i:MULTIPOLYGON)\s*\(\s*{_POLY}(\s*,\s*{_POLY})*\s*\)\s*"
_POLYGON_BODY = r"^\s*(?i:POLYGON)\s*\(\s*\((.*)\)\s*\)\s*$"
_MULTI_BODY = r"^\s*(?i:MULTIPOLYGON)\s*\(\s*\(\s*\((.*)\)\s*\)\s*\)\s*$"
_PART_SEP = r"\)\s*\)\s*,\s*\(\s*\("
_RING_SEP = r"\)\s*,\s*\("


def _edge_sum(term: str) -> str:
    """Sum of ``term`` over the edges i -> j of a ring g with relative coordinates."""
    return (f"list_sum(list_transform(range(1, len(g.dx) + 1), lambda i: "
            f"{term.replace('J', '(i % len(g.dx) + 1)')}))")


_CROSS = "(g.dx[i] * g.dy[J] - g.dx[J] * g.dy[i])"

CENTROID_CTE = f"""
shape_parts AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(the_geom, '{_POLYGON}')
        THEN [regexp_extract(the_geom, '{_POLYGON_BODY}', 1)]
      WHEN regexp_full_match(the_geom, '{_MULTI}')
        THEN regexp_split_to_array(regexp_extract(the_geom, '{_MULTI_BODY}', 1), '{_PART_SEP}')
    END AS parts
  FROM bay_shapes
),
shape_rings AS (
  SELECT *,
    flatten(list_transform(parts, lambda p: list_transform(
      regexp_split_to_array(p, '{_RING_SEP}'),
      lambda r, k: {{'role': CASE WHEN k = 1 THEN 1.0 ELSE -1.0 END,
                     'pts': list_transform(regexp_split_to_array(trim(r), '\\s*,\\s*'),
                              lambda t: list_transform(regexp_split_to_array(trim(t), '\\s+'),
                                                       lambda v: CAST(v AS DOUBLE)))}}))) AS rings
  FROM shape_parts
),
shape_relative AS (
  SELECT *,
    list_transform(rings, lambda g: {{'role': g.role, 'x0': g.pts[1][1], 'y0': g.pts[1][2],
      'dx': list_transform(g.pts, lambda q: q[1] - g.pts[1][1]),
      'dy': list_transform(g.pts, lambda q: q[2] - g.pts[1][2])}}) AS rel
  FROM shape_rings
),
shape_moments AS (
  SELECT *,
    list_transform(rel, lambda g: {{'role': g.role, 'x0': g.x0, 'y0': g.y0,
      'a2': {_edge_sum(_CROSS)},
      'sx': {_edge_sum(f"(g.dx[i] + g.dx[J]) * {_CROSS}")},
      'sy': {_edge_sum(f"(g.dy[i] + g.dy[J]) * {_CROSS}")}}}) AS mom
  FROM shape_relative
),
shape_weights AS (
  SELECT *,
    list_sum(list_transform(mom, lambda g: g.role * abs(g.a2) / 2)) AS w_total,
    list_sum(list_transform(mom, lambda g: g.role * abs(g.a2) / 2 * g.x0
                                         + g.role * sign(g.a2) * g.sx / 6)) AS wx_total,
    list_sum(list_transform(mom, lambda g: g.role * abs(g.a2) / 2 * g.y0
                                         + g.role * sign(g.a2) * g.sy / 6)) AS wy_total
  FROM shape_moments
),
shape_centroids AS (
  SELECT * EXCLUDE (parts, rings, rel, mom, w_total, wx_total, wy_total),
    CASE WHEN w_total <> 0 THEN wy_total / w_total END AS latitude,
    CASE WHEN w_total <> 0 THEN wx_total / w_total END AS longitude
  FROM shape_weights
)"""
