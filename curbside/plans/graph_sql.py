"""Reference SQL (DuckDB dialect) for the parts of the bay graph that have no free numbering."""

from __future__ import annotations

from curbside.operators.graph import NODE_TYPES, RELATIONS
from curbside.plans.similarity_sql import BAY_ATTRIBUTES_CTE

_TYPE = dict(NODE_TYPES)

EDGES_CTE = BAY_ATTRIBUTES_CTE + ",\nedges AS (\n" + "\n  UNION\n".join(
    f"  SELECT '{s}-{d}' AS relation, '{_TYPE[s]}' AS src_type, CAST({s} AS VARCHAR) AS src_name,"
    f" '{_TYPE[d]}' AS dst_type, CAST({d} AS VARCHAR) AS dst_name"
    f" FROM attributes WHERE {s} IS NOT NULL AND {d} IS NOT NULL"
    for s, d in RELATIONS) + "\n)"

NODES_CTE = EDGES_CTE + ",\nnodes AS (\n" + "\n  UNION\n".join(
    f"  SELECT '{t}' AS node_type, CAST({c} AS VARCHAR) AS node_name FROM attributes"
    f" WHERE {c} IS NOT NULL" for c, t in NODE_TYPES) + "\n)"

GRAPH_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"

GRAPH_NODE_DEGREES_SQL = f"""
WITH {NODES_CTE},
pairs AS (
  SELECT src_type AS a_type, src_name AS a_name, dst_type AS b_type, dst_name AS b_name FROM edges
  UNION
  SELECT dst_type, dst_name, src_type, src_name FROM edges
)
SELECT n.node_type, n.node_name,
       COUNT(p.b_name) FILTER (WHERE p.a_type <> p.b_type OR p.a_name <> p.b_name) AS degree
FROM nodes n LEFT JOIN pairs p ON n.node_type = p.a_type AND n.node_name = p.a_name
GROUP BY n.node_type, n.node_name
"""

# Node ids are free; this lists the (type, name) pairs the index must hold.
GRAPH_NODE_NAMES_SQL = f"WITH {NODES_CTE} SELECT node_type, node_name FROM nodes"
