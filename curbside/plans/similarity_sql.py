"""Reference SQL (DuckDB dialect) for bay vectors, cosine search and the similarity page."""

from __future__ import annotations

from curbside.plans.centroid_sql import CENTROID_CTE

TARGET = 7734

BAY_VECTORS_CTE = """
typed_vectors AS (
  SELECT TRY_CAST(node_name AS DECIMAL(38, 9)) AS d, node_index, emb
  FROM node_vectors WHERE node_type = 'BayId'
),
bay_vectors AS (
  SELECT CAST(d AS BIGINT) AS bay_id, node_index, emb FROM (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY node_index) AS pick
    FROM typed_vectors WHERE d IS NOT NULL AND d = floor(d))
  WHERE pick = 1
)"""

_COSINE = """CASE WHEN list_dot_product(CAST(a.emb AS DOUBLE[]), CAST(a.emb AS DOUBLE[])) > 0
                   AND list_dot_product(CAST(b.emb AS DOUBLE[]), CAST(b.emb AS DOUBLE[])) > 0
              THEN list_dot_product(CAST(a.emb AS DOUBLE[]), CAST(b.emb AS DOUBLE[]))
                   / (sqrt(list_dot_product(CAST(a.emb AS DOUBLE[]), CAST(a.emb AS DOUBLE[])))
                      * sqrt(list_dot_product(CAST(b.emb AS DOUBLE[]), CAST(b.emb AS DOUBLE[]))))
         END"""

SCORES_CTE = BAY_VECTORS_CTE + f""",
scores AS (
  SELECT a.bay_id AS bay_id_1, b.bay_id AS bay_id_2, {_COSINE} AS similarity
  FROM bay_vectors a JOIN bay_vectors b ON a.bay_id = {TARGET} AND b.bay_id <> a.bay_id
),
nearest AS (
  SELECT * FROM (
    SELECT bay_id_1, CAST(row_number() OVER (ORDER BY similarity DESC, bay_id_2) AS INTEGER) AS rank,
           bay_id_2, similarity
    FROM scores WHERE similarity > 0.6)
  WHERE rank <= 5
)"""

BAY_ATTRIBUTES_CTE = """
attributes AS (
  SELECT DISTINCT s.bay_id, s.device_id, s.street_marker, s.sign_plate_id, s.area_name,
         s.street_id, s.between_street1_id, s.between_street2_id, s.side_of_street,
         b.marker_id, b.meter_id, b.rd_seg_id
  FROM parking_stays s LEFT JOIN bay_shapes b ON s.bay_id = b.bay_id
)"""

EMBEDDINGS_OF_TYPE_SQL = f"WITH {BAY_VECTORS_CTE} SELECT bay_id, node_index, emb FROM bay_vectors"

EMBEDDED_BAYS_SQL = f"WITH {BAY_VECTORS_CTE} SELECT bay_id FROM bay_vectors ORDER BY bay_id"

COSINE_SCORES_SQL = f"WITH {SCORES_CTE} SELECT bay_id_1, bay_id_2, similarity FROM scores"

NEAREST_BAYS_SQL = f"WITH {SCORES_CTE} SELECT * FROM nearest"

BAY_ATTRIBUTES_SQL = f"WITH {BAY_ATTRIBUTES_CTE} SELECT * FROM attributes"

SIMILARITY_REPORT_SQL = f"""
WITH {SCORES_CTE}, {BAY_ATTRIBUTES_CTE}
SELECT CAST({TARGET} AS BIGINT) AS bay_id_1, CAST(NULL AS BIGINT) AS bay_id_2,
       CAST(NULL AS DOUBLE) AS similarity, 0 AS row_num, attributes.*
FROM attributes WHERE bay_id = {TARGET}
UNION ALL
SELECT n.bay_id_1, n.bay_id_2, n.similarity, n.rank AS row_num, attributes.*
FROM nearest n LEFT JOIN attributes ON n.bay_id_2 = attributes.bay_id
"""

SIMILAR_BAYS_MAP_SQL = f"""
WITH {SCORES_CTE}, {CENTROID_CTE},
shown AS (
  SELECT bay_id, 0 AS rank, CAST(NULL AS DOUBLE) AS similarity
  FROM bay_vectors WHERE bay_id = {TARGET}
  UNION ALL
  SELECT bay_id_2, rank, similarity FROM nearest
),
placed AS (
  SELECT c.bay_id, s.rank, s.similarity, c.latitude, c.longitude
  FROM shown s JOIN shape_centroids c ON s.bay_id = c.bay_id
)
SELECT *, AVG(latitude) OVER () AS centre_latitude, AVG(longitude) OVER () AS centre_longitude
FROM placed
"""

ALL_BAYS_NEAREST_SQL = f"""
WITH {BAY_VECTORS_CTE},
scores AS (
  SELECT a.bay_id AS bay_id_1, b.bay_id AS bay_id_2, {_COSINE} AS similarity
  FROM bay_vectors a JOIN bay_vectors b ON b.bay_id <> a.bay_id
)
SELECT * FROM (
  SELECT bay_id_1,
         CAST(row_number() OVER (PARTITION BY bay_id_1 ORDER BY similarity DESC, bay_id_2)
              AS INTEGER) AS rank,
         bay_id_2, similarity
  FROM scores WHERE similarity > 0.6)
WHERE rank <= 5
"""

VIOLATIONS_AGAINST_SIMILAR_BAYS_SQL = f"""
WITH clean AS (
  SELECT DISTINCT * EXCLUDE (received_at) FROM parking_stays WHERE bay_id IS NOT NULL AND arrival_time <= departure_time
), totals AS (
  SELECT bay_id, COUNT(in_violation) AS labelled, COUNT(*) FILTER (WHERE in_violation = 1) AS violations
  FROM clean GROUP BY 1 HAVING COUNT(in_violation) > 0
), peers AS (
  SELECT bay_id_1 AS bay_id, CAST(COUNT(*) AS INTEGER) AS peers, SUM(violations) / SUM(labelled) AS peer_rate
  FROM ({ALL_BAYS_NEAREST_SQL}) n JOIN totals ON totals.bay_id = n.bay_id_2 GROUP BY 1
)
SELECT bay_id, labelled, violations, violations / labelled AS violation_rate, peers, peer_rate, violation_rate - peer_rate AS difference
FROM totals JOIN peers USING (bay_id)
"""
