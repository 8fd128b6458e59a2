"""Similarity jobs: bay vectors, cosine scores, nearest bays, the similarity page.

Reference SQL for the exact jobs lives in ``curbside.plans.similarity_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators import geo, graph, ingest, similarity, vectors
from curbside.plans.graph import stored_attributes
from curbside.session import run_dir
from curbside.sources import tables

TARGET_BAY = 7734
TOP_K = 5
THRESHOLD = 0.6
ATTRIBUTE_COLUMNS = graph.ATTRIBUTE_COLUMNS


def bay_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.embeddings_of_type(tables.read_vectors(spark, tables_dir))


def embeddings_of_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored vector per integer bay id."""
    return bay_vectors(spark, tables_dir)


def embedded_bays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted ids of the bays that have a stored vector, offered as similarity targets."""
    return bay_vectors(spark, tables_dir).select("bay_id").orderBy("bay_id")


def cosine_scores(spark: SparkSession, tables_dir: str, target: int = TARGET_BAY) -> DataFrame:
    """Cosine similarity of the target bay against every other bay with a vector."""
    return similarity.cosine_scores(bay_vectors(spark, tables_dir), target)


def nearest_bays(spark: SparkSession, tables_dir: str, target: int = TARGET_BAY,
                 k: int = TOP_K, threshold: float = THRESHOLD) -> DataFrame:
    """The k bays most similar to the target above the threshold, ranked from 1."""
    return similarity.nearest_bays(bay_vectors(spark, tables_dir), target, k, threshold)


def bay_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct combinations of a bay's sensor, street and outline attributes."""
    return graph.bay_attributes(tables.read_stays(spark, tables_dir),
                                tables.read_shapes(spark, tables_dir))


def report(neighbours: DataFrame, attributes: DataFrame, target: int) -> DataFrame:
    """The target's attribute rows at rank 0, then each neighbour's rows in rank order.

    ``neighbours`` has at most k rows, so it is broadcast into the join with
    the attribute rows.
    """
    head = (attributes.where(F.col("bay_id") == int(target))
            .select(F.lit(int(target)).cast("bigint").alias("bay_id_1"),
                    F.lit(None).cast("bigint").alias("bay_id_2"),
                    F.lit(None).cast("double").alias("similarity"),
                    F.lit(0).alias("row_num"), *ATTRIBUTE_COLUMNS))
    ranked = F.broadcast(neighbours.select("bay_id_1", "bay_id_2", "similarity",
                                           F.col("rank").alias("row_num")))
    tail = (ranked.join(attributes, ranked["bay_id_2"] == attributes["bay_id"], "left")
            .select("bay_id_1", "bay_id_2", "similarity", "row_num",
                    *[attributes[c] for c in ATTRIBUTE_COLUMNS]))
    return head.unionByName(tail).orderBy("row_num", *ATTRIBUTE_COLUMNS)


def similarity_report(spark: SparkSession, tables_dir: str, target: int = TARGET_BAY,
                      k: int = TOP_K, threshold: float = THRESHOLD) -> DataFrame:
    """The similarity page's table for a target bay."""
    return report(nearest_bays(spark, tables_dir, target, k, threshold),
                  bay_attributes(spark, tables_dir), target)


def similar_bays_map(spark: SparkSession, tables_dir: str, target: int = TARGET_BAY,
                     k: int = TOP_K, threshold: float = THRESHOLD) -> DataFrame:
    """Map rows of the similarity page: the target and its neighbours with positions and centre.

    The target is taken from the embedded bays (a bay without a vector shows
    nothing). The shown bays are at most k + 1, so their outline rows form a
    small, bounded result, and the centre is a mean over it.
    """
    chosen = embedded_bays(spark, tables_dir).where(F.col("bay_id") == int(target))
    shown = (chosen.select("bay_id", F.lit(0).alias("rank"),
                           F.lit(None).cast("double").alias("similarity"))
             .unionByName(nearest_bays(spark, tables_dir, target, k, threshold)
                          .select(F.col("bay_id_2").alias("bay_id"), "rank", "similarity")))
    points = geo.bay_points(tables.read_shapes(spark, tables_dir))
    rows = points.join(F.broadcast(shown), "bay_id")
    everything = Window.partitionBy()
    return rows.select(
        "bay_id", "rank", "similarity", "latitude", "longitude",
        F.avg(F.when(F.col("longitude").isNotNull(), F.col("latitude"))).over(everything)
        .alias("centre_latitude"),
        F.avg(F.when(F.col("latitude").isNotNull(), F.col("longitude"))).over(everything)
        .alias("centre_longitude"))


def similarity_page(spark: SparkSession, tables_dir: str, target: int = TARGET_BAY,
                    k: int = TOP_K, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Both tables of the similarity page for one target: the report and the map rows."""
    return (similarity_report(spark, tables_dir, target, k, threshold),
            similar_bays_map(spark, tables_dir, target, k, threshold))


def all_bays_nearest(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                     threshold: float = THRESHOLD) -> DataFrame:
    """Exact k nearest bays above the threshold for every bay with a vector."""
    return similarity.all_bays_nearest(bay_vectors(spark, tables_dir), k, threshold)


def approx_nearest_bays(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                        threshold: float = THRESHOLD) -> DataFrame:
    """Approximate k nearest bays above the threshold for every bay, among the nearest groups."""
    return similarity.approx_nearest_bays(bay_vectors(spark, tables_dir), k, threshold)


def violations_against_similar_bays(spark: SparkSession, tables_dir: str, k: int = TOP_K,
                                    threshold: float = THRESHOLD) -> DataFrame:
    """Each bay's violation rate against its most similar bays, to find misleading signs and faulty sensors."""
    stays = ingest.collapse_deliveries(tables.read_stays(spark, tables_dir)).where(F.col("in_violation").isNotNull())
    totals = stays.groupBy("bay_id").agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("in_violation") == 1).alias("violations"))
    return similarity.against_peers(totals, all_bays_nearest(spark, tables_dir, k, threshold))


def add_missing_bay_vectors(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Store the vectors again with one for every bay that had none, so that searches and policies cover all bays.

    The table has the form of the stored vectors and is named like them: ``out_path`` serves as the folder of later searches.
    Stored rows stay as they are; new ones are numbered after them.
    """
    path = f"{out_path or run_dir(spark, 'all-vectors')}/{tables.VECTORS}.parquet"
    stored = tables.read_vectors(spark, tables_dir).select("node_index", "node_type", "node_name", "emb")
    old = vectors.embeddings_of_type(stored)
    new = (vectors.missing_vectors(old, stored_attributes(spark, tables_dir))  # stored, so that stays are read once
           .select(F.lit(vectors.BAY_NODE_TYPE).alias("node_type"), F.col("bay_id").cast("string").alias("node_name"), "emb").checkpoint())
    last = stored.agg(F.max("node_index")).first()[0]
    ids = graph.dense_ids(new.select("node_type", "node_name"), offset=0 if last is None else last + 1)
    tables.write_embeddings(stored.union(ids.join(new, ["node_type", "node_name"]).select(*stored.columns)), path)
    is_new = F.when(F.col("known").isNull(), 1).otherwise(0).alias("is_new")
    return (vectors.embeddings_of_type(tables.read_embeddings(spark, path))
            .join(old.select("bay_id", F.lit(1).alias("known")), "bay_id", "left").select("bay_id", is_new, "emb"))
