"""Stored node vectors: one vector per integer bay id, and cosine similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.random_draw import uniform
from curbside.functions.skew import join_dimension

BAY_NODE_TYPE = "BayId"


def whole_number_id(name: Column) -> Column:
    """A node name read as a whole decimal number ('1234' and '1234.0' give 1234), else NULL."""
    value = name.try_cast("decimal(38,9)")
    return F.when(value == F.floor(value), value.cast("bigint"))


def embeddings_of_type(vectors: DataFrame, node_type: str = BAY_NODE_TYPE) -> DataFrame:
    """One row per bay id: node_index and emb of its lowest-indexed vector row.

    Keeps rows whose node_type is exactly ``node_type`` and whose name is a
    whole number. The pick is a ``min`` over (node_index, emb), merged map-side.
    """
    typed = (vectors.where(F.col("node_type") == node_type)
             .select(whole_number_id(F.col("node_name")).alias("bay_id"), "node_index", "emb")
             .where(F.col("bay_id").isNotNull()))
    return (typed.groupBy("bay_id").agg(F.min(F.struct("node_index", "emb")).alias("v"))
            .select("bay_id", "v.node_index", "v.emb"))


def norm(emb: Column) -> Column:
    """Euclidean length of a float array, in 64-bit arithmetic."""
    return F.sqrt(F.aggregate(emb, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def cosine(a: Column, b: Column, norm_a: Column | None = None,
           norm_b: Column | None = None) -> Column:
    """dot(a, b) / (|a| |b|) in 64-bit arithmetic; NULL when either vector is all zeros."""
    na = norm(a) if norm_a is None else norm_a
    nb = norm(b) if norm_b is None else norm_b
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb))


def mean_vector(emb: str, size: int) -> Column:
    """Aggregate: the mean of float arrays of ``size`` values, place by place."""
    return F.array(*[F.avg(F.get(F.col(emb), i).cast("double")) for i in range(size)])


def missing_vectors(bay_vectors: DataFrame, attributes: DataFrame, near: tuple[str, ...] = ("street_id", "area_name"),
                    size: int = 32, seed: int = 42) -> DataFrame:
    """(bay_id, emb) for the bays of ``attributes`` that have no vector: the mean of those of bays near them.

    Near are the bays with the same value in the first column of ``near``, else in the next. A bay with no such neighbour gets the
    mean of all vectors, and a small random one if that is all zeros. Stored vectors that are all zeros don't count.
    """
    places = attributes.where(F.col("bay_id").isNotNull()).select("bay_id", *near).distinct()
    known = bay_vectors.where(norm(F.col("emb")) > 0).select("bay_id", "emb")
    filled = places.select("bay_id").distinct().join(bay_vectors, "bay_id", "left_anti")
    missing = filled
    for column in near:
        own = places.where(F.col(column).isNotNull()).select("bay_id", column).distinct()
        centres = own.join(known, "bay_id").groupBy(column).agg(mean_vector("emb", size).alias("centre"))
        means = (join_dimension(own.join(missing, "bay_id", "left_semi"), centres, column, "inner")
                 .groupBy("bay_id").agg(mean_vector("centre", size).alias(f"by_{column}")))
        filled = filled.join(means, "bay_id", "left")
    overall = F.broadcast(known.agg(mean_vector("emb", size).alias("by_all")))  # one row
    chance = F.array(*[(uniform(seed, "vector", "bay_id", F.lit(i)) - 0.5) / size for i in range(size)])
    usable = [F.when(F.exists(c, lambda x: x != 0), F.col(c)) for c in (*[f"by_{column}" for column in near], "by_all")]
    return filled.crossJoin(overall).select("bay_id", F.coalesce(*usable, chance).cast("array<float>").alias("emb"))
