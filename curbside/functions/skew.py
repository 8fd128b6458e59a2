"""Joins of a fact table to a one-row-per-key dimension that stay balanced on hot keys.

A bay can hold a third of all stays. In a shuffle join all rows of one key
land in one task; adaptive execution can split such a partition only when
both join inputs are plain shuffles, which a dimension built by joins or
aggregations often is not. This join splits hot keys itself:

1. count fact rows per key (a map-side partial aggregation over one column);
2. keys with more than ``rows_per_task`` rows get a fan-out of
   ceil(rows / rows_per_task); that table has at most total rows /
   rows_per_task entries, so it is broadcast;
3. each fact row of a hot key takes a salt in [0, fan-out) from a hash of
   its values, and each dimension row of a hot key is repeated once per salt;
4. the join runs on (key, salt), so a hot key's rows spread over fan-out tasks.

Cold keys keep salt 0 and are joined as before; rows with a NULL key take any salt. ``join_dimension`` first
counts the dimension: under a row bound it is broadcast (no fact row moves,
so skew cannot matter); above it the join spreads hot keys as described.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows without a key match nothing; they spread over so many join keys.
NULL_SALTS = 10_000


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(fact: DataFrame, key, rows_per_task: int) -> DataFrame:
    """Keys with more than ``rows_per_task`` fact rows, and how many ways to split each."""
    keys = _keys(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = fact.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return (counts.where(F.col("_rows") > rows_per_task)
            .select(*keys, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_fanout")))


def join_spreading_hot_keys(fact: DataFrame, dim: DataFrame, key, how: str = "left",
                            rows_per_task: int = 2_000_000) -> DataFrame:
    """``fact.join(dim, key, how)`` for a dimension with at most one row per key.

    ``key`` is a column name or a list of them.
    """
    keys = _keys(key)
    hot = F.broadcast(hot_keys(fact, keys, rows_per_task))
    row = F.xxhash64(*[F.col(c) for c in fact.columns])
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    salted_fact = (fact.join(hot, keys, "left")
                   .withColumn("_salt", F.when(no_key, F.pmod(row, F.lit(NULL_SALTS)))
                               .when(F.col("_fanout").isNull(), F.lit(0))
                               .otherwise(F.pmod(row, F.col("_fanout"))).cast("int"))
                   .drop("_fanout"))
    salted_dim = (dim.join(hot, keys, "left")
                  .withColumn("_salt", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("_fanout"), F.lit(1)) - 1)))
                  .drop("_fanout"))
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")


# Dimensions up to this many rows are broadcast; one row per bay or node is
# at most a few hundred bytes, so this bound keeps a broadcast near 100 MB.
MAX_BROADCAST_ROWS = 250_000


def join_dimension(fact: DataFrame, dim: DataFrame, key, how: str = "left",
                   rows_per_task: int = 2_000_000,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a one-row-per-key dimension, choosing the plan by its size.

    Counts the dimension (one small job): a dimension of at most
    ``max_broadcast_rows`` rows is broadcast; a larger one is joined with
    hot keys spread over several tasks.
    """
    keys = _keys(key)
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    return join_spreading_hot_keys(fact, dim, keys, how, rows_per_task)
