"""Bay similarity search over stored vectors.

* ``cosine_scores`` / ``nearest_bays``: one target against every bay. The
  target is a single vector, so it is broadcast and the scan of all bays
  stays one narrow stage.
* ``all_bays_nearest``: exact top-k for every bay. Bays are split into
  blocks of bounded size; every pair of blocks meets once in one task, which
  multiplies the two blocks as numpy matrices and keeps only the top k per
  row. Work is all-pairs by definition, but no pair is ever materialised as
  a row and no task holds more than two blocks.
* ``approx_nearest_bays``: bays are grouped around learned centres whose number
  grows with the root of the bays, and each bay is compared with all members of
  its nearest few groups, by the same block products.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.operators.vectors import cosine, norm
from curbside.session import shared_dir

PAIR_SCHEMA = T.StructType([
    T.StructField("bay_id_1", T.LongType()), T.StructField("bay_id_2", T.LongType()),
    T.StructField("similarity", T.DoubleType())])

TRIED_BAYS = 400


def cosine_scores(bay_vectors: DataFrame, target) -> DataFrame:
    """Cosine similarity of each target bay's vector against every other bay's vector.

    ``target`` is one bay id or a short list of them. The targets' rows are
    broadcast (one per listed id) and every other bay meets each target
    through an equi-join on the target id.
    """
    targets = [int(target)] if isinstance(target, int) else [int(t) for t in target]
    t = F.broadcast(bay_vectors.where(F.col("bay_id").isin(targets))
                    .select(F.col("bay_id").alias("bay_id_1"), F.col("emb").alias("_t")))
    others = (bay_vectors.select(F.explode(F.array(*[F.lit(x).cast("bigint") for x in targets]))
                                 .alias("bay_id_1"), F.col("bay_id").alias("bay_id_2"), "emb")
              .where(F.col("bay_id_1") != F.col("bay_id_2")))
    joined = others.join(t, "bay_id_1")
    return joined.select("bay_id_1", "bay_id_2",
                         cosine(F.col("_t"), F.col("emb")).alias("similarity"))


def rank_pairs(pairs: DataFrame, k: int, threshold: float) -> DataFrame:
    """Keep similarities above the threshold and rank the best k per bay_id_1."""
    order = Window.partitionBy("bay_id_1").orderBy(F.col("similarity").desc(),
                                                   F.col("bay_id_2").asc())
    return (pairs.where(F.col("similarity") > threshold)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("bay_id_1", "rank", "bay_id_2", "similarity"))


def nearest_bays(bay_vectors: DataFrame, target, k: int = 5,
                 threshold: float = 0.6) -> DataFrame:
    """The k bays most similar to each target, strictly above the threshold."""
    return rank_pairs(cosine_scores(bay_vectors, target), k, threshold)


def _unit_vectors(bay_vectors: DataFrame) -> DataFrame:
    """Bays with a non-zero vector, with its length (zero vectors never pass a threshold)."""
    return (bay_vectors.select("bay_id", "emb", norm(F.col("emb")).alias("len"))
            .where(F.col("len") > 0))


def _block_top_k(k: int, threshold: float):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"bay_id_1": [], "bay_id_2": [], "similarity": []})
        a = np.vstack(left["emb"].to_numpy()).astype(np.float64)
        b = np.vstack(right["emb"].to_numpy()).astype(np.float64)
        sims = (a @ b.T) / np.outer(left["len"].to_numpy(), right["len"].to_numpy())
        ids_a = left["bay_id"].to_numpy()
        ids_b = right["bay_id"].to_numpy()
        sims[ids_a[:, None] == ids_b[None, :]] = -np.inf
        sims[~(sims > threshold)] = -np.inf
        take = min(k, sims.shape[1])
        # Top k per row, ties to the smaller id: only values up to the k-th largest are sorted.
        least = np.partition(sims, sims.shape[1] - take, axis=1)[:, sims.shape[1] - take]
        rows, cols = np.nonzero((sims >= least[:, None]) & np.isfinite(sims))
        order = np.lexsort((ids_b[cols], -sims[rows, cols], rows))
        rows, cols = rows[order], cols[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < take
        rows, cols = rows[keep], cols[keep]
        return pd.DataFrame({"bay_id_1": ids_a[rows], "bay_id_2": ids_b[cols], "similarity": sims[rows, cols]})
    return run


def all_bays_nearest(bay_vectors: DataFrame, k: int = 5, threshold: float = 0.6,
                     block_size: int = 2048, blocks: int | None = None) -> DataFrame:
    """Exact top k neighbours above the threshold for every bay, over all pairs.

    ``blocks`` defaults to ceil(bays / block_size) and needs one count of the
    vectors. Each of the blocks² tasks multiplies two blocks; each emits at
    most k rows per bay, which a final ranking merges.
    """
    units = _unit_vectors(bay_vectors)
    if blocks is None:
        blocks = max(1, math.ceil(units.count() / block_size))
    ids = F.sequence(F.lit(0), F.lit(blocks - 1))
    block = F.pmod(F.xxhash64("bay_id"), F.lit(blocks)).cast("int")  # typed as ids: both sides hash alike
    left = units.select("bay_id", "emb", "len", block.alias("lb"), F.explode(ids).alias("rb"))
    right = units.select("bay_id", "emb", "len", block.alias("rb"), F.explode(ids).alias("lb"))
    partial = (left.groupBy("lb", "rb")
               .cogroup(right.groupBy("lb", "rb"))
               .applyInPandas(_block_top_k(k, threshold), PAIR_SCHEMA))
    return rank_pairs(partial, k, threshold)


def against_peers(totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each bay's violation rate beside that of the bays that ``pairs`` names as similar to it.

    ``totals`` has a bay's labelled stays and its violations. Peers count by their stays; those without any, and bays without
    a peer, are left out. Both inputs have few rows per bay, however many stays it has.
    """
    peers = (pairs.join(totals.withColumnRenamed("bay_id", "bay_id_2"), "bay_id_2").groupBy(F.col("bay_id_1").alias("bay_id"))
             .agg(F.count(F.lit(1)).cast("int").alias("peers"), (F.sum("violations") / F.sum("labelled")).alias("peer_rate")))
    return (totals.join(peers, "bay_id").withColumn("violation_rate", F.col("violations") / F.col("labelled"))
            .select("bay_id", "labelled", "violations", "violation_rate", "peers", "peer_rate",
                    (F.col("violation_rate") - F.col("peer_rate")).alias("difference")))


def _learn_centres(sample: np.ndarray, groups: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors that the sample's directions gather around (spherical k-means)."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:groups]]
    for _ in range(rounds):
        home = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def _unit_rows(emb: pd.Series) -> np.ndarray:
    vectors = np.vstack(emb.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest_groups(centres: np.ndarray, probes: int):
    """mapInPandas body: the ``probes`` groups nearest to each vector, its own first."""
    def run(batches):
        for pdf in batches:
            for k in range(0, len(pdf), 4096):
                part = pdf.iloc[k:k + 4096]
                near = np.argsort(-(_unit_rows(part["emb"]) @ centres.T), axis=1, kind="stable")
                yield part.assign(groups=list(near[:, :probes].astype(np.int32)))
    return run


def _groups_needed(units: DataFrame, targets: pd.DataFrame, centres: np.ndarray, k: int, threshold: float, recall: float) -> int:
    """How many of its nearest groups a bay must search to meet ``recall`` of its neighbours, measured exactly on some bays."""
    ids, wanted = targets["bay_id"].to_numpy(), _unit_rows(targets["emb"])
    place = np.argsort(np.argsort(-(wanted @ centres.T), axis=1, kind="stable"), axis=1)

    def best(batches):
        for pdf in batches:
            for start in range(0, len(pdf), 4096):
                part = pdf.iloc[start:start + 4096]
                own, bays = _unit_rows(part["emb"]), part["bay_id"].to_numpy()
                scores = np.where(ids[:, None] == bays, -1.0, wanted @ own.T)
                top = np.argsort(-scores, axis=1)[:, :k]
                target = np.repeat(np.arange(len(ids)), top.shape[1])
                home = np.argmax(own @ centres.T, axis=1)[top.ravel()]
                yield pd.DataFrame({"bay_id_1": ids[target], "bay_id_2": place[target, home].astype(np.int64),
                                    "similarity": scores[target, top.ravel()]})

    # The second bay's id gives way to the place of its group; at most k rows a target are left.
    found = rank_pairs(units.select("bay_id", "emb").mapInPandas(best, PAIR_SCHEMA), k, threshold)
    places = sorted(r["bay_id_2"] for r in found.collect())
    return places[math.ceil(recall * len(places)) - 1] + 1 if places else 1


def approx_nearest_bays(bay_vectors: DataFrame, k: int = 5, threshold: float = 0.6, probes: int = 12,
                        recall: float = 0.96, block_size: int = 2048, sample_per_group: int = 32, seed: int = 42) -> DataFrame:
    """Approximate top k neighbours above the threshold, with exact similarities.

    n bays form about sqrt(n) groups around centres learned from ``sample_per_group``
    bays a group. Each bay meets every member of the groups whose centres are nearest to it, at least ``probes``, so only a
    neighbour in a farther group is missed. The looser the bays lie, the more groups it takes: the exact neighbours
    of ``TRIED_BAYS`` bays tell how many reach ``recall``. The work grows as n * sqrt(n) times that number. Groups
    above ``block_size`` members or visitors are compared block by block in tasks of their own.
    """
    spark = bay_vectors.sparkSession
    shared_dir(spark)
    units = _unit_vectors(bay_vectors)
    groups = math.ceil(math.sqrt(units.count()))
    if not groups:
        return rank_pairs(spark.createDataFrame([], PAIR_SCHEMA), k, threshold)
    sample = units.orderBy(F.xxhash64("bay_id"), "bay_id").limit(groups * sample_per_group).select("bay_id", "emb").toPandas()
    centres = _learn_centres(_unit_rows(sample["emb"]), groups, seed)
    probes = max(probes, _groups_needed(units, sample.iloc[:TRIED_BAYS], centres, k, threshold, recall))
    placed = units.mapInPandas(_nearest_groups(centres, probes),
                               "bay_id bigint, emb array<float>, len double, groups array<int>").checkpoint()
    members = placed.select(*[F.col(c).alias(c) for c in ("bay_id", "emb", "len")], F.col("groups")[0].alias("group"))
    visits = placed.select("bay_id", "emb", "len", F.explode("groups").alias("group"))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias(name))

    # One row per group: about the root of the number of bays.
    sizes = F.broadcast(blocks(members, "rbs").join(blocks(visits, "lbs"), "group"))
    left = visits.join(sizes, "group").select(
        "bay_id", "emb", "len", "group", F.pmod(F.xxhash64("bay_id"), "lbs").cast("int").alias("lb"),
        F.explode(F.expr("sequence(0, rbs - 1)")).alias("rb"))
    right = members.join(sizes, "group").select(
        "bay_id", "emb", "len", "group", F.pmod(F.xxhash64("bay_id"), "rbs").cast("int").alias("rb"),
        F.explode(F.expr("sequence(0, lbs - 1)")).alias("lb"))
    partial = (left.groupBy("group", "lb", "rb").cogroup(right.groupBy("group", "lb", "rb"))
               .applyInPandas(_block_top_k(k, threshold), PAIR_SCHEMA))
    return rank_pairs(partial, k, threshold)
