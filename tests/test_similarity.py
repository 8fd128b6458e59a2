"""Similarity search against reference SQL, a brute-force check and hand-worked vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside.operators import similarity as ops
from curbside.plans import similarity as s
from curbside.plans import similarity_sql as sql
from tests.sql_check import assert_same_rows, duck

CASES = [
    ("embeddings_of_type", sql.EMBEDDINGS_OF_TYPE_SQL, False),
    ("embedded_bays", sql.EMBEDDED_BAYS_SQL, True),
    ("violations_against_similar_bays", sql.VIOLATIONS_AGAINST_SIMILAR_BAYS_SQL, False),
    ("cosine_scores", sql.COSINE_SCORES_SQL, False),
    ("nearest_bays", sql.NEAREST_BAYS_SQL, False),
    ("bay_attributes", sql.BAY_ATTRIBUTES_SQL, False),
    ("similarity_report", sql.SIMILARITY_REPORT_SQL, False),
    ("similar_bays_map", sql.SIMILAR_BAYS_MAP_SQL, False),
    ("all_bays_nearest", sql.ALL_BAYS_NEAREST_SQL, False),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, query, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(s, name)(spark, tables_dir), duck(tables_dir), query,
                     ordered=ordered)


def _vectors(spark, rows):
    return spark.createDataFrame([(b, [float(x) for x in v]) for b, v in rows],
                                 "bay_id bigint, emb array<float>")


def test_cosine_example(spark):
    vecs = _vectors(spark, [(1, [1, 0]), (2, [1, 1]), (3, [0, 1]), (4, [0, 0])])
    got = {r.bay_id_2: r.similarity for r in ops.cosine_scores(vecs, 1).collect()}
    assert got[2] == pytest.approx(0.7071067811865475)
    assert got[3] == 0.0 and got[4] is None


@pytest.mark.parametrize("merge_partitions", ["true", "false"])
def test_all_bays_nearest_matches_brute_force_over_many_blocks(spark, merge_partitions):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, merge_partitions)
    try:
        _check_all_bays_nearest(spark)
    finally:
        spark.conf.unset(setting)


def _check_all_bays_nearest(spark):
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 8))
    data = [(i, (centres[i % 6] + 0.4 * rng.standard_normal(8)).tolist()) for i in range(300)]
    data.append((999, [0.0] * 8))
    vecs = _vectors(spark, data)
    got = {(r.bay_id_1, r.rank): (r.bay_id_2, round(r.similarity, 9))
           for r in ops.all_bays_nearest(vecs, 5, 0.6, blocks=4).collect()}
    m = np.array([v for _, v in data[:-1]], dtype=np.float32).astype(np.float64)
    sims = m @ m.T / np.outer(np.linalg.norm(m, axis=1), np.linalg.norm(m, axis=1))
    want = {}
    for i in range(len(m)):
        cands = sorted(((-sims[i, j], j) for j in range(len(m)) if j != i and sims[i, j] > 0.6))
        for rank, (neg, j) in enumerate(cands[:5], start=1):
            want[(i, rank)] = (j, round(-neg, 9))
    assert got == want


def test_approx_recall_and_exact_scores(spark, sf_small):
    vecs = s.bay_vectors(spark, sf_small)
    exact = {(r.bay_id_1, r.bay_id_2): r.similarity
             for r in ops.all_bays_nearest(vecs, 5, 0.6).collect()}
    approx = ops.approx_nearest_bays(vecs, 5, 0.6).collect()
    pairs = [(r.bay_id_1, r.bay_id_2) for r in approx]
    assert len(pairs) == len(set(pairs))
    assert all(r.similarity > 0.6 for r in approx)
    assert len(set(pairs) & set(exact)) >= 0.9 * len(exact)


@pytest.mark.parametrize("bays,spread", [(2_000, 0.5), (60_000, 0.5), (20_000, 1.0)])
def test_approx_recall_holds_for_many_bays_and_loose_clusters(spark, bays, spread):
    # Made-up clustered vectors: 50 bays around each centre.
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((bays // 50, 32))
    m = (np.repeat(centres, 50, axis=0) + spread * rng.standard_normal((bays, 32))).astype(np.float32)
    frame = pd.DataFrame({"bay_id": np.arange(bays), "emb": m.tolist()})
    vecs = spark.createDataFrame(frame, "bay_id bigint, emb array<float>").repartition(8)
    targets = rng.permutation(bays)[:300]
    unit = m.astype(np.float64) / np.linalg.norm(m.astype(np.float64), axis=1, keepdims=True)
    sims = unit[targets] @ unit.T
    sims[np.arange(len(targets)), targets] = -1
    exact = {(int(t), int(j)) for t, row in zip(targets, sims) for j in np.argsort(-row)[:5] if row[j] > 0.6}
    found = ops.approx_nearest_bays(vecs, 5, 0.6, block_size=500).where(F.col("bay_id_1").isin(targets.tolist())).collect()
    pairs = {(r.bay_id_1, r.bay_id_2) for r in found}
    assert len(pairs) == len(found)
    assert len(pairs & exact) >= 0.9 * len(exact)


def test_several_targets_rank_independently(spark, sf_small):
    vecs = s.bay_vectors(spark, sf_small)
    ids = [r.bay_id for r in vecs.orderBy("bay_id").limit(3).collect()]
    together = ops.nearest_bays(vecs, ids, 5, 0.0).collect()
    for t in ids:
        alone = ops.nearest_bays(vecs, t, 5, 0.0).collect()
        assert sorted(map(tuple, alone)) == sorted(tuple(r) for r in together if r.bay_id_1 == t)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_missing_vectors_fit_the_stored_ones_and_are_added_once(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    got = {r.bay_id: r for r in s.add_missing_bay_vectors(spark, tables_dir, str(tmp_path / "first")).collect()}
    stored = {r.bay_id: r.emb for r in s.bay_vectors(spark, tables_dir).collect()}
    places = s.bay_attributes(spark, tables_dir).where("bay_id IS NOT NULL").select("bay_id", "street_id").distinct().collect()
    assert set(got) == set(stored) | {r.bay_id for r in places}
    assert {b: r.emb for b, r in got.items() if not r.is_new} == stored
    new = {b: np.array(r.emb) for b, r in got.items() if r.is_new}
    assert new and all(len(v) == 32 and np.isfinite(v).all() and 0 < abs(v).max() <= 7 for v in new.values())
    streets: dict = {}
    for r in places:
        streets.setdefault(r.bay_id, set()).update({r.street_id} - {None})
    pairs: dict = {True: [], False: []}
    for b, v in new.items():
        for other, emb in stored.items():
            if other in streets and any(emb):
                w = np.array(emb)
                pairs[bool(streets[b] & streets[other])].append(v @ w / np.linalg.norm(v) / np.linalg.norm(w))
    assert np.mean(pairs[True]) > np.mean(pairs[False])
    for name in ("parking_stays", "bay_shapes"):
        (tmp_path / "first" / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")
    again = s.add_missing_bay_vectors(spark, str(tmp_path / "first"), str(tmp_path / "second")).collect()
    assert {r.bay_id: (r.is_new, r.emb) for r in again} == {b: (0, r.emb) for b, r in got.items()}
