"""Vector codes, the hash tree and shared lines against brute force, on rows built here."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside.llm import lines, manifest, vector_codes

NAN, INF = float("nan"), float("inf")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Vector codes

def brute_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[str], list[int], np.ndarray]:
    """Compare every part with every entry."""
    x = np.floor(vectors * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = ((x[:, :, None] - books[None])**2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        for part in range(parts if left else 0):
            for entry in set(nearest[:, part].tolist()):
                own = x[nearest[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return [bytes(row.tolist()).hex() for row in nearest], distance.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("spread", [0.02, 1.0, 90.0])
def test_codes_equal_a_comparison_with_every_entry(spark, spread):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(700, 12)) * spread, 2)
    vectors[50:60] = vectors[3]  # repeated vectors and entries: ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [NAN] * 12, [INF] + [0.0] * 11, [1e9] * 12, [1.0] * 7]
    rows += [(1000 + i, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, code string").repartition(3)
    books = vector_codes.learn(df, parts=4, entries=20)
    codes, errors, expected = brute_codes(vectors, 4, 20, 2)
    assert (books.entries == expected).all()
    coded = vector_codes.with_codes(df, books)
    got = {r.vec_id: r.coded for r in coded.collect()}
    assert [got[i].code for i in range(700)] == codes and [got[i].error for i in range(700)] == errors
    assert all(got[1000 + i] is None for i in range(len(odd))) and len(got) == len(rows)
    back = vector_codes.with_vectors(coded.select("vec_id", "embedding", "coded.code"), books).where("code IS NOT NULL")
    for r in back.limit(50).collect():
        steps = np.floor(np.array(r.embedding) * 256) - np.array(r.vector) * 256
        assert int((steps**2).sum()) == errors[r.vec_id]


def test_a_grid_that_overflows_starts_anew(monkeypatch):
    monkeypatch.setattr(vector_codes, "MAX_CELLS", 40)
    rng = np.random.default_rng(6)
    book, grid = rng.integers(-90, 90, (30, 2)), None
    grid = vector_codes.Grid(book)
    for _ in range(20):
        parts = rng.integers(-99, 99, (25, 2))
        distance = ((parts[:, None] - book)**2).sum(axis=2)
        nearest, least = grid.nearest(parts)
        assert (nearest == distance.argmin(axis=1)).all() and (least == distance.min(axis=1)).all()
        assert len(grid.cells) <= 40


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, None)], "vec_id bigint, embedding array<float>")
    books = vector_codes.learn(df, parts=2)
    assert books.entries.shape == (2, 1, 1)
    assert {r.vec_id: r.coded and r.coded.code for r in vector_codes.with_codes(df, books).collect()} == {1: "0000", 2: None}
    assert vector_codes.learn(df.where("vec_id = 2"), parts=2) is None
    assert [r.coded for r in vector_codes.with_codes(df, None).collect()] == [None, None]


# Hash tree

def brute_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and the siblings on each node's way to it."""
    ways = [""] * len(nodes)
    level = [(h, [i]) for i, h in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 8):
            run = level[k:k + 8]
            for j, (_, below) in enumerate(run):
                for i in below:
                    ways[i] += "".join(h for other, (h, _) in enumerate(run) if other != j)
            above.append((sha("".join(h for h, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], ways


def test_proofs_equal_a_tree_built_by_hand(spark):
    rows = [(i, g, f"Text {i}", None) for g, n in (("a", 73), ("é", 9), ("b", 1), (None, 64), ("", 2)) for i in range(n)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "place bigint, tree string, text string, node string").repartition(5)
    leaf = manifest.record_hash(F.col("place"), F.col("tree"), F.col("text"), F.col("node"))
    found = manifest.with_proofs(df.withColumn("leaf", leaf), "leaf", "tree", ["place"]).withColumns({
        "way": manifest.siblings(F.col("proof.path")), "again": manifest.folded(F.col("leaf"), F.col("proof.path")),
        "forged": manifest.folded(F.sha2("text", 256), F.col("proof.path"))}).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() >= {"place", "tree", "text", "node"}
    trees: dict = {}
    for i, g, text, _ in sorted(rows, key=lambda r: r[0]):
        fields = [str(i), g, text, None]
        trees.setdefault(g, []).append(sha("".join("-" if f is None else f"{len(f.encode())}:{f}" for f in fields)))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: brute_tree(trees[g]) for g in order}
    root, above = brute_tree([own[g][0] for g in order])
    for r in found:
        assert r.leaf == trees[r.tree][r.place] and r.proof.subroot == own[r.tree][0]
        assert r.way == own[r.tree][1][r.place] + above[order.index(r.tree)]
        assert r.proof.root == r.again == root != r.forged


def test_repeated_rows_and_an_empty_table_have_trees(spark):
    df = spark.createDataFrame([(1, "a", "x")] * 20 + [(None, None, "x")] * 2, "id bigint, lang string, leaf string")
    found = manifest.with_proofs(df, "leaf", "lang", ["id"])
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof.path")) == F.col("proof.root")).count() == 22
    assert manifest.with_proofs(df.limit(0), "leaf", "lang", ["id"]).count() == 0


# Shared lines

def brute_lines(texts: dict[int, str], min_chars: int, min_documents: int) -> dict[int, str]:
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    holders: dict[str, set[int]] = {}
    for doc, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= min_chars:
                holders.setdefault(key(line), set()).add(doc)
    gone = {k: max(docs) for k, docs in holders.items() if len(docs) >= min_documents}
    return {doc: "\n".join(line for line in text.split("\n") if gone.get(key(line), doc) == doc) for doc, text in texts.items()}


def test_lines_equal_brute_force(spark):
    draw = random.Random(4)
    menu = ["home about contact", "Home About CONTACT  ", "\talle rechte vorbehalten é", "É" * 12, "é" * 12, "short", "\x85" + "x" * 12, ""]
    texts = {i: "\n".join(draw.choices(menu + [f"only here {i}", f"shared by few {i % 40}"], k=draw.randint(1, 9))) for i in range(150)}
    texts |= {150: "", 151: "same line as before\n" * 3000, 152: "home about contact"}
    rows = [(i, t, "z") for i, t in texts.items()] + [(0, texts[0], None), (None, "home about contact", None), (153, None, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lines string").repartition(4)
    expected = brute_lines(texts, 12, 4) | {153: ""}
    assert any(len(expected[i]) < len(t) for i, t in texts.items())
    for options in ({}, {"batches": 1}, {"batches": 30}):
        found = lines.remove_shared_lines(df, "cut", min_chars=12, min_documents=4, **options).collect()
        assert len(found) == len(rows)
        assert all(r.cut.kept == (expected[r.doc_id] if r.doc_id is not None else r.text) for r in found)
        assert all(r.cut.n_lines - r.cut.n_dropped == r.cut.kept.count("\n") + 1 for r in found if r.cut.kept)
    assert lines.remove_shared_lines(df.limit(0), "cut").count() == 0


def test_runs_are_merged_by_levels_and_meet_without_a_shuffle(spark, tmp_path):
    runs = lines.LineRuns(spark, str(tmp_path), fan_in=2)
    for batch in range(13, 0, -1):  # each batch repeats half of the one before
        rows = [(f"{k:04d}".encode(), batch) for k in range(batch * 5, batch * 5 + 10)]
        runs.add(spark.createDataFrame(rows, "line binary, doc bigint"))
    held = [r for run in runs.runs for r in run.collect()]
    assert len(held) == len({r.line for r in held}) == 70 and len(runs.runs) <= math.ceil(math.log2(13)) + 1
    assert all(r.doc == min(13, int(r.line) // 5) for r in held)
    joined = runs.runs[0].join(runs.runs[-1].hint("merge"), "line", "left_anti")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
