"""The whole corpus pipeline on rows built here."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_all_stages_on_odd_rows(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(7)
    words = ["".join(draw.choices("aeioustnrl", k=draw.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    item, copied, passage = prose(60), prose(90), prose(70)
    texts = [prose(80) for _ in range(40)]
    # "nitwit" stands for insults in this made-up corpus.
    rude = [f"{prose(20)} nitwit nitwit {prose(20)} nitwit" for _ in range(40)]
    texts += rude + [None, "", "\n", copied, copied, item, f"{prose(60)} {passage} {prose(60)}", f"{prose(60)} {passage} {prose(60)}"]
    rows = [(i, t, "aa" if i % 2 else None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(set(range(40)) & kept.keys()) >= 38 and len(set(range(40, 80)) & kept.keys()) <= 4
    assert len({83, 84} & kept.keys()) == 1 and 85 not in kept
    assert passage in kept[86] and passage not in kept[87]
    assert all(kept[i] == texts[i] for i in kept.keys() & set(range(40)))
