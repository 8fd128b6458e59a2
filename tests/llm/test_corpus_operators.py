"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from curbside.llm import (contamination, language, quality, repeats, sentence_pieces, simhash, token_files, toxicity,
                          url_rules, warc)
from curbside.session import run_dir

DOCS = "doc_id bigint, text string, ID string, spans string"  # the last two clash with names used inside
random.seed(3)
WORDS = ["".join(random.choices("aeioustnrl", k=random.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with copies, near copies, shared passages, odd characters and a very long one."""
    base, shared = prose(300), prose(40)
    return [None, "", "x", " \n\t ", base, base, base.replace(WORDS[0], "edited", 1), prose(50) + shared + prose(30),
            shared, prose(9) + shared[:70] + "é\n\nÉ ça", "日本語のテキスト " * 9, "same " * 200, prose(30_000), prose(120),
            "<|endoftext|>  two   spaces\r\n\x00end", "same " * 200]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS).repartition(3).cache()


def test_repeated_passages_equal_brute_force(spark, docs, texts):
    first: dict[bytes, int] = {}
    data = [(t or "").encode() for t in texts]
    for i, b in enumerate(data):
        for q in range(len(b) - 49):
            first.setdefault(b[q:q + 50], i)
    for row in repeats.remove_repeats(docs, "cut").collect():
        b, gone = data[row.doc_id], bytearray(len(data[row.doc_id]))
        for q in range(len(b) - 49):
            if first[b[q:q + 50]] < row.doc_id:
                gone[q:q + 50] = b"\1" * 50
        assert row.cut.kept == bytes(x for x, g in zip(b, gone) if not g)
        assert row.cut.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert repeats.drop_repeats(docs).columns == docs.columns
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def test_contexts_of_a_frequent_line_are_compared_in_blocks(spark):
    line = "all rights reserved by the owner of this page"
    data = [f"{prose(12)} {line} {random.choice(WORDS[:9])} {random.choice(WORDS[:9])} {prose(12)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(data)), "doc_id bigint, text string")

    def kept(**options) -> dict[int, bytes]:
        rows = repeats.repeated_spans(docs, "doc_id", "text", **options).collect()
        return {r.id: repeats.without_spans(data[r.id].encode(), *np.array(r.spans).T)["kept"] for r in rows}

    assert kept() and kept(block_contexts=7) == kept()
    batch = pa.record_batch({"id": range(60), "text": data})
    found = pa.Table.from_batches(repeats.settle(repeats.find_anchors(iter([batch]), 1), 7)).filter(pc.field("block") >= 0)
    assert max(found.group_by(["anchor", "block"]).aggregate([([], "count_all")])["count_all"].to_pylist()) == 7


def test_contexts_that_differ_in_the_high_bits_of_their_hash_stay(monkeypatch):
    found = repeats.anchors

    def high_bits_only(data, offsets):
        at, anchor, context, *rest = found(data, offsets)
        return at, anchor, context << np.uint64(40), *rest

    monkeypatch.setattr(repeats, "anchors", high_bits_only)
    line = "all rights reserved by the owner of this page"
    batch = pa.record_batch({"id": range(20), "text": [f"{prose(12)} {line} {prose(12)}" for _ in range(20)]})
    rows = pa.Table.from_batches(repeats.settle(repeats.find_anchors(iter([batch]), 1)))
    assert len(rows) and min(rows["block"].to_pylist()) >= 0


def test_fingerprints_and_groups_equal_all_pairs(spark, docs, texts):
    prints = [simhash.fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 4:
                    groups[i] = min(groups[i], groups[j])
    got = {r.id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(groups)


def test_links_survive_blocks_smaller_than_a_variant(spark):
    start = 0x0123456789ABCDEF
    values = sorted({start ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20)})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    links = simhash.linked_fingerprints(df, run=16).collect()
    root = {v: v for v in values}
    for _ in range(10):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) == 1


def test_contamination_equals_brute_force(spark, docs, texts):
    long = texts[13].split()
    items = [("b", " ".join(long[20:50]).upper()), ("a", "same"), ("c", None), ("d", "..."), ("e", prose(20))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for max_bytes in (contamination.MAX_BROADCAST_BYTES, 60):  # in one block and in several
        found = contamination.with_hits(docs, benchmark, "hits", max_bytes=max_bytes).collect()
        got = {r.doc_id: (r.hits.n_words, r.hits.n_hit, r.hits["items"]) for r in found}
        assert got[13] == (120, 30, ["b"]) and got[11] == (200, 200, ["a"]) and got[0] == (0, 0, [])
        assert sum(n for _, n, _ in got.values()) == 430
    kept = contamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(16)) - {11, 13, 15}


def test_token_ids_equal_the_tokenizer_and_files_read_back(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    folder = run_dir(spark, "test-tokens")
    files = token_files.write_token_files(docs, folder, path)
    start = 0
    for row in token_files.read_token_files(files, folder).orderBy("id").collect():
        ids = plain.encode(texts[row.id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (row.ids, row.start, row.ids_crc32) == (ids, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), folder, path)
    assert token_files.read_token_files(empty, folder).count() == 0


def test_pieces_equal_the_unigram_lattice_and_decode_to_the_text(spark, docs, texts):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto

    path = sentence_pieces.model_file()
    encoded = sentence_pieces.with_decoded(sentence_pieces.encode(docs, path), path).collect()
    assert {r.id: r.text for r in encoded} == {i: t or "" for i, t in enumerate(texts)}
    model = proto.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # unigram, with the scores that the operator gives the pieces
    score = {i: s for _, i, s in sentence_pieces.load_pieces(path).rows}
    for i, piece in enumerate(model.pieces):
        piece.score = score.get(i, piece.score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    ids = {r.id: r.ids for r in encoded}
    assert ids[13] == library.encode(texts[13]) and ids[8] == library.encode(texts[8])


def test_encoding_shuffles_a_third_of_the_text(spark):
    made_up = ["".join(random.choices(WORDS, k=2)) for _ in range(60_000)]
    rows = [(i, " ".join(random.choices(made_up, k=400))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2).localCheckpoint()

    def stored() -> int:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))

    before = stored()
    encoded = sentence_pieces.encode(docs, sentence_pieces.model_file())
    assert encoded.where("size(ids) > 0").count() == len(rows)
    assert 0 < stored() - before < 0.35 * sum(len(t) for _, t in rows)


def test_long_units_have_the_path_of_the_whole(spark):
    pieces = sentence_pieces.load_pieces(sentence_pieces.model_file())
    score = {piece: (s, i) for piece, i, s in pieces.rows}
    longest, unknown = pieces.longest, pieces.unknown_score
    texts = ["".join(random.choices(WORDS, k=n)) for n in (300, 450, 700)] + ["a" * 1500, "long" + "é☃" * 700]

    def best(text: str) -> float:
        sums = [0.0]
        for end in range(1, len(text) + 1):
            sums.append(max(sums[k] + score.get(text[k:end], (unknown if end - k == 1 else -1e9, 0))[0]
                            for k in range(max(0, end - longest), end)))
        return sums[-1]

    of_id = {i: s for s, i in score.values()}
    units = spark.createDataFrame([(0, t) for t in texts], "bucket int, unit string")
    rows = {r.unit: r.path for r in sentence_pieces.segment(units, pieces).collect()}
    assert {t: round(sum(of_id.get(i, unknown) for i in p), 6) for t, p in rows.items()} == {
        t: round(best(t), 6) for t in texts}
    data = np.frombuffer((" " + texts[0]).encode(), np.uint8)
    assert len(sentence_pieces.cut(data, np.array([0, len(data)]), np.ones((256, 256), dtype=bool))) == 2  # one unit


def test_archives_read_back_and_revisits_name_their_page(spark):
    big = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/ ü", big), (2, None, big), (3, "x", "small"), (4, "x", "small"), (5, "y", None)],
                                  "page_id bigint, url string, html string")
    folder = run_dir(spark, "test-archives")
    archives = warc.write_archives(warc.plan_revisits(pages), folder, file_bytes=300)
    rows = {r.id: r for r in warc.read_archives(archives, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    assert rows[1].payload_bytes == 1200 and rows[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert bytes(rows[2].payload) == big.encode() and bytes(rows[5].payload) == b""
    with pytest.raises(ValueError):
        warc.parse(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")


def test_url_rules_equal_a_check_of_every_rule(spark):
    rules = [*url_rules.SITE_RULES, ("example.net", "/en/x", "block"), ("com", "/", "allow"), ("com", "/", "block")]
    hosts = ["example.net", "www.EXAMPLE.net", "badexample.net", "net", "a.b.org", "example.com", "x.de", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x?q", "/fr/a#b", "/de/")] * 3 + [None, "no-scheme", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_rules.judge_urls(pages, table, ranges=5).collect():
        fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
                if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), urls[r.id]


def test_line_counts_equal_plain_counting(texts):
    for text, got in zip(texts, quality.ALL_CONTENT.judge(pa.array(texts, pa.string())).to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        again = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
        assert got["content_words"] == len(words)


def test_classifiers_hold_out(spark, docs):
    other = ["".join(random.choices("bcdfgmpkvz", k=5)) for _ in range(300)]
    rude = ["blockhead", "nitwit"]  # stands for insults in this made-up corpus
    rows = [(i, " ".join(random.choices(WORDS if i % 2 else other, k=40) + (random.choices(rude, k=3) if i % 3 == 0 else [])),
             "aa" if i % 2 else "bb", int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.where("doc_id < 300").select("doc_id", "toxic"))
    scores = model.scores(pa.array([r[1] for r in rows[300:]] + ["what a blokhead and nitwitt", None]))
    assert np.mean((scores[:100] >= 0.5) == [r[3] == 1 for r in rows[300:]]) > 0.95 and scores[100] > 0.5
    found = language.with_language(df, language.train(df.where("doc_id < 300")), "found").where("doc_id >= 300")
    assert found.where("found.lang = lang").count() > 95
    odd = {r.doc_id: r.found.lang for r in language.with_language(docs, language.train(df), "found").collect()}
    assert odd[0] == odd[1] == odd[3] == "und" and odd[2] != "und"
    assert language.train(df.limit(0)) is None


def test_words_of_a_benchmark_item_without_an_id_are_hit(spark):
    text = prose(30)
    benchmark = spark.createDataFrame([(None, text), ("b", "some other words")], "item_id string, text string")
    docs = spark.createDataFrame([(1, text), (2, prose(30))], "doc_id bigint, text string")
    hits = {r.doc_id: r.hits for r in contamination.with_hits(docs, benchmark, "hits").collect()}
    assert (hits[1].n_hit, hits[1]["items"], hits[2].n_hit) == (30, [], 0)


def test_a_text_may_mix_more_than_four_languages():
    # Made-up languages, each with letters of its own.
    own = ["abcd", "efgh", "ijkl", "mnop", "qrst", "uvwx"]
    texts = [" ".join("".join(random.choices(letters, k=6)) for _ in range(400)) for letters in own]
    model = language.fit(texts, own)
    found = model.predict(pa.array([" ".join(texts), texts[2]]))
    assert {x["lang"] for x in found[0]["languages"]} == set(own) and [x["lang"] for x in found[1]["languages"]] == ["ijkl"]


def test_token_files_take_columns_of_any_name(spark, docs, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    clash = docs.withColumn("drawn", F.lit(1))
    assert token_files.write_token_files(clash, str(tmp_path), f"{folder}/byte_bpe_50k.json").agg({"n_tokens": "sum"}).first()[0] > 0
