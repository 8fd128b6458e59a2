"""Find and remove training documents that contain passages of evaluation benchmarks.

The benchmark is small beside the corpus: its word windows are hashed into one
set that every task gets, and the corpus is scanned once without a shuffle. A
benchmark larger than ``max_bytes`` of text is taken in blocks, each broadcast
by itself, so the size of a broadcast has a fixed bound.

Words are the runs of letters and digits (A-Z lower-cased; every non-ASCII
character counts as a letter). A window is 13 consecutive words of an item; an
item with fewer words is one window of its own length. Every hash hit is
verified against the words themselves.

Defined results: a null or wordless text has no hits and is not contaminated; a
null or wordless benchmark item has no window; equal windows of several items
count for each of them; the words of an item without an id are hit, but the item is not listed; repeated rows are judged each by
themselves; an empty
benchmark leaves every document clean.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import textbytes as tb
from curbside.llm.columns import free_name

WINDOW_WORDS = 13
MAX_BROADCAST_BYTES = 32_000_000

#: Bytes of words: digits, a to z, and all bytes of non-ASCII characters.
IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

HITS = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
        "spans:array<struct<first:bigint,last:bigint>>>")


class BenchmarkWindows:
    """The distinct word windows of benchmark items, by window length and hash."""

    def __init__(self, rows, window: int):
        items = pa.array([r[0] for r in rows], pa.string())
        texts = pa.array([r[1] for r in rows], pa.string())
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for k in range(len(rows)):
            for data, offsets in tb.pieces(texts[k:k + 1]):
                data = tb.LOWER[data]
                starts, ends, _ = tb.spans(IN_WORD[data], offsets)
                size = min(window, len(starts))
                if not size:
                    continue
                for i, h in enumerate(tb.window_hashes(tb.span_hashes(data, starts, ends), size)):
                    found[size][int(h)][window_text(data, starts, ends, i, size)].add(items[k].as_py())
        self.by_size = {size: (np.array(sorted(hashes), np.uint64), {h: dict(t) for h, t in hashes.items()})
                        for size, hashes in found.items()}
        self.maybe = {}
        for size, (hashes, _) in self.by_size.items():
            table = np.zeros(1 << 20, dtype=bool)
            table[hashes >> np.uint64(44)] = True
            self.maybe[size] = table


def window_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, i: int, size: int) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts[i:i + size], ends[i:i + size]))


def scan(texts: pa.Array, windows: BenchmarkWindows) -> list[dict]:
    """For each text: its number of words, the hit words' spans and the items that hit."""
    out = []
    for data, offsets in tb.pieces(texts):
        data = tb.LOWER[data]
        starts, ends, rows = tb.spans(IN_WORD[data], offsets)
        hashes = tb.span_hashes(data, starts, ends)
        first_word = np.searchsorted(rows, np.arange(len(offsets)))
        hit = np.zeros(len(starts) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for size, (known, by_hash) in windows.by_size.items():
            h = tb.window_hashes(hashes, size)
            at = np.flatnonzero(windows.maybe[size][h >> np.uint64(44)])
            at = at[rows[at] == rows[at + size - 1]]
            at = at[known[np.minimum(np.searchsorted(known, h[at]), len(known) - 1)] == h[at]]
            for i in at:
                who = by_hash[int(h[i])].get(window_text(data, starts, ends, i, size))
                if who:
                    hit[i] += 1
                    hit[i + size] -= 1
                    items[int(rows[i])] |= who
        covered = np.cumsum(hit[:-1]) > 0
        for k in range(len(offsets) - 1):
            a, b = int(first_word[k]), int(first_word[k + 1])
            if k in items:
                edge = np.diff(covered[a:b].astype(np.int8), prepend=0, append=0)
                bounds = list(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))
            else:
                bounds = []
            out.append({"n_words": b - a, "n_hit": sum(e - s for s, e in bounds), "items": sorted(items.get(k, set()) - {None}),
                        "spans": [{"first": s, "last": e - 1} for s, e in bounds]})
    return out


def _merged(parts: list[list[dict]]) -> list[dict]:
    """The hits of several benchmark blocks in the same texts as one."""
    out = []
    for rows in zip(*parts):
        bounds: list[list[int]] = []
        for s in sorted((s["first"], s["last"]) for r in rows for s in r["spans"]):
            if bounds and s[0] <= bounds[-1][1] + 1:
                bounds[-1][1] = max(bounds[-1][1], s[1])
            else:
                bounds.append(list(s))
        out.append({"n_words": rows[0]["n_words"], "n_hit": sum(b - a + 1 for a, b in bounds),
                    "items": sorted({i for r in rows for i in r["items"]}),
                    "spans": [{"first": a, "last": b} for a, b in bounds]})
    return out


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, max_bytes: int) -> list:
    """Broadcast the benchmark's windows in blocks of about ``max_bytes`` of text each."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // max_bytes) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return [spark.sparkContext.broadcast(BenchmarkWindows(items.where(block == b).collect(), window)) for b in range(n)]


def with_hits(documents: DataFrame, benchmark: DataFrame, into: str, text_col: str = "text",
              item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
              max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """The documents with a struct column ``into``: n_words, n_hit, items and spans of hit words."""
    blocks = benchmark_blocks(benchmark, item_col, item_text_col, window, max_bytes)
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                      ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        return pa.array(_merged([scan(texts, b.value) for b in blocks]), kind)

    return documents.withColumn(into, hits.asNondeterministic()(F.col(text_col)))


def is_contaminated(hits: str):
    """At least a twentieth of the words are hit."""
    return (F.col(f"{hits}.n_hit") > 0) & (20 * F.col(f"{hits}.n_hit") >= F.col(f"{hits}.n_words"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents of which less than a twentieth of the words come from the benchmark."""
    hits = free_name(documents, "hits")
    return with_hits(documents, benchmark, hits, **options).where(~is_contaminated(hits)).drop(hits)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against every benchmark item: hit words, items that hit, verdict."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return with_hits(documents, benchmark, "hits").select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated("hits").alias("contaminated"), F.col("hits.spans").alias("hit_spans"))
