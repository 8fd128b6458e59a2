"""Near-duplicate documents by 64-bit SimHash fingerprints and deletion-variant signatures.

A fingerprint's bit is 1 if it is set in more than half of the hashes of the
text's word shingles. Documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked documents form groups.

To find the links without comparing all pairs, the 64 bits are cut into
``max_bits // 2 + 1`` segments. Two linked fingerprints then differ by at most
one bit in at least one segment, so they agree on that segment with one bit
position deleted. Each distinct fingerprint is indexed under all its one-deleted
segment variants, equal variants meet, and the full distance is verified.

Copies can fill a third of the corpus. They share a fingerprint, and only
distinct fingerprints are indexed. Fingerprints that meet under a variant
are linked by a spanning forest, never by all their pairs: n fingerprints give
at most n - 1 links with the same groups. A variant with more than ``RUN`` fingerprints
is cut into blocks of that size, and each pair of blocks is compared by its own task.

Defined results: a null or wordless text has fingerprint 0 and is linked like
any other; a text with fewer words than a shingle is one shingle; equal rows
share a group; a group of rows without any id has no component id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.skew import join_spreading_hot_keys
from curbside.llm.columns import free_name
from curbside.llm.components import connected_components
from curbside.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
RUN = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change case, only ASCII space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, n, 1 << 16):
        m = min(n, k + (1 << 16))
        hashes = b"".join([digest(line[s:e], SEED) for s, e in zip(starts[k:m].tolist(),
                                                                   ends[k + size - 1:m + size - 1].tolist())])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return documents.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


def deletion_variants(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(variant, fingerprint): each segment with each of its bits deleted in turn."""
    segments = max_bits // 2 + 1
    bounds = [64 * k // segments for k in range(segments + 1)]
    variants = []
    for low, high in zip(bounds, bounds[1:]):
        for bit in range(low, high):
            mask = ((1 << (high - low)) - 1) & ~(1 << (bit - low))
            value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask))
            variants.append(value.bitwiseOR(F.lit(bit << 56 if bit < 64 else 0)) if high - low > 32
                            else value + F.lit(bit << 32))
    return fingerprints.select(F.explode(F.array(*variants)).alias("variant"), "fingerprint")


def forest(values: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links within ``max_bits`` that connect the same values as all such links, without cycles."""
    left, right = [], []
    unseen = values
    while len(unseen) > 1:
        queue, unseen = [unseen[0]], unseen[1:]
        while queue and len(unseen):
            x = queue.pop()
            near = np.bitwise_count(unseen ^ x) <= max_bits
            if near.any():
                found = unseen[near]
                left.append(np.full(len(found), x))
                right.append(found)
                queue.extend(found)
                unseen = unseen[~near]
    return left, right


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("variant", pa.int64()), ("block", pa.int64()),
                   ("members", pa.list_(pa.int64()))])
LINKS_DDL = "a bigint, b bigint, variant bigint, block bigint, members array<bigint>"


def _links(left: list, right: list) -> Iterator[pa.RecordBatch]:
    if left:
        a, b = np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64)
        none = pa.nulls(len(a), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), none, none,
                                          pa.nulls(len(a), pa.list_(pa.int64()))], schema=LINKS)


def link_variants(batches: Iterator[pa.RecordBatch], max_bits: int, run: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of each variant; rows come sorted by variant.

    Yields links (a, b), and for a variant of more than ``run`` fingerprints
    also its blocks (variant, block, members), whose pairs are still to be compared.
    """
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    block = 0

    def whole(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        edges = np.flatnonzero(np.diff(keys)) + 1
        sizes = np.diff(np.concatenate([[0], edges, [len(keys)]]))
        of_row = np.repeat(sizes, sizes)
        small = of_row <= 8
        for d in range(1, 8):
            i = np.flatnonzero(small[:-d] & (keys[d:] == keys[:-d])) if len(keys) > d else []
            if not len(i):
                break
            i = i[np.bitwise_count(values[i] ^ values[i + d]) <= max_bits]
            left.append(values[i])
            right.append(values[i + d])
        starts = np.concatenate([[0], edges])
        for s, n in zip(starts[sizes > 8].tolist(), sizes[sizes > 8].tolist()):
            a, b = forest(values[s:s + n], max_bits)
            left += a
            right += b
        yield from _links(left, right)

    def part(key: int, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield from _links(*forest(values, max_bits))
        yield pa.RecordBatch.from_pylist([{"variant": key, "block": block, "members": values.view(np.int64).tolist()}],
                                         schema=LINKS)

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        values = np.concatenate([values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
        while len(keys):
            last = int(np.searchsorted(keys, keys[-1]))  # the last variant may go on in the next batch
            if block and keys[0] != keys[-1]:  # the rest of a variant cut into blocks
                end = int(np.searchsorted(keys, keys[0], "right"))
                yield from part(int(keys[0]), values[:end])
                keys, values, block = keys[end:], values[end:], 0
                continue
            if last:
                yield from whole(keys[:last], values[:last])
                keys, values = keys[last:], values[last:]
            if len(keys) > run:
                yield from part(int(keys[0]), values[:run])
                keys, values, block = keys[run:], values[run:], block + 1
                continue
            break
    if len(keys):
        yield from part(int(keys[0]), values) if block else whole(keys, values)


def link_blocks(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints of two blocks of one variant."""
    for batch in batches:
        for a, b in zip(batch.column(0), batch.column(1)):
            both = np.concatenate([a.values.to_numpy(), b.values.to_numpy()]).view(np.uint64)
            yield from _links(*forest(both, max_bits))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, run: int = RUN) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints within ``max_bits`` of each other."""
    shared_dir(distinct.sparkSession)
    found = (deletion_variants(distinct, max_bits).repartition("variant").sortWithinPartitions("variant")
             .mapInArrow(lambda it: link_variants(it, max_bits, run), LINKS_DDL).checkpoint())
    links = found.where(F.col("a").isNotNull()).select("a", "b")
    blocks = found.where(F.col("members").isNotNull())
    if not blocks.isEmpty():
        left = blocks.select("variant", F.col("block").alias("i"), F.col("members").alias("left"))
        right = blocks.select("variant", F.col("block").alias("j"), F.col("members").alias("right"))
        pairs = left.join(right, "variant").where(F.col("i") < F.col("j")).select("left", "right")
        links = links.union(pairs.repartition(F.xxhash64("left", "right")).mapInArrow(
            lambda it: link_blocks(it, max_bits), LINKS_DDL).select("a", "b"))
    return links.distinct()


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id that links lead to, the row's own included."""
    shared_dir(documents.sparkSession)
    rows = fingerprints(documents, id_col, text_col, shingle_words).checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(linked_fingerprints(classes.select("fingerprint"), max_bits))
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    ids = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = linked.join(ids, "root").select("fingerprint", "component_id")
    return join_spreading_hot_keys(rows, labels, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the document with the smallest id of each group.

    Rows with the same id count as one document and stay or go together; a row
    without an id cannot be named as a copy and stays.
    """
    groups = near_duplicate_groups(documents, id_col, **options)
    copy = free_name(documents, "copy_id")
    copies = groups.where(F.col("id") != F.col("component_id")).select(F.col("id").alias(copy)).distinct()
    return documents.join(copies, F.col(id_col) == F.col(copy), "left_anti")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
