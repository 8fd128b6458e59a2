"""Remove text that repeats a passage of an earlier document, byte-exact.

A byte goes if a string of ``MIN_BYTES`` bytes that covers it also occurs in a document with
a smaller id. Strings do not cross documents and are judged on the input.

1. Anchors. Of the ``GRAM_BYTES``-byte strings in each stretch of ``MIN_BYTES`` bytes, the one with the least
   hash is an anchor. Equal stretches have the same anchors at the same places, so two
   documents share a long passage only where they share an anchor. About one byte in sixteen begins one.
2. Contexts. The context of an anchor is all that a stretch around it can cover. Anchors meet by hash.
   Where a context equals that of an earlier document, all of it goes. Most of a long
   copy is settled here without moving its text.
3. Edges. The first document of each context may still share part of it with others, where passages begin and
   end and where copies were edited. Only these contexts' bytes are fetched. A task sorts their suffixes, takes the
   Burrows-Wheeler transform and extends all its intervals backwards at once, one byte per round, so that common
   prefixes appear by increasing length; after ``MIN_BYTES`` rounds an interval is one repeated string.
4. Frequent anchors. A line that very many documents hold has a context in each. Its contexts are compared in blocks of
   ``BLOCK_CONTEXTS``. The first document of each string in a block may still follow one of another block, so these
   strings are grouped over all blocks.

Defined results: a null text is an empty one; a document without an id neither loses text nor takes it from others;
rows with the same id count as one document and lose nothing to each other; the smallest id keeps its text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import textbytes as tb
from curbside.llm.columns import free_name

MIN_BYTES = 50
GRAM_BYTES = 20
SORT_BYTES = 128_000  # a sort and its interval arrays then stay in the processor cache
BUCKET_BYTES = 16_000_000
BLOCK_BYTES = 250_000
BLOCK_CONTEXTS = 10_000  # of at most 80 bytes, whose sort takes about 100 MB
PACKED_DDL = "bucket bigint, anchors binary, settled binary"
PACKED = pa.schema([("bucket", pa.int64()), ("anchors", pa.binary()), ("settled", pa.binary())])
GOES, WHOLE = -1, 0  # values of block: the bytes go; a context is compared with all others of its anchor
FOUND = "anchor bigint, id bigint, low bigint, high bigint, block int"
STRINGS = "string binary, id bigint, low bigint"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray, size: int = MIN_BYTES, gram: int = GRAM_BYTES,
            block_bytes: int = BLOCK_BYTES):
    """(position, anchor hash, context hash, context start, context end, row) of every anchor.

    The texts are hashed in blocks of any place, with enough bytes around each to find the anchors that the whole would have.
    A block takes about 64 times its bytes in memory.
    """
    found = []
    for start in range(0, len(data), block_bytes):
        low, high = max(0, start - 2 * size), min(len(data), start + block_bytes + 2 * size)
        inner = offsets[np.searchsorted(offsets, low, "right"):np.searchsorted(offsets, high)]
        at, *rest = _block_anchors(data[low:high], np.concatenate([[0], inner - low, [high - low]]), size, gram)
        own = (at + low >= start) & (at + low < start + block_bytes)
        found.append([at[own] + low, *(c[own] for c in rest)])
    if not found:
        return [np.zeros(0, np.int64)] * 6
    at, anchor, context, before, after = (np.concatenate(c) for c in zip(*found))
    row = np.searchsorted(offsets, at, "right") - 1
    return at, anchor, context, at - before - offsets[row], at + after - offsets[row], row


def _block_anchors(data: np.ndarray, offsets: np.ndarray, size: int, gram: int):
    """(position, anchor hash, context hash, bytes of the context before and after the position) in one block."""
    n = len(data)
    if n < size:
        return [np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 2, *[np.zeros(0, np.int64)] * 2]
    powers, inverses = tb.powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(tb.BYTE_VALUES[data] * powers[:n], out=total[1:])
    grams = tb.mix((total[gram:] - total[:-gram]) * inverses[:n - gram + 1])
    least = _slide(grams, size - gram + 1, np.minimum)
    for end in offsets[1:-1]:  # a stretch may not cross a bound
        least[max(0, end - size + 1):end] = 0
    padded = np.concatenate([np.zeros(size - gram, np.uint64), least, np.zeros(size - gram, np.uint64)])
    at = np.flatnonzero(_slide(padded, size - gram + 1, np.maximum) == grams)
    row = np.searchsorted(offsets, at, "right") - 1
    low = np.maximum(at + gram - size, offsets[row])
    high = np.minimum(at + size, offsets[row + 1])
    context = tb.mix((total[high] - total[low]) * inverses[low] + (at - low).astype(np.uint64))
    return at, grams[at], context, at - low, high - at


def _joined(low: np.ndarray, high: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The intervals [low, high) of each group with overlapping and touching ones joined."""
    order = np.lexsort((low, group))
    low, high, group = low[order], high[order], group[order]
    if not len(low):
        return low, high, group
    shift = (np.cumsum(np.diff(group, prepend=group[:1]) != 0)) * (int(high.max()) + 2)  # groups apart from each other
    reach = np.maximum.accumulate(high + shift)
    opens = np.concatenate([[True], low[1:] + shift[1:] > reach[:-1]])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(low)) - 1
    return low[first], reach[last] - shift[last], group[first]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in schema.split(", ")])


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of integers, all first bytes first: equal high bytes then compress to nothing."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: np.ndarray, widths: list[int]) -> list[np.ndarray]:
    n, at, out = len(data) // sum(widths), 0, []
    for width in widths:
        values = np.zeros((n, 8), np.uint8)
        values[:, :width] = data[at:at + n * width].reshape(width, n).T
        out.append(values.view("<i8").ravel())
        at += n * width
    return out


#: Bytes of an anchor, its context, the step to its document's id, its context's start and length. A false match of
#: anchors only costs a comparison. A false match of contexts would delete text, so their hash stays whole: a frequent
#: line has millions of contexts that only this hash tells apart.
WIDTHS = [6, 8, 8, 4, 1]


def find_anchors(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors of (id, text) rows, packed by bucket of their hash.

    Contexts that repeat within a few MB of text are settled on the spot, so that a passage which
    fills the corpus reaches its bucket once for each such piece of text.
    """
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        ids, done = batch.column(0).to_numpy(), 0
        for data, offsets in tb.pieces(batch.column(1)):
            _, anchor, context, low, high, row = anchors(data, offsets)
            id = ids[done:done + len(offsets) - 1][row]
            done += len(offsets) - 1
            if not len(id):
                continue
            both = tb.mix(anchor + context * tb.BASE)
            order = np.lexsort((id, both))
            new = np.concatenate([[True], np.diff(both[order]) != 0])
            settled = np.empty(len(id), dtype=bool)
            settled[order] = id[order] > id[order][new][np.cumsum(new) - 1]
            a, b, owner = _joined(low[settled], high[settled], id[settled])
            if len(a):
                yield pa.RecordBatch.from_pylist([{"bucket": int(owner[0]) % buckets, "anchors": None,
                                                   "settled": np.stack([owner, a, b]).astype("<i8").tobytes()}], schema=PACKED)
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(~settled)
            order = order[np.argsort(bucket[order], kind="stable")]
            bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
            columns = [anchor.view(np.int64), context.view(np.int64), id, low, high - low]
            rows = []
            for i, j in zip(bounds, bounds[1:]):
                part = [c[order[i:j]] for c in columns]
                part[2] = np.diff(part[2], prepend=0)
                rows.append({"bucket": int(bucket[order[i]]), "settled": None,
                             "anchors": b"".join(_planes(c, w) for c, w in zip(part, WIDTHS))})
            yield pa.RecordBatch.from_pylist(rows, schema=PACKED)


def _going(id: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    return _batch(FOUND, np.zeros(len(id), np.int64), id, low, high, np.full(len(id), GOES, np.int32))


def settle(batches: Iterator[pa.RecordBatch], block_contexts: int = BLOCK_CONTEXTS) -> Iterator[pa.RecordBatch]:
    """What goes because an earlier document has the same context, and the contexts whose bytes are needed.

    Rows come sorted by bucket; each bucket is sorted by anchor, context and id.
    """
    def settled_bucket(packed: list[list[np.ndarray]]) -> pa.RecordBatch:
        anchor, context, id, low, size = (np.concatenate(c) for c in zip(*packed))
        order = np.lexsort((id, context, anchor))
        anchor, context, id, low, size = (c[order] for c in (anchor, context, id, low, size))
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_context = new_anchor | np.concatenate([[True], context[1:] != context[:-1]])
        of_anchor = np.cumsum(new_anchor) - 1
        later = id > id[new_context][np.cumsum(new_context) - 1]
        starts = np.flatnonzero(new_anchor)
        shared = np.minimum.reduceat(id, starts) != np.maximum.reduceat(id, starts)
        edge = (shared & (np.bincount(of_anchor[new_context]) > 1))[of_anchor] & ~later
        n = np.add.reduceat(edge, starts, dtype=np.int64)
        place = np.cumsum(edge) - 1 - (np.cumsum(n) - n)[of_anchor]
        block = np.where(n[of_anchor] > block_contexts, place // block_contexts + 1, WHOLE)
        block[later] = GOES
        out = later | edge
        return _batch(FOUND, anchor[out], id[out], low[out], (low + size)[out], block[out].astype(np.int32))

    current, held = None, []
    for batch in batches:
        for bucket, packed, settled in zip(*batch.columns):
            if settled.is_valid:
                id, low, high = np.frombuffer(settled.as_buffer(), "<i8").reshape(3, -1)
                yield _going(id, low, high)
                continue
            if bucket.as_py() != current and held:
                yield settled_bucket(held)
                held = []
            current = bucket.as_py()
            part = _from_planes(np.frombuffer(packed.as_buffer(), np.uint8), WIDTHS)
            part[2] = np.cumsum(part[2])
            held.append(part)
    if held:
        yield settled_bucket(held)


def cut_contexts(batches: Iterator[pa.RecordBatch], id_col: str, text_col: str,
                 contexts_col: str) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts that are listed with a document."""
    for batch in batches:
        for id, text, contexts in zip(*(batch.column(c) for c in (id_col, text_col, contexts_col))):
            if not contexts.is_valid:
                continue
            data = (text.as_py() or "").encode()
            rows = contexts.values
            anchor, block, low, high = (rows.field(k).to_numpy() for k in range(4))
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor), pa.array(block), pa.array(np.full(len(low), id.as_py())), pa.array(low),
                pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                names=["anchor", "block", "id", "low", "bytes"])


def repeated_strings(text: np.ndarray, size: int) -> np.ndarray:
    """For each place in ``text`` a number that places share whose next ``size`` (at most 64) bytes are equal."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    for step in (8, 16, 32):  # sort the suffixes by their first 64 bytes, doubling the sorted length
        order = np.argsort(key)
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], np.diff(key[order]) != 0]))
        key = rank << np.uint64(32)
        key[:-step] |= rank[step:]
    order = np.argsort(key)
    transform = text[order - 1]
    source = np.argsort(transform, kind="stable")  # the row of the suffix that follows each row's first byte
    first = transform[source]
    new_byte = np.concatenate([[True], first[1:] != first[:-1]])
    interval = np.zeros(n, np.int32)
    for _ in range(size):
        before = interval[source]
        bounds = new_byte.copy()
        bounds[1:] |= before[1:] != before[:-1]
        interval = np.cumsum(bounds, dtype=np.int32)
    out = np.empty(n, np.int32)
    out[order] = interval
    return out


def compared(rows: pa.Table, size: int = MIN_BYTES):
    """(bytes of all contexts, and of each string in them its place, id, position in the document, context and whether a
    smaller id has it too)."""
    ids, lows, contexts = rows["id"].to_numpy(), rows["low"].to_numpy(), rows["bytes"].to_pylist()
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, contexts), np.int64, len(contexts))
    heads = np.cumsum(lengths + 1) - lengths - 1
    same = repeated_strings(text, size)
    n = np.maximum(lengths - size + 1, 0)
    owner = np.repeat(np.arange(len(contexts)), n)
    place = heads[owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
    least = np.full(int(same.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, same[place], ids[owner])
    return text, place, ids[owner], place - heads[owner] + lows[owner], owner, ids[owner] > least[same[place]]


def whole_groups(batches: Iterator[pa.RecordBatch], sort_bytes: int = SORT_BYTES) -> Iterator[pa.Table]:
    """Contexts to compare in one sort: many anchors, or one block. Rows come sorted by anchor and block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) < sort_bytes:
            continue
        rows = pa.Table.from_batches(held)
        anchor, block = rows["anchor"].to_numpy(), rows["block"].to_numpy()
        bounds = np.append(np.flatnonzero((np.diff(anchor) != 0) | (np.diff(block) != 0)) + 1, len(anchor))
        done, per_row = 0, max(1, rows.nbytes // len(anchor))
        while (end := bounds[min(np.searchsorted(bounds, done + sort_bytes // per_row), len(bounds) - 1)]) < len(anchor):
            yield rows.slice(done, end - done)
            done = int(end)
        held = rows.slice(done).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts' parts that go because a smaller id has them in the same anchor and block."""
    for rows in whole_groups(batches):
        _, _, id, at, owner, gone = compared(rows)
        low, high, who = _joined(at[gone], at[gone] + MIN_BYTES, owner[gone])
        yield _going(rows["id"].to_numpy()[who], low, high)


def first_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of a block where its smallest id has it."""
    for rows in whole_groups(batch.filter(pc.greater(batch["block"], WHOLE)) for batch in batches):
        text, place, id, at, _, gone = compared(rows)
        strings = np.lib.stride_tricks.sliding_window_view(text, MIN_BYTES)[place[~gone]]
        ends = np.arange(len(strings) + 1, dtype=np.int32) * MIN_BYTES
        yield _batch(STRINGS, pa.Array.from_buffers(pa.binary(), len(strings), [None, pa.py_buffer(ends), pa.py_buffer(strings)]),
                     id[~gone], at[~gone])


def repeated_spans(documents: DataFrame, id_col: str, text_col: str, block_contexts: int = BLOCK_CONTEXTS) -> DataFrame:
    """(id, spans) of the documents that repeat earlier ones: the byte ranges that go."""
    tb.use_small_batches(documents.sparkSession)
    rows = documents.select(F.col(id_col).cast("bigint"), F.col(text_col))
    size = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = -(-size // BUCKET_BYTES) or 1
    found = (rows.mapInArrow(lambda it: find_anchors(it, buckets), PACKED_DDL).repartition("bucket")
             .sortWithinPartitions("bucket").mapInArrow(lambda it: settle(it, block_contexts), FOUND))
    key, contexts = free_name(documents, "edge_id"), free_name(documents, "contexts")
    edges = found.where(F.col("block") != GOES).groupBy(F.col("id").alias(key)).agg(
        F.collect_list(F.struct("anchor", "block", "low", "high")).alias(contexts))
    # The same left join of all columns as in remove_repeats, so that both share one shuffle of the texts.
    cut = (documents.join(edges, F.col(id_col) == F.col(key), "left")
           .mapInArrow(lambda it: cut_contexts(it, id_col, text_col, contexts),
                       "anchor bigint, block int, id bigint, low bigint, bytes binary")
           .repartition("anchor", "block").sortWithinPartitions("anchor", "block"))
    across = (cut.mapInArrow(first_strings, STRINGS)
              .withColumn("least", F.min("id").over(Window.partitionBy("string"))).where("id > least")
              .select("id", "low", (F.col("low") + MIN_BYTES).alias("high")))
    spans = [frame.select("id", "low", "high") for frame in (found.where(F.col("block") == GOES), cut.mapInArrow(compare_contexts, FOUND))]
    return (spans[0].union(spans[1]).union(across).groupBy("id")
            .agg(F.collect_list(F.struct("low", "high")).alias("spans")))


KEPT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"
KEPT_TYPE = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def without_spans(data: bytes, low: np.ndarray, high: np.ndarray) -> dict:
    """Cut byte ranges out of a text."""
    low, high, _ = _joined(low, np.minimum(high, len(data)), np.zeros(len(low), np.int64))
    bounds = [0, *np.stack([low, high], axis=1).ravel().tolist(), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
    return {"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": len(low), "kept": kept}


def remove_repeats(documents: DataFrame, into: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with a struct column ``into``: n_bytes, n_removed, n_spans and the bytes kept."""
    @F.arrow_udf(KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        return pa.array([without_spans((t.as_py() or "").encode(), *(
            [s.values.field(k).to_numpy() for k in range(2)] if s.is_valid else [none, none]))
            for t, s in zip(texts, spans)], KEPT_TYPE)

    key, spans = free_name(documents, "span_id"), free_name(documents, "spans")
    gone = repeated_spans(documents, id_col, text_col).select(F.col("id").alias(key), F.col("spans").alias(spans))
    return (documents.join(gone, F.col(id_col) == F.col(key), "left")
            .withColumn(into, cut(F.col(text_col), F.col(spans))).drop(key, spans))


def drop_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages taken out of their texts; a character cut in two goes whole."""
    @F.arrow_udf("string")
    def text_of(kept: pa.Array) -> pa.Array:
        return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())

    cut = free_name(documents, "cut")
    changed = F.when(F.col(f"{cut}.n_removed") > 0, text_of(F.col(f"{cut}.kept"))).otherwise(F.col(text_col))
    return remove_repeats(documents, cut, id_col, text_col).withColumn(text_col, changed).drop(cut)


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to earlier ones, and the hash of what remains."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents, "cut").select(
        "doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))
