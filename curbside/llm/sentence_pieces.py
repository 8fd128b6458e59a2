"""Encode texts to SentencePiece ids and decode them, with a relational word lattice.

A text is cut into units wherever no piece holds the two neighbouring characters side by side, which no
segmentation can reach over: before spaces, around digits and signs. Each distinct unit is
segmented once for the whole corpus:

1. every substring of a unit up to the longest piece's length is exploded into a row;
2. an equi-join with the piece table (broadcast: its size is that of the vocabulary) leaves the lattice's edges;
3. edges are grouped by unit, and a higher-order ``aggregate`` folds them in order of their
   end into the path with the highest sum of piece scores (Viterbi).

A unit of over ``PART_CHARS`` characters, as in scripts without spaces, has a lattice for each part of that length. The
fold goes through them in order and takes the nodes that a piece can still begin at into the next, so the path is that of
the whole unit. It keeps each node's last piece instead of its path, which is then followed from the end.

Texts are not shuffled. Each chunk of a few MB becomes its distinct units and a sequence of their ranks, both
compressed. The units are dealt by hash into buckets, where each meets its path once, and the paths of a chunk come
back to its sequence. The chunk is named by a hash of its content, so a repeated task names it alike; the documents must
come in the same order each time they are read, as from a table, else encoding stops with an error.

The ids are those of SentencePiece's unigram segmentation with the model's pieces and scores. A model trained by pair
merging ranks its pieces instead of scoring them; a rank becomes a log probability by Zipf's law. Such a model's ids
decode to the text just as well, and common words come out as the library's merging cuts them, but rare words may be cut
at other places.

Defined results: a null or empty text has no ids and decodes to an empty one; a character without a piece becomes its
UTF-8 byte pieces; the sign that marks spaces in pieces decodes to a space, also where the text had
the sign itself; repeated rows are each encoded.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import textbytes as tb

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
PIECE_COST = 8.0  # of each piece beside its rank, so that fewer and longer pieces win
PART_CHARS = 512
CHUNK_BYTES = 2_000_000
BUCKET_BYTES = 400_000


@dataclass(frozen=True)
class Pieces:
    """A model's pieces: text, id and score of those that segment, id of the byte pieces, bytes of every id."""

    rows: list[tuple[str, int, float]]
    byte_ids: np.ndarray
    flat: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @property
    def longest(self) -> int:
        return max(len(p) for p, _, _ in self.rows)

    @property
    def unknown_score(self) -> float:
        return min(s for _, _, s in self.rows) - UNKNOWN_PENALTY

    @cached_property
    def joined(self) -> np.ndarray:
        """Whether any piece may reach over the place between two bytes."""
        found = np.zeros((256, 256), dtype=bool)
        found[:, 0x80:0xC0] = True  # inside a character
        for piece, _, _ in self.rows:
            data = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            found[data[:-1], data[1:]] = True
        return found


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    rows, byte_ids, surface = [], np.full(256, model.unk_id(), np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            surface.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            surface.append(b"")
        else:
            rows.append((piece, i, model.get_score(i)))
            surface.append(piece.replace(SPACE, " ").encode())
    if all(float(score).is_integer() for _, _, score in rows):  # ranks of a merge-trained model
        rows = [(p, i, -PIECE_COST - math.log(min(-score, len(surface)) + 20)) for p, i, score in rows]
    sizes = np.array([len(s) for s in surface], np.int64)
    return Pieces(rows, byte_ids, np.frombuffer(b"".join(surface), np.uint8), np.cumsum(sizes) - sizes, sizes)


@dataclass(frozen=True)
class Chunk:
    """Consecutive texts as ranks of their distinct units, the most frequent first."""

    name: int
    ids: pa.Array
    sizes: np.ndarray  # units of each text
    ranks: np.ndarray
    units: pa.Array
    buckets: np.ndarray  # of each distinct unit


def cut(data: np.ndarray, offsets: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Starts of the units of texts that lie one after the other, and the end of the last."""
    edge = np.ones(len(data) + 1, dtype=bool)
    for k in range(0, len(data) - 1, 1 << 18):  # in parts, as an index takes eight bytes each
        after = data[k + 1:k + 1 + (1 << 18)]
        edge[k + 1:k + 1 + len(after)] = ~joined[data[k:k + len(after)], after]
    edge[offsets] = True
    return np.flatnonzero(edge)


def chunks(batches: Iterator[pa.RecordBatch], pieces: Pieces, n_buckets: int) -> Iterator[Chunk]:
    """The chunks of (id, text) rows."""
    lead, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    for batch in batches:
        texts = batch.column(1).cast(pa.large_string()).fill_null("")
        first = 0
        for _, offsets in tb.pieces(texts, CHUNK_BYTES):
            ids, own = (column.slice(first, len(offsets) - 1) for column in (batch.column(0), texts))
            first += len(ids)
            led = pc.if_else(pc.equal(own, nothing), nothing, pc.binary_join_element_wise(lead, own, nothing))
            data, offsets = next(tb.pieces(led, 1 << 60))
            name = xxhash.xxh64(np.ascontiguousarray(data))
            name.update(offsets.tobytes())
            name.update(repr(ids.to_pylist()).encode())
            starts = cut(data, offsets, pieces.joined) if len(data) else np.zeros(1, np.int64)
            units = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)),
                                                     pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
            found = units.indices.to_numpy()
            order = np.argsort(-np.bincount(found, minlength=len(units.dictionary)), kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            distinct = units.dictionary.take(pa.array(order))
            buckets = np.zeros(0, np.int32)
            if len(distinct):
                flat, ends = next(tb.pieces(distinct, len(data) + 1))
                buckets = (tb.span_hashes(flat, ends[:-1], ends[1:]) % np.uint64(n_buckets)).astype(np.int32)
            yield Chunk(int(np.uint64(name.intdigest()).astype(np.int64)), ids,
                        np.diff(np.searchsorted(starts, offsets)), rank[found], distinct, buckets)
            del led, data, units, distinct, found
            pa.default_memory_pool().release_unused()  # workers live on beside later stages


def packed(values: np.ndarray) -> bytes:
    """Small integers, compressed byte by byte of their places."""
    return zstandard.compress(values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").reshape(-1)


def packed_ranks(ranks: np.ndarray, n_units: int) -> bytes:
    """Ranks, compressed. Units that occur once come last and in the order of the text, so a zero stands for each."""
    once = np.bincount(ranks, minlength=n_units) == 1
    return packed(np.where(once[ranks], 0, ranks + 1))


def unpacked_ranks(data: bytes, n_units: int) -> np.ndarray:
    ranks = unpacked(data) - 1
    once = np.flatnonzero(ranks < 0)
    ranks[once] = np.arange(n_units - len(once), n_units)
    return ranks


def packed_units(lists: pa.ListArray) -> pa.Array:
    """Each list of units, compressed; between them stands a byte that no UTF-8 text holds."""
    joined = pc.binary_join(lists.cast(pa.list_(pa.binary())), b"\xff")
    return pa.array([zstandard.compress(units.as_buffer()) for units in joined], pa.binary())


def unpacked_units(data: pa.Array) -> pa.ListArray:
    joined = pa.array([zstandard.decompress(units.as_buffer()) for units in data], pa.binary())
    return pc.split_pattern(joined, pattern=b"\xff").cast(pa.list_(pa.string()))


def lattices(texts: DataFrame, pieces: Pieces, *keys: str) -> DataFrame:
    """The keys, of which the last is a text, with the edges of its lattice by their end."""
    table = F.broadcast(texts.sparkSession.createDataFrame(pieces.rows, "piece string, piece_id int, score double"))
    marked = texts.withColumn("marked", F.replace(keys[-1], F.lit(" "), F.lit(SPACE)))
    rest = (marked.select(*keys, "marked", F.explode(F.expr("sequence(0, length(marked) - 1)")).alias("start"))
            .select(*keys, "start", F.expr(f"substring(marked, start + 1, {pieces.longest})").alias("rest")))
    parts = (rest.select(*keys, "start", "rest", F.explode(F.expr("sequence(1, length(rest))")).alias("size"))
             .select(*keys, "start", "size", F.expr("substring(rest, 1, size)").alias("piece")))
    edges = (parts.join(table, "piece", "left").where(F.col("piece_id").isNotNull() | (F.col("size") == 1))
             .select(*keys, F.struct(
                 (F.col("start") + F.col("size")).alias("end"), "start",
                 F.coalesce("score", F.lit(pieces.unknown_score)).alias("score"),
                 F.coalesce("piece_id", -F.ascii("piece") - 1).alias("id")).alias("edge")))
    return edges.groupBy(*keys).agg(F.sort_array(F.collect_list("edge")).alias("edges"))


def segment_long(units: DataFrame, pieces: Pieces, part_chars: int = PART_CHARS) -> DataFrame:
    """(bucket, unit, path) of units of any length, folded part by part."""
    longest = pieces.longest
    step = max(part_chars, longest)
    # A part's text begins where a piece that ends in the part can begin at the earliest.
    texts = (units.select("bucket", F.sha2("unit", 256).alias("key"), "unit",
                          F.explode(F.expr(f"sequence(0, CAST((length(unit) - 1) div {step} AS int))")).alias("part"))
             .withColumn("lead", F.expr(f"least(part * {step}, {longest - 1})"))
             .select("bucket", "key", "part", "lead",
                     F.expr(f"substring(unit, part * {step} - lead + 1, {step} + lead)").alias("text")))
    parts = (lattices(texts, pieces, "bucket", "key", "part", "lead", "text")
             .withColumn("edges", F.expr("filter(edges, e -> e.end > lead)"))
             .groupBy("bucket", "key").agg(F.sort_array(F.collect_list(F.struct("part", "lead", "text", "edges"))).alias("parts")))
    node = "struct(last[e.start].score + e.score AS score, e.end - e.start AS chars, e.id AS id)"
    nodes = f"""aggregate(p.edges, state.last, (last, e) ->
        CASE WHEN size(last) = e.end THEN concat(last, array({node}))
             WHEN last[e.start].score + e.score > last[e.end].score THEN concat(slice(last, 1, e.end), array({node}))
             ELSE last END)"""
    found = f"""aggregate(parts,
        struct(array(struct(0D AS score, 0 AS chars, 0 AS id)) AS last,
               CAST(array() AS array<array<struct<score: double, chars: int, id: int>>>) AS done),
        (state, p) -> element_at(transform(array({nodes}), n -> struct(
            slice(n, greatest(size(n) - {longest - 1}, 1), {longest}) AS last,
            concat(state.done, array(slice(n, size(state.last) + 1, size(n)))) AS done)), 1),
        state -> flatten(state.done))"""

    def followed(batches):
        for batch in batches:
            paths = []
            for row in batch["nodes"]:
                chars, ids = (row.values.field(k).to_pylist() for k in (1, 2))
                at, path = len(ids), []
                while at > 0:
                    path.append(ids[at - 1])
                    at -= chars[at - 1]
                paths.append(path[::-1])
            yield pa.RecordBatch.from_arrays([batch["bucket"], batch["unit"], pa.array(paths, pa.list_(pa.int32()))],
                                             names=["bucket", "unit", "path"])

    whole = F.expr("array_join(transform(parts, p -> substring(p.text, p.lead + 1)), '')")
    return parts.select("bucket", whole.alias("unit"), F.expr(found).alias("nodes")).mapInArrow(
        followed, "bucket int, unit string, path array<int>")


def segment(units: DataFrame, pieces: Pieces) -> DataFrame:
    """(bucket, unit, path): the best segmentation of each distinct unit; a unit has one bucket.

    A path holds piece ids, and for a character without a piece its negative code point less one.
    """
    # best[i] is the best path to the i-th character; edges come by end, so only the last one can still change
    best = """aggregate(edges, array(struct(0D AS score, CAST(array() AS array<int>) AS path)), (best, e) ->
        CASE WHEN size(best) = e.end THEN concat(best, array(struct(
                 best[e.start].score + e.score AS score, concat(best[e.start].path, array(e.id)) AS path)))
             WHEN best[e.start].score + e.score > best[e.end].score THEN concat(slice(best, 1, e.end), array(struct(
                 best[e.start].score + e.score AS score, concat(best[e.start].path, array(e.id)) AS path)))
             ELSE best END, best -> element_at(best, -1).path)"""
    short = lattices(units.where(F.length("unit") <= PART_CHARS), pieces, "bucket", "unit")
    return short.select("bucket", "unit", F.expr(best).alias("path")).union(
        segment_long(units.where(F.length("unit") > PART_CHARS), pieces))


def spell_out(paths: pa.Array, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all paths with their starts and sizes, and byte pieces for characters without a piece."""
    flat, sizes = paths.flatten().to_numpy().astype(np.int32), pc.list_value_length(paths).to_numpy().astype(np.int64)
    width = np.ones(len(flat), np.int64)
    unknown = np.flatnonzero(flat < 0)
    spelt = [pieces.byte_ids[list(chr(-int(flat[i]) - 1).encode())] for i in unknown]
    width[unknown] = [len(s) for s in spelt]
    place = np.concatenate([[0], np.cumsum(width)])
    wide = np.repeat(flat, width)
    for i, s in zip(unknown, spelt):
        wide[place[i]:place[i + 1]] = s
    ends = np.cumsum(sizes)
    return wide, place[ends - sizes], place[ends] - place[ends - sizes]


def encode(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every document."""
    tb.use_small_batches(documents.sparkSession)
    pieces = load_pieces(model_path)
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = math.ceil((size / BUCKET_BYTES) ** 0.7) or 1  # distinct words grow more slowly than texts

    def units_of(batches):
        for chunk in chunks(batches, pieces, n_buckets):
            order = np.argsort(chunk.buckets, kind="stable")
            found, starts = np.unique(chunk.buckets[order], return_index=True)
            units = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)).astype(np.int32)),
                                             chunk.units.take(pa.array(order)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array([chunk.name] * len(found), pa.int64()),
                                              packed_units(units)], names=["bucket", "chunk", "units"])

    def sequences_of(batches):
        for chunk in chunks(batches, pieces, n_buckets):
            yield pa.RecordBatch.from_pylist([{
                "chunk": chunk.name, "doc_ids": chunk.ids.to_pylist(), "sizes": packed(chunk.sizes),
                "ranks": packed_ranks(chunk.ranks, len(chunk.units)), "buckets": packed(chunk.buckets)}], schema=pa.schema([
                    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()),
                    ("ranks", pa.binary()), ("buckets", pa.binary())]))

    def distinct_of(batches):
        for batch in batches:
            lists = unpacked_units(batch.column("units"))
            both = pa.table({"bucket": batch.column("bucket").take(pc.list_parent_indices(lists)), "unit": lists.flatten()})
            yield from both.group_by(["bucket", "unit"]).aggregate([]).to_batches()

    def look_up(key, held: pa.Table, found: pa.Table) -> pa.Table:
        flat, starts, sizes = spell_out(found["path"].combine_chunks(), pieces)
        known = found["unit"].combine_chunks()
        lists = unpacked_units(held["units"])
        picks = pc.index_in(lists.flatten(), value_set=known).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy())
        own = np.split(picks, ends[:-1])
        return pa.table({"chunk": held["chunk"], "bucket": held["bucket"],
                         "sizes": pa.array([packed(sizes[p]) for p in own], pa.binary()),
                         "ids": pa.array([packed(tb.gather(flat, starts, sizes, p)) for p in own], pa.binary())})

    def join(key, sequences: pa.Table, paths: pa.Table) -> pa.Table:
        of_bucket = {r["bucket"]: r for r in paths.to_pylist()}  # equal chunks bring equal paths
        parts = [of_bucket[b] for b in sorted(of_bucket)]
        none = [np.zeros(0, np.int32)]
        flat = np.concatenate([unpacked(p["ids"]) for p in parts] or none)
        path_sizes = np.concatenate([unpacked(p["sizes"]) for p in parts] or none).astype(np.int64)
        out = []
        for row in sequences.to_pylist():
            order = np.argsort(unpacked(row["buckets"]), kind="stable")
            if len(order) != len(path_sizes):
                raise ValueError("the documents came in another order when read again; encode a stored table")
            sizes, starts = np.empty_like(path_sizes), np.empty_like(path_sizes)
            sizes[order], starts[order] = path_sizes, np.cumsum(path_sizes) - path_sizes
            ranks = unpacked_ranks(row["ranks"], len(order))
            before = np.concatenate([[0], np.cumsum(sizes[ranks])])
            ends = before[np.concatenate([[0], np.cumsum(unpacked(row["sizes"]))])]
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                           pa.array(np.concatenate([tb.gather(flat, starts, sizes, part)
                                                                    for part in np.array_split(ranks, 16)]), pa.int32()))
            out.append(pa.table({"id": pa.array(row["doc_ids"], pa.int64()), "ids": ids}))
        return pa.concat_tables(out) if out else pa.table({"id": pa.array([], pa.int64()),
                                                           "ids": pa.array([], pa.list_(pa.int32()))})

    held = rows.mapInArrow(units_of, "bucket int, chunk bigint, units binary").repartition(n_buckets, "bucket")
    # All columns go in, so that both uses share one shuffle.
    distinct = held.mapInArrow(distinct_of, "bucket int, unit string").repartition(n_buckets, "bucket").distinct()
    paths = held.groupBy("bucket").cogroup(segment(distinct, pieces).groupBy("bucket")).applyInArrow(
        look_up, "chunk bigint, bucket int, sizes binary, ids binary")
    sequences = rows.mapInArrow(
        sequences_of, "chunk bigint, doc_ids array<bigint>, sizes binary, ranks binary, buckets binary")
    return sequences.groupBy("chunk").cogroup(paths.groupBy("chunk")).applyInArrow(join, "id bigint, ids array<int>")


def with_decoded(encoded: DataFrame, model_path: str, into: str = "text", ids_col: str = "ids") -> DataFrame:
    """The rows with the text that their ids stand for."""
    pieces = load_pieces(model_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        out = []
        for row in ids:
            found = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
            out.append(tb.gather(pieces.flat, pieces.starts, pieces.sizes, found).tobytes()[1:])
        try:
            return pa.array(out, pa.binary()).cast(pa.string())
        except pa.ArrowInvalid:  # ids that aren't an encoded text may cut a character
            return pa.array([text.decode("utf-8", "replace") for text in out], pa.string())

    return encoded.withColumn(into, decode(F.col(ids_col)))


def model_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def piece_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again."""
    path = model_file(tokenizer_dir)
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return with_decoded(encoded, path, "decoded").select(
        F.col("id").alias("doc_id"), F.size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded")
