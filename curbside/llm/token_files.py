"""Token id files: every document's ids, compressed by itself with a shared dictionary.

A file holds one zstandard frame per document in ascending id order, then an index
(document id, offset, length, first token, number of tokens, CRC-32), then a footer with the
index's place and the hash of the dictionary. Short documents compress well because the
dictionary, trained on serialised id arrays, already knows frequent token sequences. One
document is read with two small reads, without unpacking its neighbours.

Texts are tokenised word by word: no token of a byte-level BPE vocabulary spans a place where a
space or line break follows a visible character, so each distinct stretch between such places
is encoded once per batch and its ids are reused. The result equals encoding the whole text.

Defined results: a null or empty text has only the end id; documents without an id come
first; rows with the same id are all stored, one after the other.
"""

from __future__ import annotations

import hashlib
import io
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import textbytes as tb
from curbside.llm.columns import free_name
from curbside.llm.storage import attempt_name, open_store
from curbside.session import run_dir

END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
LEVEL = 3
MAGIC = b"TOKENIDS"
FOOTER = "<QQ32s8s"
BATCH_BYTES = 24_000_000
CACHED_WORDS = 500_000
INDEX = pa.schema([("id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("start", pa.int64()),
                   ("n_tokens", pa.int64()), ("crc32", pa.int64())])
ROWS = "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>"
ROWS_TYPE = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()),
                       ("ids", pa.list_(pa.int32()))])

#: Bytes that end a visible character: ASCII signs and letters, and (as second last) leads of two-byte letters.
VISIBLE = np.zeros(256, dtype=bool)
VISIBLE[0x21:0x7F] = True
TWO_BYTE_LEAD = np.zeros(256, dtype=bool)
TWO_BYTE_LEAD[0xC3:0xE0] = True


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # special tokens' names in a text are ordinary text
    return tokenizer


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the stretches of text that can be tokenised by themselves."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data):
        ends = VISIBLE[data]
        ends[1:] |= TWO_BYTE_LEAD[data[:-1]]
        cut[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & ends[:-1]
        line_break = np.flatnonzero((data[1:-1] == 0x0A) & ends[:-2] & (VISIBLE | TWO_BYTE_LEAD)[data[2:]])
        cut[line_break + 2] = True
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(path)


class Encoder:
    """Encodes texts; remembers the ids of up to ``CACHED_WORDS`` stretches, common ones being met first."""

    def __init__(self, tokenizer_path: str):
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for data, offsets in tb.pieces(texts, BATCH_BYTES):
            starts = stretches(data, offsets)
            if not len(starts):
                yield from (np.zeros(0, np.uint32) for _ in offsets[1:])
                continue
            words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))),
                                                     pa.py_buffer(data)).dictionary_encode()
            place = words.indices.to_numpy()
            distinct = words.dictionary.to_pylist()
            ids = [self.known.get(w) for w in distinct]
            new = [i for i, x in enumerate(ids) if x is None]
            for k in range(0, len(new), 4096):
                part = new[k:k + 4096]
                found = self.tokenizer.encode_batch_fast([distinct[i] for i in part], add_special_tokens=False)
                for i, e in zip(part, found):
                    ids[i] = np.array(e.ids, "<u4").tobytes()
            for i in new[:max(0, CACHED_WORDS - len(self.known))]:
                self.known[distinct[i]] = ids[i]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat = np.frombuffer(b"".join(ids), "<u4")
            first = np.cumsum(sizes) - sizes
            bounds = np.searchsorted(starts, offsets)
            for a, b in zip(bounds, bounds[1:]):
                yield tb.gather(flat, first, sizes, place[a:b])


def train_dictionary(documents: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int,
                     samples: int = 400, max_chars: int = 20_000, size: int = 64_000) -> bytes:
    """A dictionary for id arrays, from at most ``samples`` documents of at most ``max_chars`` characters."""
    key = free_name(documents, "drawn")
    drawn = documents.select(F.col(id_col).alias(key)).orderBy(F.xxhash64(key), key).limit(samples)
    rows = (documents.where(F.length(text_col) <= max_chars).join(F.broadcast(drawn), F.col(id_col) == F.col(key), "left_semi")
            .select(F.col(text_col).alias("text")).orderBy("text").limit(samples).collect())
    arrays = [pack(np.append(ids, end_id)) for ids in
              Encoder(tokenizer_path).encode(pa.array([r["text"] for r in rows], pa.string()))]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on; their plain content serves as well
        return b"".join(arrays)[:size].ljust(8, b"\0")


def pack(ids: np.ndarray) -> bytes:
    """Serialise ids in two bytes each where they fit, else in four; the first byte tells which."""
    width = 2 if not len(ids) or ids.max() < 65536 else 4
    return bytes([width]) + ids.astype(f"<u{width}").tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype("<u4")


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode all texts into files below ``folder``; returns (part, file, n_tokens), checkpointed.

    Parts follow each other in ascending order of document id.
    """
    dictionary = train_dictionary(documents, id_col, text_col, tokenizer_path, end_id)
    digest = hashlib.sha256(dictionary).digest()
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)
    shared = documents.sparkSession.sparkContext.broadcast(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        encoder, file = shared_encoder(tokenizer_path), f"{attempt_name()}.ids"
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(shared.value))
        index, offset, start = [], 0, 0
        with store.open_output_stream(f"{path}/{file}", compression=None) as out:
            for batch in batches:
                for id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    frame = packer.compress(pack(ids))
                    out.write(frame)
                    index.append((id, offset, len(frame), start, len(ids), zlib.crc32(ids)))
                    offset += len(frame)
                    start += len(ids)
            table = io.BytesIO()
            columns = zip(*index) if index else [[]] * len(INDEX)
            with pa.ipc.new_stream(table, INDEX) as sink:
                sink.write_table(pa.table([pa.array(c, pa.int64()) for c in columns], schema=INDEX))
            out.write(table.getvalue())
            out.write(struct.pack(FOOTER, offset, table.tell(), digest, MAGIC))
        if index:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": file, "n_tokens": start}])

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(write, "part bigint, file string, n_tokens bigint").checkpoint())


class TokenFile:
    """One token id file, open for reading."""

    def __init__(self, store, folder: str, file: str):
        self.source = store.open_input_file(f"{folder}/{file}")
        end, size = self.source.size(), struct.calcsize(FOOTER)
        at, size, digest, magic = struct.unpack(FOOTER, self.source.read_at(size, end - size))
        if magic != MAGIC:
            raise ValueError(f"{file} is not a token id file")
        self.index = pa.ipc.open_stream(self.source.read_at(size, at)).read_all()
        with store.open_input_stream(f"{folder}/{digest.hex()}.dictionary", compression=None) as stream:
            dictionary = stream.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{file}: the dictionary has changed")
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def ids(self, row: dict, frame: bytes | None = None) -> np.ndarray:
        """The ids of the document that a row of the index describes."""
        ids = unpack(self.unpacker.decompress(frame or self.source.read_at(row["length"], row["offset"])))
        if zlib.crc32(ids) != row["crc32"]:
            raise ValueError(f"document {row['id']}: the ids' checksum is wrong")
        return ids

    def find(self, id: int) -> list[np.ndarray]:
        """The ids of the documents with this id, without reading others."""
        return [self.ids(r) for r in self.index.filter(pc.equal(self.index["id"], id)).to_pylist()]


def read_token_files(files: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """(id, start, n_tokens, ids_crc32, ids) of every document, verified; one task per file.

    ``start`` counts the ids of all documents before it in all files. With
    ``with_ids=False`` the ids are read and checked, but not returned.
    """
    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per file
    placed = files.select("file", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                source = TokenFile(store, path, entry["file"])
                for part in source.index.to_batches(max_chunksize=2000):
                    rows = part.to_pylist()
                    low = rows[0]["offset"]
                    data = source.source.read_at(rows[-1]["offset"] + rows[-1]["length"] - low, low)
                    out = []
                    for r in rows:
                        ids = source.ids(r, data[r["offset"] - low:r["offset"] - low + r["length"]])
                        out.append((r["id"], entry["before"] + r["start"], len(ids), zlib.crc32(ids),
                                    ids.astype(np.int32) if with_ids else None))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ROWS_TYPE.types)],
                                                     schema=ROWS_TYPE)

    return placed.repartition(max(1, files.count())).mapInArrow(read, ROWS)


def token_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents to token id files and report each document as read back from them."""
    folder = run_dir(spark, "token-ids")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    files = write_token_files(documents, folder, tokenizer)
    return read_token_files(files, folder, with_ids=False).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
