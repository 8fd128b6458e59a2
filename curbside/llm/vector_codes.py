"""Compress embedding vectors to short codes by product quantisation, in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the index of the nearest entry of its own codebook.

Most entries are too far from a part to be worth a look. The space of a part is divided into coarse grid cells. For the
first part that falls into a cell, each entry's least and greatest distance to the cell's box is computed. An entry
whose least distance exceeds another's greatest one is dominated: it is the nearest nowhere in the box. The rest is kept by
the cell's hash, and every further part in the cell is compared with these entries only. The result is that of comparing all.

Codebooks are learned on all vectors: each round assigns every part, sums the parts of each entry inside the tasks and
moves the entry to their mean. The driver gets these sums, whose number is that of the codebooks' components.

Defined results: components count in steps of 1/256, rounded down. A vector is left out of learning and has no code if it is
null, holds a null, NaN or infinite component, one of ``LIMIT`` or more in size, or has another length than the first vector.
Fewer vectors than entries give a smaller codebook, and none at all give no codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension
from curbside.llm import textbytes as tb
from curbside.session import run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256
LIMIT = 2.0**17  # squared distances then fit 64 bits for vectors of up to 2,000 components
CELLS_ACROSS = 8  # grid cells along the widest side of a codebook
MAX_CELLS = 200_000  # held per part and task; a fuller table starts anew
ROWS_AT_ONCE = 4096

CODED = "struct<code: string, error: bigint>"


@dataclass(frozen=True)
class Codebooks:
    """Integer entries by part, entry and component."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        """Components of a vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    @property
    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


@dataclass
class Grid:
    """The nearest entry of one codebook, looked up by grid cell."""

    entries: np.ndarray
    cells: dict[bytes, int] = field(default_factory=dict)  # place of a cell's entries in ``starts`` and ``sizes``
    near: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    starts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def width(self) -> int:
        return max(1, int(np.ptp(self.entries, axis=0).max()) // CELLS_ACROSS)

    def open_cells(self, keys: list[bytes]) -> None:
        """Keep the entries that are the nearest somewhere in each cell."""
        if len(self.cells) + len(keys) > MAX_CELLS:
            self.cells.clear()
            self.near = self.starts = self.sizes = np.zeros(0, np.int64)
        low = np.frombuffer(b"".join(keys), np.int64).reshape(len(keys), 1, -1) * self.width
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        least = (np.maximum(np.maximum(below, above), 0)**2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above))**2).sum(axis=2)
        cell, entry = np.nonzero(least <= greatest.min(axis=1, keepdims=True))
        sizes = np.bincount(cell, minlength=len(keys))
        self.starts = np.append(self.starts, len(self.near) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.near = np.append(self.near, entry)
        self.cells |= {key: len(self.cells) + i for i, key in enumerate(keys)}

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each part; of equally near entries the first."""
        cells = np.ascontiguousarray(parts // self.width)
        keys = pa.Array.from_buffers(pa.binary(8 * parts.shape[1]), len(parts), [None, pa.py_buffer(cells)]).dictionary_encode()
        distinct = keys.dictionary.to_pylist()
        new = [key for key in distinct if key not in self.cells]
        if new:
            self.open_cells(new if len(self.cells) + len(new) <= MAX_CELLS else distinct)
        picks = np.array([self.cells[key] for key in distinct])[keys.indices.to_numpy()]
        entry = tb.gather(self.near, self.starts, self.sizes, picks)
        sizes = self.sizes[picks]
        distance = ((np.repeat(parts, sizes, axis=0) - self.entries[entry])**2).sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        least = np.minimum.reduceat(distance, starts)
        nearest = np.minimum.reduceat(np.where(distance == np.repeat(least, sizes), entry, len(self.entries)), starts)
        return nearest, least


def usable(vector: str):
    """Whether a vector can be coded, apart from its length."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(LIMIT), F.lit(False)))


def steps(vectors: pa.Array, length: int) -> np.ndarray:
    """Vectors of one length in whole steps."""
    return np.floor(vectors.flatten().to_numpy().astype(np.float64) * STEPS).astype(np.int64).reshape(-1, length)


def assigned(vectors: pa.Array, grids: list[Grid]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(parts, entries, squared distances) of a few thousand vectors at a time, each by vector and part."""
    size = grids[0].entries.shape[1]
    for start in range(0, len(vectors), ROWS_AT_ONCE):
        parts = steps(vectors.slice(start, ROWS_AT_ONCE), len(grids) * size).reshape(-1, len(grids), size)
        found = [grid.nearest(parts[:, i]) for i, grid in enumerate(grids)]
        yield parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def first_vectors(vectors: DataFrame, id_col: str, vector_col: str, n: int) -> list[list[float]]:
    """The vectors with the ``n`` smallest ids. Each task and then each of 200 groups of tasks passes on ``n`` at most."""
    own = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                         F.pmod(F.spark_partition_id(), F.lit(200)).alias("part"))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    best = own.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order))).where(F.col("rank") <= n)
    return [r["vector"] for r in best.orderBy(*order).limit(n).select("vector").collect()]


def learn(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks that begin as the vectors with the smallest ids and move towards the vectors' means."""
    good = vectors.where(usable(vector_col))
    first = first_vectors(good, id_col, vector_col, entries)
    if not first:
        return None
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.floor(np.array([v for v in first if len(v) == length]) * STEPS).astype(np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2)
    good = good.where(F.size(vector_col) == length).select(vector_col)
    for _ in range(rounds):
        books = moved(good, books)
    return Codebooks(books)


def moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean of the parts nearest to it, rounded down; unused entries stay."""
    n_parts, n_entries, size = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grids = [Grid(book) for book in books]
        total = np.zeros((n_parts * n_entries, size + 1), np.int64)  # of each component, and the number of parts
        for batch in batches:
            for parts, entry, _ in assigned(batch.column(0), grids):
                place = (entry + np.arange(n_parts) * n_entries).ravel()
                np.add.at(total, place, np.insert(parts.reshape(-1, size), size, 1, axis=1))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["place", "total"])

    sums = np.zeros(n_parts * n_entries * (size + 1), np.int64)
    for row in vectors.mapInArrow(totals, "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums[row["place"]] = row["total"]
    sums = sums.reshape(n_parts, n_entries, size + 1)
    count = sums[..., size:]
    return np.where(count > 0, sums[..., :size] // np.maximum(count, 1), books)


def with_codes(vectors: DataFrame, codebooks: Codebooks | None, into: str = "coded", vector_col: str = "embedding") -> DataFrame:
    """The rows with a struct column ``into``: the code, two hex digits for each part, and its squared error in steps."""
    if codebooks is None:
        return vectors.withColumn(into, F.lit(None).cast(CODED))
    books = codebooks.entries

    @F.arrow_udf(CODED)
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grids = [Grid(book) for book in books]
        for batch in batches:
            there = batch.is_valid()
            codes, errors = [], []
            for _, entry, distance in assigned(batch.filter(there), grids):
                codes += [row.tobytes().hex() for row in entry.astype(np.uint8)]
                errors.append(distance.sum(axis=1))
            found = pa.StructArray.from_arrays(
                [pa.array(codes, pa.string()), pa.array(np.concatenate(errors or [np.zeros(0, np.int64)]))], ["code", "error"])
            place = np.cumsum(there.to_numpy(zero_copy_only=False)) - 1
            yield found.take(pa.array(place, mask=~there.to_numpy(zero_copy_only=False)))

    fits = usable(vector_col) & (F.size(vector_col) == codebooks.length)
    return vectors.withColumn(into, code(F.when(fits, F.col(vector_col))))


def with_vectors(coded: DataFrame, codebooks: Codebooks, into: str = "vector", code_col: str = "code") -> DataFrame:
    """The rows with the vector that a code stands for, null for a null code."""
    books = codebooks.entries / STEPS

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        parts = np.arange(len(books))
        return pa.array([books[parts, list(bytes.fromhex(c.as_py()))].ravel() if c.is_valid else None for c in codes],
                        pa.list_(pa.float64()))

    return coded.withColumn(into, decode(F.col(code_col)))


def code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every usable embedding, with the error of all embeddings of its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks = learn(vectors)
    coded = with_codes(vectors.where(usable("embedding")), codebooks)
    folder = run_dir(spark, "vector-codes")
    # Two columns stand for the label, so that rows without one are joined too.
    (coded.select("vec_id", F.coalesce("label", F.lit(0)).alias("label"), F.col("label").isNull().alias("no_label"), "coded.*")
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    labels = rows.groupBy("label", "no_label").agg(F.try_sum("error").alias("label_error"))
    return join_dimension(rows, labels, ["label", "no_label"]).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256 if codebooks else None).cast("string").alias("codebooks_sha256"))
