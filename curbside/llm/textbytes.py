"""Vectorised scans over the UTF-8 bytes of an Arrow string column.

The text operators look at every byte of a corpus. They read an Arrow batch
as one byte array with the rows' offsets and work on all its words at once.
``pieces`` cuts a batch into runs of rows of about ``target`` bytes, which
bounds the memory of the temporary arrays whatever the batch size; a text
longer than that forms a piece of its own.

Word and line hashes are polynomials modulo 2**64 over random byte values,
normalised to not depend on where the span starts, so equal spans have equal
hashes in every batch and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PIECE_BYTES = 2_000_000
BATCH_BYTES = 4_000_000
HASH_BLOCK = 1 << 19

_rng = np.random.Generator(np.random.PCG64(20200131))
BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that only white space separates: all but space and tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def use_small_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python a few MB at a time. Spark counts rows else, and 10,000 long texts fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(BASE, HASH_BLOCK)
_INVERSES = _powers(BASE_INVERSE, HASH_BLOCK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if n <= HASH_BLOCK:
        return _POWERS[:n], _INVERSES[:n]
    return _powers(BASE, n), _powers(BASE_INVERSE, n)


def pieces(column: pa.Array, target: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of consecutive runs of rows; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        last = min(last, n)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the maximal runs of ``inside`` bytes, cut at row bounds."""
    n = len(inside)
    if not n:
        empty = np.zeros(0, np.int64)
        return empty, empty, empty
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < n)]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in ascending order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BLOCK - 1, "right")))
        size = int(ends[j - 1]) - base
        ups, inverses = powers(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base:base + size]] * ups[:size], out=total[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[e] - total[s]) * inverses[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= BASE
        out += words[k:k + n]
    return mix(out)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets, 0 for an empty run."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[p]:starts[p] + sizes[p]]`` of all ``picks``, one after the other."""
    n = sizes[picks]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[picks] - ends + n, n) + np.arange(int(ends[-1]) if len(n) else 0)]
