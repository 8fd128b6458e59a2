"""Hashed byte n-grams of the words of many texts at once.

Only letters count: ASCII letters (lower-cased) and all non-ASCII bytes. Every
run of other bytes acts as one word boundary, which n-grams may begin or end
with, so that "idiot" gives " idi", "diot", "iot " and so on.
"""

from __future__ import annotations

import numpy as np

from curbside.llm import textbytes as tb

BOUNDARY = 0x20
LETTERS = np.full(256, BOUNDARY, dtype=np.uint8)
LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
LETTERS[0x80:] = np.arange(0x80, 0x100)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with each run of other bytes as one boundary, also before and after each text.

    Returns the bytes and each text's offsets in them; a text takes at least one byte.
    """
    n = len(offsets) - 1
    spread = np.full(len(data) + n, BOUNDARY, np.uint8)  # a boundary before each text
    rows = np.repeat(np.arange(1, n + 1), np.diff(offsets))
    spread[np.arange(len(data)) + rows] = LETTERS[data]
    keep = np.ones(len(spread), dtype=bool)
    keep[1:] = (spread[1:] != BOUNDARY) | (spread[:-1] != BOUNDARY)
    heads = offsets[:-1] + np.arange(n)
    keep[heads] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return spread[keep], kept[np.append(heads, len(spread))]


def hashed(text: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each place, and whether there is one.

    An n-gram holds no boundary but at its ends and lies in one text; each text
    may read the boundary that opens the next one as its own last.
    """
    n = len(text) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, dtype=bool)
    gram = text[:n].astype(np.uint64)
    inner = np.ones(n, dtype=bool)
    for k in range(1, size):
        part = text[k:k + n]
        gram = (gram << np.uint64(8)) | part
        if k < size - 1:
            inner &= part != BOUNDARY
    bucket = ((gram * tb.BASE) >> np.uint64(64 - bits)).astype(np.int64)
    return bucket, inner
