"""Words of many texts at once, as 64-bit hashes.

The texts of an Arrow column lie behind one another in one buffer of UTF-8
bytes.  Working on that buffer with whole-array operations finds and hashes all
words without a Python object for any of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Rows are taken in slices of about so many bytes, which bounds the arrays.
SLICE_BYTES = 1 << 20


@dataclass
class Words:
    """``hashes[k]`` is a word of row ``rows[k]``; ``first[r]`` is the place of
    row r's first word, and ``first[-1]`` the number of words."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _byte_tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random value of each byte, the same
    for A-Z and a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    lower = np.arange(256)
    lower[ord("A"):ord("Z") + 1] += 32
    return inside, mix(lower.astype(np.uint64) + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return powers(BASE), powers(INVERSE)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the row offsets into them; null rows
    are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: int, size: int = SLICE_BYTES):
    """The batch in runs of whole rows whose texts have about ``size`` bytes;
    a longer text is a run of its own."""
    _, offsets = text_buffer(batch[text])
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def hash_words(column: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Hash every word of every row.  Words are runs of bytes other than
    ``separators``; A-Z equal a-z."""
    data, offsets = text_buffer(column)
    inside, values = _byte_tables(separators)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64))
    word = inside[data]
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]  # a row's end also ends its last word
    opens[edges] = word[edges]
    closes[edges - 1] = word[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(1 << int(n).bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    return Words(hashes, rows, first)


def combine(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """For each place k that has them, one hash of the words at k + p for p in
    ``places``, in order."""
    n = len(hashes) - max(places)
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for p in places:
        out = out * np.uint64(BASE) + hashes[p:p + n]
    return mix(out)
