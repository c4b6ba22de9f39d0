"""Numpy views of Arrow text columns: byte buffers, words and their hashes.

Python tasks that look at every word of a corpus work on whole Arrow batches
with these helpers, never on one text or one word at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken at once; a longer text is taken alone.
CHUNK_BYTES = 4 << 20
#: Bytes hashed at once; bounds the tables of powers.
HASH_BYTES = 1 << 20
#: Odd multipliers of the word hash and of the hash of several words.
BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
WORD_STEP = np.uint64(0xD1342543DE82EF95)


class Words(NamedTuple):
    """Words of a batch: byte ranges, and each text's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text(self) -> np.ndarray:
        """The row number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the given inclusive byte ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but the blank and the control characters from tab to return.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every character beyond ASCII.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset in them.

    NULL counts as an empty text.
    """
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``rows`` rows whose texts hold about ``limit`` bytes; one row at least."""
    _, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        upto = max(row + 1, min(row + rows, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield row, upto
        row = upto


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Maximal runs of bytes of a kind that stay within one text."""
    inside = kind[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges], after[edges - 1] = False, False
    start = np.flatnonzero(inside & ~before)
    return Words(start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * WORD_STEP)


@cache
def powers(n: int, inverse: bool = False) -> np.ndarray:
    step = pow(int(BYTE_STEP), -1 if inverse else 1, 1 << 64)
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hash` takes the hash of any byte range."""
    size = max(HASH_BYTES, 1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(size)[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes anywhere."""
    size = max(HASH_BYTES, 1 << int(len(sums) - 1).bit_length())
    return mixed((sums[end] - sums[start]) * powers(size + 1, True)[start])


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out, at = np.empty(len(words.start), np.uint64), 0
    while at < len(out):
        low = words.start[at]
        upto = max(at + 1, int(np.searchsorted(words.end, low + HASH_BYTES, "right")))
        sums = prefix_sums(data[low:words.end[upto - 1]])
        out[at:upto] = span_hash(sums, words.start[at:upto] - low, words.end[at:upto] - low)
        at = upto
    return out


def hash_runs(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of k consecutive values."""
    n = max(0, len(h) - k + 1)
    out = h[:n].copy()
    for j in range(1, k):
        out = out * WORD_STEP + h[j:j + n]
    return mixed(out)
