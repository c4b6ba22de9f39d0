"""Simple-8b coding of non-negative integers, on whole numpy arrays.

Each 64-bit word holds a 4-bit selector in its low bits and 60 bits of
values, all of the width that the selector names. Values are coded in blocks
of :data:`BLOCK`; a block starts with a new word, and the word offsets of
all blocks are kept, so that blocks are coded and decoded side by side. A
value of more than 60 bits follows an escape word as it is.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BLOCK = 1024
#: Values a word holds and their bits, by selector; selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks, and each block's offset in them."""
    v = np.asarray(values, np.uint64)
    n = len(v)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    selector = _densest(v)
    step = COUNTS[selector]
    starts, at = np.zeros(n, bool), np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        starts[at] = True
        at = at + step[at]
        at, ends = at[at < ends], ends[at < ends]
    first = np.flatnonzero(starts)
    kind = selector[first]
    offset = np.cumsum(1 + (kind == 0)) - 1 - (kind == 0)
    words = np.zeros(int(offset[-1]) + 1 + int(kind[-1] == 0), np.uint64)
    padded = np.append(v, np.zeros(COUNTS.max(), np.uint64))
    words[offset[kind == 0] + 1] = v[first[kind == 0]]
    for s in range(2, 16):
        own = first[kind == s]
        word, end = np.full(len(own), s, np.uint64), (own // BLOCK + 1) * BLOCK
        for j in range(COUNTS[s]):
            word |= np.where(own + j < end, padded[own + j], 0).astype(np.uint64) << np.uint64(4 + j * BITS[s])
        words[offset[kind == s]] = word
    words[offset[kind == 1]] = 1
    return words, offset[np.searchsorted(first, np.arange(0, n, BLOCK))]


def _widths(v: np.ndarray) -> np.ndarray:
    """The number of selectors, from the narrowest on, that are too narrow."""
    return sum((v >> np.uint64(b) != 0 for b in BITS[2:]), (v != 0).astype(np.uint8))


@cache
def _small_widths() -> np.ndarray:
    return _widths(np.arange(1 << 16, dtype=np.uint64))


def _densest(v: np.ndarray) -> np.ndarray:
    """For each position, the selector of most values that fit from there on.

    Beyond a block's end everything fits.
    """
    blocks = -(-len(v) // BLOCK)
    room = BLOCK + int(COUNTS.max())
    widths = np.zeros((blocks, room), np.uint8)
    flat = np.zeros(blocks * BLOCK, np.uint8)
    flat[:len(v)] = _small_widths()[v] if v.max() < 1 << 16 else _widths(v)
    widths[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    selector = np.zeros((blocks, BLOCK), np.uint8)
    widest, size = widths, 1  # the widest of the next ``size`` values
    for s in range(15, 0, -1):
        while size < COUNTS[s]:
            more = min(size, int(COUNTS[s]) - size)
            widest = np.maximum(widest[:, :-more], widest[:, more:])
            size += more
        selector[widest[:, :BLOCK] < s] = s
    return selector.ravel()[:len(v)]


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The n values that :func:`pack` coded."""
    kind = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if np.any(kind == 0):  # of neighbours that look like escapes, every second is a value
        zero, place = kind == 0, np.arange(len(words))
        run = np.maximum.accumulate(np.where(zero & ~np.concatenate([[False], zero[:-1]]), place, -1))
        escape = zero & ((place - run) % 2 == 0)
        raw[1:] = escape[:-1]
    first = np.flatnonzero(~raw)
    kind = kind[first]
    count = COUNTS[kind]
    block = np.searchsorted(offsets, first, "right") - 1
    last = np.append(block[1:] != block[:-1], True)
    before = np.cumsum(count) - count
    in_block = before - before[np.searchsorted(first, offsets)][block]
    start = block * BLOCK + in_block
    end = np.where(last, np.minimum((block + 1) * BLOCK, n), start + count)
    out = np.zeros(n, np.uint64)
    out[start[kind == 0]] = words[first[kind == 0] + 1]
    for s in range(2, 16):
        own = kind == s
        word, at, upto, mask = words[first[own]], start[own], end[own], np.uint64((1 << int(BITS[s])) - 1)
        for j in range(COUNTS[s]):
            here = at + j < upto
            out[at[here] + j] = word[here] >> np.uint64(4 + j * BITS[s]) & mask
    return out
