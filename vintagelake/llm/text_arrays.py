"""Words, lines and their hashes for whole Arrow batches of texts, as numpy arrays.

A batch's texts lie back to back in one buffer of UTF-8 bytes.  Finding words
and hashing them for the buffer as a whole costs a few array passes, instead
of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows;
    NULL is an empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at.astype(np.int64) - at[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs [i, j) of at most ``most`` bytes (a longer text is a
    run of its own), so that work arrays stay small."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans [starts, ends), equal for equal bytes.

    Polynomial hashes read off one running sum over the buffer.
    """
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data), SLICE_BYTES) + 1
        factors = [np.full(size, b, np.uint64) for b in (_BASE, _INVERSE)]
        for f in factors:
            f[0] = 1
        _powers = tuple(np.cumprod(f, dtype=np.uint64) for f in factors)
    up, down = _powers
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _CODES)[data] * up[:len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ~WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-white bytes (or of those that the table
    ``inside`` marks) within a text, and the n + 1 offsets of each text's
    words in those arrays."""
    solid = inside[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    full = offsets[:-1] < offsets[1:]
    begin, end = offsets[:-1][full], offsets[1:][full] - 1
    first[begin] = solid[begin]
    last[end] = solid[end]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, by their first word."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)
