"""Hashes of words and byte ranges, computed with numpy over a whole Arrow batch.

Texts stay in the batch's UTF-8 buffer. A prefix sum of ``code(byte) * m**position``
(mod 2**64, ``m`` odd and so invertible) gives the hash of any byte range from two
look-ups, so hashing costs the same per byte for short and for very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_M = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _CODES.copy()
_LOWER[65:91] = _CODES[97:123]  # A-Z hash as a-z

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Bytes of words: everything but ASCII white space; or ASCII letters, digits and all non-ASCII characters.
SPACED_WORDS = ~_SPACE
PLAIN_WORDS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

# Powers kept by a worker for all its tasks take 16 MB at most.
KEPT_POWERS = (1 << 20) + 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``m**i`` and ``m**-i`` for i below ``n``, kept for the next call unless they are long."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    tables = []
    for base in (_M, pow(_M, -1, 2**64)):
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    if n <= KEPT_POWERS:
        _powers[:] = tables
    return tables[0], tables[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more entry
    than rows). A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def blocks(starts: np.ndarray, size: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes (one row at least), so that working arrays stay small."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    power, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if lower else _CODES)[data] * power[:len(data)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal content gives equal hashes wherever it stands."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def word_ranges(data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each row (one more entry
    than rows). Words end at the end of their row."""
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[starts] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[starts] = False
    first = np.flatnonzero(inside & ~before[:-1])
    last = np.flatnonzero(inside & ~after[1:]) + 1
    return first, last, np.searchsorted(first, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z read as a-z, and the first word of each row."""
    first, last, rows = word_ranges(data, starts, word_bytes)
    return range_hash(prefix_sums(data, lower=True), first, last), rows
