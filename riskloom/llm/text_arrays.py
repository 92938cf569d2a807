"""Whole columns of text as flat byte arrays, for operators that scan every byte.

Arrow already stores a text column as one run of UTF-8 bytes plus offsets.
These helpers find words and hash spans of that run with a few array passes,
so no Python code runs per word. Batches are first cut into slices of bounded
text size; only a single text longer than the bound makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(lengths, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with columns replaced, or added at the end."""
    found = dict(zip(batch.schema.names, batch.columns)) | columns
    return pa.RecordBatch.from_arrays(list(found.values()), names=list(found))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and where each row starts (one more than rows).

    A null counts as an empty text.
    """
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word, and the index of each row's first word.

    A word is a longest run of bytes that are not white space, inside one row.
    """
    inked = ~WHITE_SPACE[data]
    opens, closes = np.empty(len(data) + 1, bool), np.empty(len(data) + 1, bool)
    opens[:-1], opens[-1] = inked, False
    closes[1:], closes[0] = inked, False
    before = closes.copy()
    closes &= ~opens
    inside = opens.copy()
    opens &= ~before
    joints = rows[:-1][rows[:-1] < len(data)]
    opens[joints] = inside[joints]
    closes[joints] = before[joints]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return starts, ends, np.searchsorted(starts, rows)


def word_array(data: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words as one binary array, and the index of each row's first word."""
    starts, ends, first = word_spans(data, rows)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    ink = np.ascontiguousarray(data[~WHITE_SPACE[data]])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(ink)]), first


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        grown = np.full(max(n, SLICE_BYTES + 1), base)
        grown[0] = 1
        _powers[name] = np.cumprod(grown, dtype=np.uint64)
    known = _powers[name][:n]
    if len(_powers[name]) > 8 * SLICE_BYTES:
        _powers[name] = _powers[name][:SLICE_BYTES + 1].copy()
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every bit depends on all input bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every span's bytes; ``fold_case`` treats A-Z as a-z.

    Prefix sums of a polynomial hash give each span from two look-ups.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (_LOWER_VALUES if fold_case else _BYTE_VALUES)[data]
    terms *= _power("up", _MULTIPLIER, len(data))
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` neighbouring values, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * np.uint64(3)
    for k in range(1, width):
        total = total * _MULTIPLIER + hashes[k:k + n]
    return mix(total)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of a text's word runs; a shorter text is one run, no words give none."""
    if len(hashes) == 0:
        return hashes
    runs = windows(hashes, min(width, len(hashes)))
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (numbers or flags) between neighbouring ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct keys that occur at least twice."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
