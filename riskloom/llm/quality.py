"""Quality rules for documents: word counts, repetition, and compression bands.

How far zstandard shrinks a text tells repetitive text (far too much) and
random or encoded text (hardly at all) from prose. The usual ratio grows with
the length, so each length has limits of its own; fixed chunks are held to
limits as well, so that a long document cannot hide a bad stretch in its mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import flat, mix, repeated, row_sums, slices, span_hashes, windows, word_spans

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a ratio is the number of bytes before compression by that after it."""
    min_words: int = 20
    window: int = 8                   # words in a stretch that counts as repeated
    repeat_percent: int = 30          # most words in repeated stretches, in percent
    # From so many bytes on: lowest and highest ratio of a whole document.
    bands: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.6), (300, 1.15, 3.0), (1000, 1.35, 3.4), (3000, 1.45, 4.0), (10000, 1.5, 4.8), (100000, 1.5, 6.0))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (1.4, 4.2)
    chunk_percent: int = 25           # most chunks outside their band, in percent
    level: int = 3                    # of zstandard


def _counts(data: np.ndarray, rows: np.ndarray, rules: QualityRules) -> list[np.ndarray]:
    """Per row: words, code points in words, symbols, repeated lines and words in repeated stretches."""
    starts, ends, first = word_spans(data, rows)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    points = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & ((data & 0xC0) != 0x80)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True

    row_of_word = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    runs = windows(span_hashes(data, starts, ends), rules.window)
    within = row_of_word[:len(runs)] == row_of_word[len(row_of_word) - len(runs):]
    keys = mix(runs + row_of_word[:len(runs)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    again = within & np.isin(keys, repeated(keys[within]))
    cover = np.zeros(len(starts) + 1, np.int64)
    at = np.flatnonzero(again)
    cover[at] += 1
    cover[at + rules.window] -= 1
    covered = np.cumsum(cover[:-1]) > 0

    opens = np.union1d(rows[:-1], np.flatnonzero(data == 0x0A) + 1)
    opens = opens[opens < len(data)]
    closes = np.append(opens[1:], len(data))[:len(opens)]
    closes = closes - (data[closes - 1] == 0x0A)
    inked = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    opens, closes = opens[inked], closes[inked]
    row_of_line = np.searchsorted(rows, opens, side="right") - 1
    lines = mix(span_hashes(data, opens, closes) + row_of_line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, earliest = np.unique(lines, return_index=True)
    later = np.ones(len(lines), bool)
    later[earliest] = False
    return [np.diff(first), row_sums(points, rows), row_sums(symbol[data], rows),
            np.bincount(row_of_line[later], minlength=len(rows) - 1), row_sums(covered, first)]


def _compression(data: np.ndarray, rows: np.ndarray, rules: QualityRules) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the ratio of the whole text and the percentage of its chunks outside their band."""
    squeeze = zstandard.ZstdCompressor(level=rules.level).compress
    text, ratios, odd = memoryview(data), np.ones(len(rows) - 1), np.zeros(len(rows) - 1)
    for i, (start, stop) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
        if start == stop:
            continue
        ratios[i] = (stop - start) / len(squeeze(text[start:stop]))
        if stop - start > rules.chunk_bytes:
            # The last chunk ends with the text, so that every byte is in one.
            edges = [*range(start, stop - rules.chunk_bytes, rules.chunk_bytes), stop - rules.chunk_bytes]
            each = [rules.chunk_bytes / len(squeeze(text[x:x + rules.chunk_bytes])) for x in edges]
            odd[i] = 100 * sum(not rules.chunk_band[0] <= x <= rules.chunk_band[1] for x in each) / len(each)
    return ratios, odd


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the measures and the verdict for every document of (doc_id, text, ...).

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    counts words inside a stretch of ``window`` words that the text has at
    least twice. ``base_failed`` marks too few words or too much repetition;
    ``kept`` needs the compression limits to hold as well. A null text has no
    words. Other columns are ignored, repeated rows are judged one by one, and
    an empty table gives no rows.
    """
    sizes, lowest, highest = (np.array(x) for x in zip(*rules.bands))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            counts = _counts(data, rows, rules)
            ratio, odd = _compression(data, rows, rules)
            band = np.searchsorted(sizes, np.diff(rows), side="right") - 1
            failed = (counts[0] < rules.min_words) | (100 * counts[4] > rules.repeat_percent * counts[0])
            fits = (ratio >= lowest[band]) & (ratio <= highest[band]) & (odd <= rules.chunk_percent)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, pa.int64()) for x in counts), pa.array(ratio), pa.array(odd),
                 pa.array(failed), pa.array(~failed & fits)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "compression_ratio", "odd_chunk_percent", "base_failed", "kept"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "compression_ratio double, odd_chunk_percent double, base_failed boolean, kept boolean")
