"""Periodic runs of words: stretches that say the same few words again and again.

A run of period q matches itself q words later. Lags are searched in classes,
each twice as long as the one before. In a class, every run matches itself over
at least ``3 * smallest lag`` words, and five at a lag of 1. Runs of words of
that length are the seeds: wherever one occurs again in the same document, the
pair names a lag, and comparing words along that lag shows how far the match
goes. A table keeps the furthest word covered at each lag, so the other seeds
of the same run are not extended again.

Seeds are at least as long as the periods of their class. Inside a run, a seed
therefore comes back after exactly one period, so the next occurrence is the
only one to pair it with: a document of n words has at most n pairs in a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import flat, mix, slices, word_array

LEAST_WORDS = 6    # in a run
LEAST_PERIODS = 4  # in a run

_ROW = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xC2B2AE3D27D4EB4F)


def _join(hashes: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of word runs made of a run and the one ``distance`` words later; the last ones are left as they are."""
    joined = hashes.copy()
    n = max(0, len(hashes) - distance)
    joined[:n] = mix(hashes[:n] * _JOIN + others[distance:])
    return joined


def _matching(words: np.ndarray, start: int, lag: int, end: int) -> int:
    """The first position from ``start`` on whose word differs from the one ``lag`` words later, before ``end``."""
    step = 64
    while start + lag < end:
        stop = min(start + step, end - lag)
        differs = words[start:stop] != words[start + lag:stop + lag]
        if differs.any():
            return start + int(differs.argmax())
        start, step = stop, 2 * step
    return start


def word_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in rows of word numbers, in order of start and period.

    ``first`` holds the index of each row's first word, and the number of all
    words at the end. Starts count from the first word of all.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = first[1:][row]
    one = mix(words.astype(np.uint64) + _JOIN)  # hashes of runs of `lag` words
    two = _join(one, one, 1)                    # and of twice as many
    runs, at, lag = [], np.arange(len(words)), 1
    while len(at):
        size = 5 if lag == 1 else 3 * lag
        seeds = _join(_join(two, two, 2), one, 4) if lag == 1 else _join(two, one, 2 * lag)
        at = at[at + size <= end[at]]
        keys = mix(seeds[at] + row[at].astype(np.uint64) * _ROW)
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        here, there = at[order[:-1][same]], at[order[1:][same]]
        near = (there - here >= lag) & (there - here < 2 * lag)
        covered: dict[int, int] = {}
        by_place = np.argsort(here[near])
        for start, gap in zip(here[near][by_place].tolist(), (there - here)[near][by_place].tolist()):
            if start < covered.get(gap, 0):
                continue
            covered[gap] = stop = _matching(words, start, gap, int(end[start]))
            length = stop + gap - start
            if length >= max(LEAST_WORDS, LEAST_PERIODS * gap):
                runs.append((start, length, gap))
        # A longer seed can only occur again where this one does.
        again = np.zeros(len(at), bool)
        again[order[:-1][same]] = again[order[1:][same]] = True
        at = at[again]
        one, two, lag = two, _join(two, two, 2 * lag), 2 * lag
    return sorted(runs, key=lambda run: (run[0], run[2]))


def find_word_runs(docs: DataFrame) -> DataFrame:
    """Return doc_id, runs and collapsed for every document of (doc_id, text, ...).

    Words are parted by ASCII white space and numbered from 0. ``runs`` lists
    the start, length and smallest period of every longest stretch with at
    least six words and four periods. ``collapsed`` is the text's words,
    joined by one space, without those that a run has after its first period.
    A null or empty text has no runs and an empty collapsed text. Other
    columns are ignored, repeated rows are searched one by one, and an empty
    table gives no rows.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, first = word_array(*flat(part.column("text")))
            numbers = words.dictionary_encode().indices.to_numpy()
            found = word_runs(numbers, first)
            lists: list[list[dict[str, int]]] = [[] for _ in range(len(part))]
            extra = np.zeros(len(words) + 1, np.int64)
            owners = np.searchsorted(first, [start for start, _, _ in found], side="right") - 1
            for owner, (start, length, period) in zip(owners.tolist(), found):
                lists[owner].append({"start": start - int(first[owner]), "length": length, "period": period})
                extra[start + period] += 1
                extra[start + length] -= 1
            kept = np.cumsum(extra[:-1]) == 0
            bounds = np.append(0, np.cumsum(kept))[first].astype(np.int32)
            each = pa.ListArray.from_arrays(pa.array(bounds), words.filter(pa.array(kept)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lists, run_type), pc.binary_join(each, " ")],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
