"""Removing passages that an earlier document has, by overlapping chunks of whole lines.

A line of several sentences counts as several. From every line, a chunk runs on
until it has enough words, and another one runs back. Each depends on its own
lines only, and together they cover every run of whole lines with enough words,
so a shared passage is found to its last line wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import WHITE_SPACE, flat, mix, slices, span_hashes, with_columns, word_spans


@dataclass(frozen=True)
class ChunkRules:
    least_words: int = 25  # in a run of lines, for it to be a passage


def line_chunks(data: np.ndarray, rows: np.ndarray, rules: ChunkRules) -> tuple[np.ndarray, ...]:
    """Row, start, stop and hash of every chunk, in order of their starts."""
    stop = np.zeros(256, bool)
    stop[list(b".!?")] = True
    ends = data == 0x0A
    ends[1:] |= (data[1:] == 0x20) & stop[data[:-1]]
    starts = np.union1d(rows[:-1], np.flatnonzero(ends) + 1)
    starts = starts[starts < len(data)]
    closes = np.append(starts[1:], len(data))[:len(starts)]
    closes = closes - ends[closes - 1]
    words = word_spans(data, rows)[0]
    before, after = np.searchsorted(words, starts), np.searchsorted(words, closes)
    inked = after > before
    starts, closes, before, after = starts[inked], closes[inked], before[inked], after[inked]
    row, line = np.searchsorted(rows, starts, side="right") - 1, np.arange(len(starts))

    on = np.searchsorted(after, before + rules.least_words)
    back = np.searchsorted(before, after - rules.least_words, side="right") - 1
    head, tail = np.append(line, back), np.append(on, line)
    inside = (head >= 0) & (tail < len(line))
    head, tail = head[inside], tail[inside]
    head, tail = np.divmod(np.unique((head * len(line) + tail)[row[head] == row[tail]]), max(1, len(line)))
    return row[head], starts[head], closes[tail], span_hashes(data, starts[head], closes[tail])


def _in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _find_chunks(docs: DataFrame, rules: ChunkRules) -> DataFrame:
    """Two hashes of every different chunk of a document; the second one is cryptographic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            row, start, stop, hashes = line_chunks(data, rows, rules)
            once = np.sort(np.unique(_in_row(hashes, row), return_index=True)[1])
            text = memoryview(data)
            proof = b"".join([blake2b(text[x:y], digest_size=8).digest()
                              for x, y in zip(start[once].tolist(), stop[once].tolist())])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[once])), pa.array(hashes[once].view(np.int64)),
                 pa.array(np.frombuffer(proof, np.int64))], names=["doc_id", "hash", "proof"])

    return docs.mapInArrow(run, "doc_id long, hash long, proof long")


def _stretches(data: np.ndarray, row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start and stop of the joined spans; only white space parts the spans that one stretch joins."""
    if len(start) == 0:
        return row, start, stop
    ink = np.append(0, np.cumsum(~WHITE_SPACE[data]))
    reach = np.maximum.accumulate(stop)
    opens = np.append(True, (row[1:] != row[:-1]) | (ink[np.maximum(start[1:], reach[:-1])] > ink[reach[:-1]]))
    return row[opens], start[opens], reach[np.append(opens[1:], True)]


def remove_shared_passages(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Take passages seen before out of documents (doc_id, text, ...); add removed and copied_from.

    A passage is a run of whole lines with at least ``least_words`` words
    together. Of equal ones that in the document with the smallest doc_id
    stays, and in there the first; each removed line has an earlier copy that
    stays. ``removed`` lists the places (start, stop) in code points of the old
    text, ``copied_from`` the documents in which the passages stand first. A
    null text stays null; a null doc_id keeps its text; rows that repeat a
    doc_id lose the same passages. Columns with the names of the new ones are
    replaced, all others stay as they are. An empty table gives no rows.
    """
    docs = docs.drop("removed", "copied_from").withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    chunks = _find_chunks(docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), rules)
    source = F.min("doc_id").over(Window.partitionBy("hash", "proof"))
    extra = chunks.withColumn("source", source).filter("source < doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("hash", "source")).alias("removed"))
    place_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            row, start, stop, hashes = line_chunks(data, rows, rules)
            keys, ids = _in_row(hashes, row), part.column("doc_id").to_pylist()
            found = part.column("removed")
            owner = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            known, sources = (x.to_numpy(zero_copy_only=False) for x in found.flatten().flatten())
            shared = np.isin(keys, _in_row(known.astype(np.int64).view(np.uint64), owner))
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            named = np.array([i is not None for i in ids], bool)
            again = ~shared & named[row] & (start >= stop[first][group])  # after the first one in the same document
            gone = shared | again

            texts, removed, origins = part.column("text").to_pylist(), [[] for _ in ids], [set() for _ in ids]
            for i, x in set(zip(owner.tolist(), sources.tolist())):
                origins[i].add(x)
            for i in np.unique(row[again]).tolist():
                origins[i].add(ids[i])
            points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            for i, x, y in zip(*(a.tolist() for a in _stretches(data, row[gone], start[gone], stop[gone]))):
                base = points[rows[i]]
                removed[i].append({"start": int(points[x] - base), "stop": int(points[y] - base)})
            for i, places in enumerate(removed):
                if places:
                    edges = [0, *(x for p in places for x in (p["start"], p["stop"])), len(texts[i])]
                    texts[i] = "".join(texts[i][x:y] for x, y in zip(edges[::2], edges[1::2])).strip()
            yield with_columns(part, text=pa.array(texts, pa.string()), removed=pa.array(removed, place_type),
                               copied_from=pa.array([sorted(x) for x in origins], pa.list_(pa.int64())))

    wide = docs.join(extra, "doc_id", "left").withColumn("copied_from", F.lit(None).cast("array<long>"))
    places = F.lit(None).cast("array<struct<start: long, stop: long>>")
    return wide.mapInArrow(cut, wide.withColumn("removed", places).schema)
