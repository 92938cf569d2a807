"""Packing documents into training sequences of near-equal length.

Every document becomes token ids with an end mark. Full windows are cut off
first; what remains of many documents is shared out by multiway differencing
(Karmarkar and Karp): partial partitions are merged so that the fullest window
of one meets the emptiest of the other, which leaves windows of near-equal
length. If one exceeds the capacity, more windows are taken.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm.text_arrays import slices


@dataclass(frozen=True)
class PackingSettings:
    capacity: int = 4096         # tokens in a sequence
    end_id: int = 2              # closes every document
    group: int = 1024            # remainders shared out together
    cache_bytes: int = 1 << 27   # memory for the ids of words seen before, in each worker


#: How a tokenizer may cut words into pieces, as its definition states it and for words that ``COMMON_WORD`` matches.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
ACCENTED = rb"\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]"  # the letters from U+00C0 to U+00FF
COMMON_WORD = re.compile(rb"(?:[!-~]|" + ACCENTED + rb")+")
PIECE = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|(?:[a-z]|" + ACCENTED + rb")+|[0-9]|[^a-z0-9\xc3]+")


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that never join words across white space."""

    def __init__(self, definition: bytes, cache_bytes: int):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.cache_bytes, self.held, self.known = cache_bytes, 0, {}
        steps = (json.loads(definition).get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.common = COMMON_WORD if any(step.get("pattern") == {"Regex": SPLIT} for step in steps) else None
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {n: as_bytes.pre_tokenize_str(chr(n))[0][0] for n in range(0xC0, 0x100)}

    def _keep(self, word: bytes, ids: list[int]) -> bytes:
        self.known[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        self.held += 200 + len(word) + len(found)
        return found

    def _piece(self, piece: bytes) -> bytes:
        """The ids of a piece that is never cut, from the vocabulary alone."""
        text = piece.decode()
        text = text if piece.isascii() else text.lower().translate(self.letters)
        return self._keep(piece, [t.id for t in self.tokenizer.model.tokenize(text)])

    def _learn(self, words: set[bytes]) -> None:
        other = []
        for w in words:
            if w.isalpha():  # bytes count as letters only in ASCII: one run of letters, lower case by now
                self._piece(w)
            elif self.common and self.common.fullmatch(w):
                pieces = PIECE.findall(w)
                found = [self.known.get(x) or self._piece(x) for x in pieces]
                if len(pieces) > 1:
                    self.known[w] = joined = b"".join(found)
                    self.held += 200 + len(w) + len(joined)
            else:
                other.append(w)
        for w, found in zip(other, self.tokenizer.encode_batch_fast([w.decode() for w in other],
                                                                    add_special_tokens=False)):
            self._keep(w, found.ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        if self.held > self.cache_bytes:
            self.known, self.held = {}, 0
        split = [x.lower().split() for x in texts]
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _word_tokenizer(definition: bytes, cache_bytes: int) -> WordTokenizer:
    return WordTokenizer(definition, cache_bytes)


def share_out(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each length, so that the sums of the windows are near-equal."""
    count = len(lengths)
    heap = [(-int(n), i) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    sums: dict[int, np.ndarray] = {}
    merges: list[tuple[int, int, np.ndarray]] = []

    def partial(node: int) -> np.ndarray:
        if node >= count:
            return sums.pop(node)
        alone = np.zeros(windows, np.int64)
        alone[0] = lengths[node]
        return alone

    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        merged = partial(a) + partial(b)[::-1]
        order = np.argsort(-merged, kind="stable")
        node = count + len(merges)
        sums[node] = merged = merged[order]
        merges.append((a, b, order))
        heapq.heappush(heap, (int(merged[-1] - merged[0]), node))

    window = np.zeros(count, np.int64)
    places = {count + len(merges) - 1: np.arange(windows)}
    for node in range(count + len(merges) - 1, count - 1, -1):
        a, b, order = merges[node - count]
        spread = np.empty(windows, np.int64)
        spread[order] = places.pop(node)
        for child, at in ((a, spread), (b, spread[::-1])):
            if child < count:
                window[child] = at[0]
            else:
                places[child] = at
    return window


def fit_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Share out lengths, none above the capacity, over as few windows as differencing can fill."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        window = share_out(lengths, windows)
        over = int(np.bincount(window, lengths).max()) - capacity
        if over <= 0:
            return window
        windows += max(1, windows * over // (2 * capacity))


def pack_documents(docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Return one row per piece of every document of (doc_id, text, ...).

    Columns: doc_id, start (the document's tokens before the piece), length,
    doc_tokens (all tokens of the document, its end mark included), sequence_id,
    offset (where the piece begins in its sequence) and ids (little-endian
    unsigned 32-bit numbers). Pieces of a sequence follow one another without a
    gap. Only documents of one input partition share sequences, so nothing is
    shuffled and a repeated task gives the same rows. A null or empty text is
    its end mark alone; repeated rows are packed as often as they occur; other
    columns are ignored; an empty table gives no rows. The tokenizer's file is
    read once and sent to the executors.
    """
    with open(tokenizer_path, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    full = settings.capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(definition.value, settings.cache_bytes)
        end = np.array([settings.end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []

        def rows(pieces: list[tuple], sequences: list[int], offsets: list[int]) -> pa.RecordBatch:
            ids, starts, lengths, totals, tokens = zip(*pieces)
            numbers = (starts, lengths, totals, sequences, offsets)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(x, pa.int64()) for x in numbers), pa.array(tokens, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def shared(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([x[2] for x in pieces])
            window = fit_windows(lengths, full)
            order = np.argsort(window, kind="stable")
            ordered, ends = window[order], np.cumsum(lengths[order])
            opens = np.concatenate(([True], ordered[1:] != ordered[:-1]))
            number = np.cumsum(opens) - 1
            offsets = ends - lengths[order] - (ends - lengths[order])[opens][number]
            batch = rows([pieces[i] for i in order], (sequence + number).tolist(), offsets.tolist())
            sequence += int(number[-1]) + 1
            return batch

        for part in slices(batches, "text"):
            texts = [x or b"" for x in part.column("text").cast(pa.binary()).to_pylist()]
            whole: list[tuple] = []
            for doc, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids += end
                total = len(ids) // 4
                cut = total - total % full
                whole += [(doc, i, full, total, ids[4 * i:4 * (i + full)]) for i in range(0, cut, full)]
                if cut < total:
                    rest.append((doc, cut, total - cut, total, ids[4 * cut:]))
            if whole:
                yield rows(whole, list(range(sequence, sequence + len(whole))), [0] * len(whole))
                sequence += len(whole)
            while len(rest) >= settings.group:
                yield shared(rest[:settings.group])
                del rest[:settings.group]
        if rest:
            yield shared(rest)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
