"""Byte-level BPE: texts to token ids and back.

A long text is cut into overlapping chunks, and each chunk is split into words
from its own start. Splitting looks only forward, so from the first boundary
that two neighbours share in their overlap both would go on alike: there the
text is cut, and the pieces are encoded independently. Cuts never follow white
space, whose splitting depends on what comes next. Decoding joins the raw
bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import slices

# How texts are split into words before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class ChunkSettings:
    pattern: str = SPLIT_PATTERN
    size: int = 1 << 15       # characters from one chunk's start to the next
    overlap: int = 1 << 10    # characters that neighbouring chunks share


def _boundaries(text: str, start: int, stop: int, pattern: regex.Pattern) -> list[int]:
    """Where words end if splitting begins at ``start`` and sees the text up to ``stop``.

    Words that touch ``stop`` may go on beyond it, so they don't count.
    """
    edge = stop if stop == len(text) else stop - 1
    return [m.end() for m in pattern.finditer(text, start, stop) if m.end() < edge]


def cut_text(text: str, settings: ChunkSettings = ChunkSettings()) -> list[str]:
    """Cut a text into pieces whose words are together the words of the whole text.

    Chunks whose neighbours share no boundary in the overlap stay joined. The
    next overlap is then twice as far away, so that the text since the last cut
    is not read over and over.
    """
    pattern = regex.compile(settings.pattern)
    cuts, begin, start, step = [0], 0, settings.size, settings.size
    while start < len(text):
        stop = min(len(text), start + settings.overlap)
        right = set(_boundaries(text, start, stop, pattern))
        common = [x for x in _boundaries(text, begin, stop, pattern) if x in right and x > cuts[-1]
                  and not text[x - 1].isspace()]
        if common:
            cuts.append(common[0])
            begin = common[0]
        step = settings.size if common else 2 * step
        start += step
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _shared_ranks(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks_path: str, settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """Return doc_id and ids (array of int) for every document of (doc_id, text, ...).

    No special tokens are recognised or added. A null or empty text has no ids;
    repeated rows are encoded one by one; other columns are ignored; an empty
    table gives no rows. The file of ranks is read once and sent to the
    executors.
    """
    ranks = _shared_ranks(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, settings.pattern)
        for part in slices(batches, "text"):
            lengths, found = [], []
            for text in part.column("text").to_pylist():
                pieces = [np.array(encoding.encode_ordinary(x), np.int32) for x in cut_text(text or "", settings)]
                lengths.append(sum(map(len, pieces)))
                found += pieces
            offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Return doc_id, ids and bytes (the joined bytes of all tokens) for every row of (doc_id, ids, ...).

    Null ids give null bytes, no ids give no bytes. The bytes of single tokens
    need not be whole characters, so they are joined before anyone reads them
    as text.
    """
    ranks = _shared_ranks(tokens, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                joined = [None if x is None else encoding.decode_bytes(x) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(joined, pa.binary())],
                                                 names=["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")
