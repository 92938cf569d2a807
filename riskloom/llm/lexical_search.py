"""Ranked search of short texts in a document table, by two trees of term vectors.

An item's vector holds the weights of its terms, a document's vector what each
term is worth there; their inner product is the score. Items and documents are
both grouped into trees whose nodes hold the largest value of every term below
them. The product of two nodes bounds all scores between them, so once every
item of a node has found enough documents better than that, the whole pair of
groups is skipped. Nothing that could still rank is.

Documents are read once per block of items and leave only the counts of the
block's terms. Each task then ranks its own documents, and the few best ones of
every task meet at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import flat, slices, word_array
from riskloom.session import scratch_path
from riskloom.sources.writer import write_table

# Letters, digits and all bytes of other scripts belong to terms; A-Z count as a-z.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in (b"09", b"az", (0x80, 0xFF)):
    _TERM_BYTES[_first:_last + 1] = np.arange(_first, _last + 1)
_TERM_BYTES[65:91] = np.arange(97, 123)

SATURATION = 12       # of repeated terms, in tenths
LENGTH_PERCENT = 25   # how much a document's length counts


@dataclass(frozen=True)
class SearchSettings:
    best: int = 20              # documents to return for an item
    block_items: int = 512      # most items compared with the documents in one pass
    block_terms: int = 50_000   # a block ends once it has as many different terms
    leaf_items: int = 8
    leaf_documents: int = 32
    branches: int = 4
    cells: int = 1 << 22        # most numbers in a tree of documents


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a text column, and the index of each row's first term."""
    data, rows = flat(column)
    return word_array(_TERM_BYTES[data], rows)


@dataclass
class ItemNode:
    """A group of items with the terms they have and the largest weight of each; a leaf has the items' own weights."""
    items: np.ndarray
    terms: np.ndarray
    largest: np.ndarray
    weights: np.ndarray | None = None
    children: list[ItemNode] = field(default_factory=list)


def _by_common_term(terms: list[np.ndarray], commonness: np.ndarray) -> np.ndarray:
    """An order that puts texts with the same most common term, and so often of one language, side by side."""
    top = [int(t[np.argmax(commonness[t])]) if len(t) else -1 for t in terms]
    return np.argsort(top, kind="stable")


def item_tree(weights: np.ndarray, commonness: np.ndarray, settings: SearchSettings) -> ItemNode:
    """The tree over the rows of an items x terms matrix; ``commonness`` orders the terms."""
    order = _by_common_term([np.flatnonzero(row) for row in weights], commonness)
    nodes = []
    for i in range(0, len(order), settings.leaf_items):
        items = order[i:i + settings.leaf_items]
        terms = np.flatnonzero(weights[items].any(axis=0))
        own = weights[np.ix_(items, terms)]
        nodes.append(ItemNode(items, terms, own.max(axis=0), own))
    while len(nodes) > 1:
        groups = [nodes[i:i + settings.branches] for i in range(0, len(nodes), settings.branches)]
        nodes = []
        for group in groups:
            terms = np.unique(np.concatenate([node.terms for node in group]))
            largest = np.zeros(len(terms), weights.dtype)
            for node in group:
                np.maximum.at(largest, np.searchsorted(terms, node.terms), node.largest)
            nodes.append(ItemNode(np.concatenate([node.items for node in group]), terms, largest, children=group))
    return nodes[0]


class Ranking:
    """The best documents that each item has met so far."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.weakest = np.zeros(items, np.int64)  # score that a further document must reach
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.found[item][0], scores), np.append(self.found[item][1], ids)
        order = np.lexsort((ids, -scores))[:self.best]
        self.found[item] = scores[order], ids[order]
        if len(order) == self.best:
            self.weakest[item] = scores[order[-1]]


class DocumentTree:
    """The tree over the rows of a documents x terms matrix, one matrix of largest values for each level."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, settings: SearchSettings):
        self.ids, self.values, self.settings = ids, values, settings
        self.levels = [np.maximum.reduceat(values, range(0, len(values), settings.leaf_documents))]
        while len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, range(0, len(below), settings.branches)))

    def search(self, items: ItemNode, ranking: Ranking) -> None:
        self._search(items, len(self.levels) - 1, np.zeros(1, np.int64), ranking)

    def _search(self, items: ItemNode, level: int, nodes: np.ndarray, ranking: Ranking) -> None:
        reach = self.levels[level][np.ix_(nodes, items.terms)] @ items.largest
        hopeful = (reach > 0) & (reach >= ranking.weakest[items.items].min())
        nodes, reach = nodes[hopeful], reach[hopeful]
        if len(nodes) == 0:
            return
        if items.weights is not None and level == 0:
            self._score(items, nodes, reach, ranking)
            return
        if level > 0:
            level -= 1
            nodes = (nodes[:, None] * self.settings.branches + np.arange(self.settings.branches)).ravel()
            nodes = nodes[nodes < len(self.levels[level])]
        for child in items.children or [items]:
            self._search(child, level, nodes, ranking)

    def _score(self, items: ItemNode, leaves: np.ndarray, reach: np.ndarray, ranking: Ranking) -> None:
        """Score the documents of the most promising leaves first; stop where no item can gain any more."""
        size, order = self.settings.leaf_documents, np.argsort(-reach, kind="stable")
        for i in range(0, len(order), 8):
            if reach[order[i]] < ranking.weakest[items.items].min():
                return
            rows = (leaves[order[i:i + 8]][:, None] * size + np.arange(size)).ravel()
            rows = rows[rows < len(self.ids)]
            scores = (self.values[np.ix_(rows, items.terms)] @ items.weights.T).astype(np.int64)
            good = (scores > 0) & (scores >= ranking.weakest[items.items])
            for k in np.flatnonzero(good.any(axis=0)).tolist():
                ranking.add(int(items.items[k]), scores[good[:, k], k], self.ids[rows[good[:, k]]])


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For every document: how many terms it has, and which of the vocabulary how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, first = terms_of(part.column("text"))
            known = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(part)), np.diff(first))[known >= 0]
            cells, counts = np.unique(row * len(vocabulary) + known[known >= 0], return_counts=True)
            row, terms = np.divmod(cells, max(1, len(vocabulary)))
            bounds = pa.array(np.searchsorted(row, np.arange(len(part) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)),
                 pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _rank_block(docs: DataFrame, block: list[Row], settings: SearchSettings) -> DataFrame:
    """The best documents of each task for a block of items."""
    spark = docs.sparkSession
    words, first = terms_of(pa.array([item.text for item in block], pa.string()))
    vocabulary = words.unique()
    held = write_table(count_terms(docs, vocabulary).filter("n > 0"), scratch_path(spark, "document-terms"))
    totals = held.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    seen = np.zeros(len(vocabulary), np.int64)  # documents that hold each term
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        seen[row["term"]] = row["count"]
    rarity = [math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in seen.tolist()]
    uses = np.zeros((len(block), len(vocabulary)), np.int64)
    np.add.at(uses, (np.repeat(np.arange(len(block)), np.diff(first)),
                     pc.index_in(words, value_set=vocabulary).to_numpy(zero_copy_only=False)), 1)
    weights = uses * np.array(rarity, np.int64)
    # A term is worth less than a million, so these products are whole numbers that doubles hold exactly.
    number = np.float64 if weights.sum(axis=1).max(initial=0) * 1_000_000 < 2**53 else np.int64
    shared = spark.sparkContext.broadcast((item_tree(weights.astype(number), seen, settings), seen))
    names = [item.item_id for item in block]
    rows_at_once = max(settings.leaf_documents, settings.cells // max(1, len(vocabulary)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, commonness = shared.value
        ranking = Ranking(len(names), settings.best)
        for batch in batches:
            for i in range(0, len(batch), rows_at_once):
                part = batch.slice(i, rows_at_once)
                terms, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
                terms = terms.flatten().to_numpy()
                size = part.column("n").to_numpy()
                slope = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * totals.documents // totals.terms
                values = np.zeros((len(part), len(commonness)), number)
                values[row, terms] = 1_000_000_000 * counts // (1000 * counts + SATURATION * slope[row])
                order = _by_common_term(np.split(terms, np.searchsorted(row, np.arange(1, len(part)))), commonness)
                DocumentTree(part.column("doc_id").to_numpy()[order], values[order], settings).search(items, ranking)
        for name, (scores, ids) in zip(names, ranking.found):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                names=["item_id", "doc_id", "score"])

    return held.filter("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame, settings: SearchSettings) -> Iterator[list[Row]]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, terms = [], set()
    for item in items.toLocalIterator():
        block.append(item)
        terms.update(terms_of(pa.array([item.text], pa.string()))[0].unique().to_pylist())
        if len(block) >= settings.block_items or len(terms) >= settings.block_terms:
            yield block
            block, terms = [], set()
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()) -> DataFrame:
    """Return item_id, rank, doc_id and score of the ``best`` documents (doc_id, text, ...) for every item (item_id, text, ...).

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Rare terms weigh more, and repeated ones and long documents gain less
    and less. Only documents with a score above 0 rank, equal scores by
    ascending doc_id. A null or empty text has no terms. Rows without an id are
    left out; repeated items count once, while repeated documents count and
    rank one by one. Other columns are ignored. Without items or documents
    there are no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL")
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(
        "item_id IS NOT NULL").dropDuplicates()
    ranked = [_rank_block(docs, block, settings) for block in _blocks(items, settings)]
    nothing = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionByName, ranked, nothing).withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= settings.best).select("item_id", "rank", "doc_id", "score")
