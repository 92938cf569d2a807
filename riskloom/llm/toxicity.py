"""Toxicity of documents, by the nearest labelled examples.

Documents and a bounded sample of labelled ones are compared by the cosine of
their TF-IDF vectors over all terms that the examples have. A term that toxic
or other examples have clearly more often weighs more, or a few insults would
drown in the rest of a text. An inverted index holds the largest weight of each
term in every block of examples. That bounds what a block can reach, so blocks
are skipped and the nearest examples are still exact. These vote with a weight
that grows with their similarity, and the labelled documents, each judged by the
others, show how likely a share of the votes is to be right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.lexical_search import count_terms, terms_of
from riskloom.llm.text_arrays import slices
from riskloom.session import scratch_path
from riskloom.sources.writer import write_table


@dataclass(frozen=True)
class ToxicitySettings:
    examples: int = 4096         # labelled documents to learn from, about
    chance_z: float = 3.0        # how far the use of a term may differ by chance, in standard errors
    neighbours: int = 15
    block: int = 128             # examples that share one bound


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, one after another, and the range that each comes from."""
    sizes = stops - starts
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owners)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owners


class BlockMaxIndex:
    """Postings of sparse vectors by term and block of vectors, with the largest weight of each such list."""

    def __init__(self, vectors: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int, block: int):
        """``vectors``, ``terms`` and ``weights`` hold one entry each for every weight that isn't 0."""
        self.size, self.blocks = int(vectors.max(initial=-1)) + 1, int(vectors.max(initial=-1)) // block + 1
        order = np.lexsort((vectors, terms))
        self.vectors, self.weights = vectors[order], weights[order]
        lists, self.first = np.unique(terms[order] * max(1, self.blocks) + self.vectors // block, return_index=True)
        self.largest = np.maximum.reduceat(self.weights, self.first) if len(lists) else self.weights
        self.first = np.append(self.first, len(vectors))
        self.block_of = lists % max(1, self.blocks)
        self.lists_of = np.searchsorted(lists, np.arange(n_terms + 1) * max(1, self.blocks))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` vectors but ``skip`` with the largest inner products above 0, smaller numbers first in ties."""
        lists, owners = _ranges(self.lists_of[terms], self.lists_of[terms + 1])
        reach = np.bincount(self.block_of[lists], weights[owners] * self.largest[lists], self.blocks)
        sums, least = np.zeros(self.size), 0.0
        now = np.zeros(self.blocks, bool)
        now[np.argsort(-reach)[:2]] = True
        done = np.zeros(self.blocks, bool)
        while now.any():
            chosen = now[self.block_of[lists]]
            places, part = _ranges(self.first[lists[chosen]], self.first[lists[chosen] + 1])
            sums += np.bincount(self.vectors[places], weights[owners[chosen]][part] * self.weights[places], self.size)
            if skip >= 0:
                sums[skip] = 0
            least = np.partition(sums, -count)[-count] if count < self.size else 0.0
            done |= now
            now = ~done & (reach > 0) & (reach >= least - 1e-9)
        found = np.flatnonzero((sums > 0) & (sums >= least - 1e-9))
        found = found[np.lexsort((found, -np.round(sums[found], 9)))][:count]
        return found, sums[found]


def _vocabulary(texts: DataFrame) -> pa.Array:
    """All terms of some texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([terms_of(part.column("text"))[0].unique()], names=["term"])

    return texts.mapInArrow(run, "term binary").distinct().toArrow().column("term").combine_chunks()


def _term_weights(vectors: np.ndarray, terms: np.ndarray, toxic: np.ndarray, rarity: np.ndarray, chance_z: float) -> np.ndarray:
    """The rarity of each term, times how clearly its use differs between toxic and other examples."""
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not sizes.all():
        return rarity
    held = np.stack([np.bincount(terms[toxic[vectors] == label], minlength=len(rarity)) for label in (0, 1)])
    shares = (held + 0.5) / (sizes[:, None] + 1)
    share = sizes @ shares / sizes.sum()
    z = np.abs(shares[1] - shares[0]) / np.sqrt(share * (1 - share) * (1 / sizes).sum())
    return rarity * (1 + np.maximum(z - chance_z, 0))


def fit_chance(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of the logistic curve from a share of votes to the chance of being toxic."""
    inputs, values = np.stack([np.ones(len(votes)), votes], axis=1), np.zeros(2)
    for _ in range(30):
        chances = 1 / (1 + np.exp(-inputs @ values))
        bend = (inputs * (chances * (1 - chances))[:, None]).T @ inputs + 0.01 * np.eye(2)
        values += np.clip(np.linalg.solve(bend, inputs.T @ (toxic - chances) - 0.01 * values), -2, 2)
    return float(values[0]), float(values[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """Return doc_id, score (0 to 1), predicted and the nearest examples for every document of (doc_id, text, ...).

    ``labels`` has doc_id and toxic (0 or 1; others are ignored) of the
    documents to learn from; about ``examples`` of them are used, chosen by a
    hash. ``evidence`` lists the three nearest examples with their similarity
    and label; a document never counts as its own example. A document without
    a term of the examples, such as a null or empty one, gets the score of no
    votes and no evidence. Without labels every score is 0. How rare a term is
    comes from all documents. Repeated rows get equal results; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    labels = labels.filter("toxic IN (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, settings.examples / max(1, labels.count()))
    chosen = F.broadcast(labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    vocabulary = _vocabulary(docs.join(chosen, "doc_id").select("text"))
    counted = write_table(count_terms(docs, vocabulary), scratch_path(spark, "toxicity-terms"))

    known = counted.join(chosen, "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    ids, toxic = (known.column(name).to_numpy() for name in ("doc_id", "toxic"))
    lists = known.column("terms").combine_chunks()
    vectors = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    terms, counts = lists.flatten().to_numpy(), known.column("counts").combine_chunks().flatten().to_numpy()
    seen = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders = np.zeros(len(vocabulary))
    holders[seen.column("term").to_numpy()] = seen.column("count").to_numpy()
    weight = _term_weights(vectors, terms, toxic, np.log((1 + counted.count()) / (1 + holders)) + 1, settings.chance_z)
    values = (1 + np.log(counts)) * weight[terms]
    values /= np.sqrt(np.bincount(vectors, values * values, len(ids)))[vectors]
    index = BlockMaxIndex(vectors, terms, values, len(vocabulary), settings.block)
    shared = spark.sparkContext.broadcast((index, weight, ids, toxic))
    evidence = pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weight, ids, toxic = shared.value
        for batch in batches:
            own = np.searchsorted(ids, batch.column("doc_id").fill_null(-1).to_numpy())
            shares, reasons = [], []
            lists, counts = batch.column("terms"), 1 + np.log(batch.column("counts").flatten().to_numpy())
            terms, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            for doc, place, start, end in zip(batch.column("doc_id").to_pylist(), own.tolist(), [0, *ends], ends):
                near, likeness = np.zeros(0, np.int64), np.zeros(0)
                if end > start:
                    values = counts[start:end] * weight[terms[start:end]]
                    itself = place if place < len(ids) and ids[place] == doc else -1
                    near, likeness = index.nearest(terms[start:end], values / np.sqrt(values @ values),
                                                   settings.neighbours, itself)
                votes = 1 / (1.05 - np.minimum(likeness, 1))
                shares.append(float(votes @ toxic[near] / votes.sum()) if len(near) else 0.0)
                reasons.append([{"doc_id": int(ids[n]), "similarity": float(s), "toxic": int(toxic[n])}
                                for n, s in zip(near[:3], likeness[:3])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shares, pa.float64()), pa.array(reasons, pa.list_(evidence))],
                names=["doc_id", "votes", "evidence"])

    voted = write_table(counted.mapInArrow(
        vote, "doc_id long, votes double, evidence array<struct<doc_id: long, similarity: double, toxic: int>>"),
        scratch_path(spark, "toxicity-votes"))
    score = F.lit(0.0)
    if toxic.any():
        judged = voted.join(chosen, "doc_id").select("votes", "toxic").toArrow()
        offset, slope = fit_chance(*(judged.column(name).to_numpy() for name in ("votes", "toxic")))
        score = 1 / (1 + F.exp(-(F.lit(offset) + F.lit(slope) * F.col("votes"))))
    return voted.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "evidence")
