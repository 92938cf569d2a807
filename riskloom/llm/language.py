"""Language identification with a small byte convolutional network.

The network reads fixed windows of bytes: each byte becomes a short vector,
filters of several widths slide over them, the largest response of each filter
in a window is kept, and a softmax layer turns these into languages. It is
trained in numpy on labelled text. A document's language is the one that all
its windows favour together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.text_arrays import flat, slices, with_columns

UNDETERMINED = "und"


@dataclass(frozen=True)
class NetworkSettings:
    window: int = 256                      # bytes read at once
    widths: tuple[int, ...] = (2, 3, 4)    # bytes that a filter covers
    filters: int = 12                      # of each width
    depth: int = 6                         # numbers that stand for one byte
    docs_per_language: int = 400           # most documents of a language to learn from, about
    passages: int = 4                      # short passages taken from each of them
    passage_chars: int = 400
    epochs: int = 8
    batch: int = 64
    rate: float = 0.01
    seed: int = 7


@dataclass
class Network:
    languages: list[str]
    settings: NetworkSettings
    letters: np.ndarray     # 256 x depth; byte 0 fills up short windows
    filters: np.ndarray     # (widest filter * depth) x filters
    filter_bias: np.ndarray
    output: np.ndarray      # filters x languages
    output_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """What each filter sees at each place: windows x places x (widest filter * depth)."""
        widest, depth = max(self.settings.widths), self.settings.depth
        seen = self.letters[windows].reshape(len(windows), -1)
        places = windows.shape[1] - widest + 1
        return np.lib.stride_tricks.as_strided(
            seen, (len(windows), places, widest * depth), (seen.strides[0], depth * seen.strides[1], seen.strides[1]))

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter's response at every place."""
        patches = self.patches(windows)
        flat_ = patches.reshape(-1, patches.shape[-1]) @ self.filters
        return flat_.reshape(*patches.shape[:2], -1)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """One number for each window and language, higher where it fits better."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), 64):
            pooled = np.maximum(self.responses(windows[i:i + 64]).max(axis=1) + self.filter_bias, 0)
            out[i:i + 64] = pooled @ self.output + self.output_bias
        return out


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as windows of ``size`` bytes (short ones end in zeros), each window's row, and its length."""
    counts = -(-np.diff(rows) // size)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = rows[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * size
    lengths = np.minimum(size, rows[owner + 1] - starts)
    at = starts[:, None] + np.arange(size)
    windows = np.append(data, np.zeros(size, np.uint8))[at]
    windows[np.arange(size) >= lengths[:, None]] = 0
    return windows, owner, lengths


def train_network(texts: list[str], languages: list[str], settings: NetworkSettings = NetworkSettings()) -> Network:
    """Fit the network to labelled texts with Adam; the same input gives the same network."""
    random = np.random.default_rng(settings.seed)
    names = sorted(set(languages))
    data, rows = flat(pa.array(texts, pa.string()))
    windows, owner, lengths = cut_windows(data, rows, settings.window)
    windows, owner = windows[lengths >= 8], owner[lengths >= 8]
    wanted = np.array([names.index(x) for x in languages])[owner]
    widest, count = max(settings.widths), len(settings.widths) * settings.filters
    mask = np.concatenate([np.repeat(np.arange(widest) < w, settings.depth)[:, None] * np.ones(settings.filters)
                           for w in settings.widths], axis=1).astype(np.float32)

    def start(*shape: int) -> np.ndarray:
        return (random.normal(size=shape) * np.sqrt(2 / shape[0])).astype(np.float32)

    net = Network(names, settings, random.normal(size=(256, settings.depth)).astype(np.float32),
                  start(widest * settings.depth, count) * mask, np.zeros(count, np.float32),
                  start(count, len(names)), np.zeros(len(names), np.float32))
    net.letters[0] = 0
    weights = [net.letters, net.filters, net.filter_bias, net.output, net.output_bias]
    means, squares, steps = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(settings.epochs):
        order = random.permutation(len(windows))
        for i in range(0, len(order), settings.batch):
            pick = order[i:i + settings.batch]
            batch = windows[pick].copy()
            short = random.random(len(pick)) < 0.4  # so that short texts are learned too
            batch[(np.arange(settings.window) >= random.integers(8, settings.window, len(pick))[:, None])
                  & short[:, None]] = 0
            raw = net.responses(batch)
            place = raw.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(raw, place[:, None], 1)[:, 0] + net.filter_bias, 0)
            error = softmax(pooled @ net.output + net.output_bias)
            error[np.arange(len(pick)), wanted[pick]] -= 1
            error /= len(pick)
            back = (error @ net.output.T) * (pooled > 0)
            best = net.patches(batch)[np.arange(len(pick))[:, None], place]  # windows x filters x inputs
            letters = np.zeros_like(net.letters)
            inputs = (back[:, :, None] * net.filters.T[None]).reshape(len(pick), count, widest, settings.depth)
            seen = batch[np.arange(len(pick))[:, None, None], place[:, :, None] + np.arange(widest)]
            np.add.at(letters, seen.ravel(), inputs.reshape(-1, settings.depth))
            letters[0] = 0
            slopes = [letters, np.einsum("nf,nfi->if", back, best) * mask, back.sum(axis=0), pooled.T @ error,
                      error.sum(axis=0)]
            steps += 1
            rate = settings.rate * (1 - epoch / settings.epochs)
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    return net


def fit_network(docs: DataFrame, settings: NetworkSettings = NetworkSettings()) -> Network | None:
    """Train on a sample of the labelled rows of (text, lang, ...), chosen by a hash of the text.

    About ``docs_per_language`` documents of each language give a few short
    passages each (``passages`` of ``passage_chars`` characters), so what reaches
    the driver is bounded. Without a row that has both a text and a language
    there is nothing to learn, and no network.
    """
    known = docs.filter("lang IS NOT NULL AND text != ''").select(
        F.col("text").cast("string"), F.col("lang").cast("string"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, settings.docs_per_language / n))])
    length, step = F.length("text"), F.lit(settings.passage_chars)
    passages = F.transform(F.sequence(F.lit(0), F.lit(settings.passages - 1)), lambda i: F.substring(
        "text", (i * F.greatest(length / settings.passages, step)).cast("int") + 1, step))
    sample = (known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
              .dropDuplicates(["lang", "text"]).select("lang", F.explode(passages).alias("text")).filter("text != ''").orderBy("lang", "text").collect())
    return train_network([r["text"] for r in sample], [r["lang"] for r in sample], settings)


def predict_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents (text, ...), reading every whole text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text without a network. Columns that
    have these names already are replaced, all others stay as they are.
    Repeated rows get equal results; an empty table gives no rows.
    """
    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        names = np.array([*net.languages, UNDETERMINED], object)
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            windows, owner, lengths = cut_windows(data, rows, net.settings.window)
            share = lengths / np.maximum(np.diff(rows), 1)[owner]
            scores = net.scores(windows) * share[:, None]
            total = np.stack([np.bincount(owner, column, part.num_rows) for column in scores.T], axis=1)
            chance, known = softmax(total), part.column("score").to_numpy() > 0
            yield with_columns(part, lang_pred=pa.array(names[np.where(known, chance.argmax(axis=1), -1)], pa.string()),
                               score=pa.array(np.where(known, chance.max(axis=1), 0.0), pa.float64()))

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    wide = docs.withColumns({
        "text": F.col("text").cast("string"), "lang_pred": F.lit(None).cast("string"), "score": lettered.cast("double")})
    return wide.mapInArrow(run, wide.schema)
