"""Near-duplicate documents: SetSketch registers propose pairs, full shingle sets decide.

Each document's set of word shingles is summarised by registers that hold
exponentially spaced, truncated minima (SetSketch). Registers of two sketches
merge by maximum, and two documents agree in a register about as often as
their sets overlap. Equal runs of registers (bands) bring similar documents
into one bucket; a joint likelihood over all registers discards pairs that
are clearly too different; the rest are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.sorted_groups import map_groups
from riskloom.llm.text_arrays import flat, mix, shingles, slices, span_hashes, word_spans
from riskloom.session import materialize


@dataclass(frozen=True)
class SketchSettings:
    """How documents are summarised and which pairs count as near duplicates.

    With 32 bands of 4 registers, a pair at the least similarity of 0.75 shares
    no bucket with a probability of about 5 in a million.
    """
    words: int = 5            # words per shingle
    percent: int = 75         # least intersection of two sets, in percent of their union
    bands: int = 32
    band_width: int = 4       # registers per band
    base: float = 1.001       # ratio between the minima of neighbouring register values
    rate: float = 20.0        # rate of the exponential values
    block: int = 256          # most rows of a bucket on either side of one comparison
    doubt: float = 14.0       # log-likelihood by which the least similarity may fall short of the best estimate


BUCKETS_TOP = 65534


def registers_of(hashes: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes (not empty)."""
    count = settings.bands * settings.band_width
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    lowest = np.full(count, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 512):
        np.minimum(lowest, np.multiply.outer(factors, hashes[start:start + 512]).min(axis=1), out=lowest)
    values = -np.log1p(-(lowest.astype(np.float64) + 0.5) / 2.0**64) / settings.rate
    levels = np.floor(1 - np.log(np.maximum(values, 1e-300)) / np.log(settings.base))
    return np.clip(levels + 20000, 0, BUCKETS_TOP).astype(np.uint16)


def merge_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(left, right)


def similar_enough(left: np.ndarray, right: np.ndarray, sizes_left: np.ndarray, sizes_right: np.ndarray,
                   settings: SketchSettings) -> np.ndarray:
    """Whether each pair of sketches leaves room for the least similarity.

    Given the two set sizes, the counts of registers that are greater, smaller
    and equal have a likelihood for each possible Jaccard similarity. A pair is
    dropped only if the least similarity is far less likely than the best one.
    """
    above = (left > right).sum(axis=-1)[..., None]
    below = (left < right).sum(axis=-1)[..., None]
    equal = left.shape[-1] - above - below
    share = (sizes_left / (sizes_left + sizes_right))[..., None]
    least = settings.percent / 100
    grid = np.concatenate(([least], np.linspace(0.0, 0.999, 41)))
    room = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    grid = np.minimum(grid, room)

    def tail(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (settings.base - 1) / settings.base) / np.log(settings.base)

    more, fewer = tail(share - (1 - share) * grid), tail((1 - share) - share * grid)
    same = np.maximum(1 - more - fewer, 1e-9)
    chance = above * np.log(np.maximum(more, 1e-9)) + below * np.log(np.maximum(fewer, 1e-9)) + equal * np.log(same)
    best = chance.argmax(axis=-1)
    best_grid = np.take_along_axis(np.broadcast_to(grid, chance.shape), best[..., None], -1)[..., 0]
    fits = (room[..., 0] * 100 >= settings.percent - 1e-6)
    return fits & ((best_grid >= least) | (chance.max(axis=-1) - chance[..., 0] <= settings.doubt))


def sketches(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    """One row per document: doc_id, n_shingles, a 128-bit digest of the set, registers and band keys."""
    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, registers binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, rows = flat(part.column("text"))
            starts, ends, first = word_spans(data, rows)
            words = span_hashes(data, starts, ends, fold_case=True)
            out: list[tuple] = []
            for i in range(part.num_rows):
                runs = shingles(words[first[i]:first[i + 1]], settings.words)
                if len(runs) == 0:
                    out.append((0, None, None, None, None))
                    continue
                registers = registers_of(runs, settings)
                keys = np.arange(settings.bands, dtype=np.uint64)
                for column in registers.reshape(settings.bands, -1).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
                out.append((len(runs), int(runs.sum().view(np.int64)), int(mix(runs).sum().view(np.int64)),
                            registers.tobytes(), keys.view(np.int64)))
            columns = list(zip(*out))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "registers", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _shingle_sets(column: pa.Array, settings: SketchSettings) -> list[np.ndarray]:
    data, rows = flat(column)
    starts, ends, first = word_spans(data, rows)
    words = span_hashes(data, starts, ends, fold_case=True)
    return [shingles(words[first[i]:first[i + 1]], settings.words) for i in range(len(column))]


def overlap_enough(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes share at least ``percent`` of their union."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    merged = np.concatenate((left, right))
    merged.sort(kind="stable")
    common = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return 100 * common >= percent * (len(merged) - common)


def confirm(pairs: DataFrame, texts: DataFrame, settings: SketchSettings) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets overlap enough; ``texts`` has their doc_id and text."""
    def sets(column: pa.Array, ids: np.ndarray) -> dict[int, np.ndarray]:
        _, where = np.unique(ids, return_index=True)
        return dict(zip(ids[where].tolist(), _shingle_sets(column.take(pa.array(where)), settings)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text_a", 1 << 22), "text_b", 1 << 22):
            a, b = part.column("a").to_numpy(), part.column("b").to_numpy()
            left, right = sets(part.column("text_a"), a), sets(part.column("text_b"), b)
            keep = np.array([overlap_enough(left[x], right[y], settings.percent)
                             for x, y in zip(a.tolist(), b.tolist())], bool)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links_between_components(members: DataFrame, sketched: DataFrame, texts: DataFrame,
                              settings: SketchSettings) -> DataFrame:
    """Links (a, b) inside buckets between documents that are not yet in one component.

    ``members`` has key, doc_id, first (the bucket's smallest document, already
    compared with all others) and label. In each bucket the rows outside its
    largest component meet all rows, in blocks of bounded size, where full sets
    decide at once: a document needs one link to a component, not all of them.
    """
    sizes = members.groupBy("key", "label").agg(F.count("*").alias("n"))
    buckets = (sizes.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").alias("labels"),
                                        F.max_by("label", F.struct("n", "label")).alias("main"),
                                        F.max("n").alias("largest"))
               .filter("labels > 1 AND n > 2")
               .select("key", "main", F.ceil(F.col("n") / settings.block).cast("int").alias("blocks"),
                       F.ceil((F.col("n") - F.col("largest")) / settings.block).cast("int").alias("outer_blocks")))
    rows = (members.join(buckets, "key").join(sketched.select("doc_id", "n_shingles", "registers", "bands"), "doc_id")
            .join(texts, "doc_id").withColumn("slot", F.abs(F.xxhash64("doc_id"))))
    every = rows.select("*", F.lit(False).alias("outer"), (F.col("slot") % F.col("blocks")).cast("int").alias("i"),
                        F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("j"))
    outer = (rows.filter("label != main")
             .select("*", F.lit(True).alias("outer"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"),
                     (F.col("slot") % F.col("outer_blocks")).cast("int").alias("j")))

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        side = table.column("outer").to_numpy()
        if side.all() or not side.any():
            return None
        ids, labels = table.column("doc_id").to_numpy(), table.column("label").to_numpy()
        n, first = table.column("n_shingles").to_numpy().astype(np.float64), table.column("first").to_numpy()[0]
        registers = np.stack([np.frombuffer(x, np.uint16) for x in table.column("registers").to_pylist()])
        bands = np.stack(table.column("bands").to_numpy())
        band = int(np.flatnonzero(bands[0] == table.column("key")[0].as_py())[0])
        inner, open_ = np.flatnonzero(~side), {}
        for o in np.flatnonzero(side & (ids != first)):
            rest = inner[(labels[inner] != labels[o]) & (ids[inner] != first)]
            rest = rest[~(bands[rest, :band] == bands[o, :band]).any(axis=1)]  # those met in an earlier band
            equal = (registers[rest] == registers[o]).sum(axis=1)
            likely = equal * 200 >= settings.percent * registers.shape[1]
            rest = rest[likely][np.argsort(-equal[likely], kind="stable")]
            if len(rest):
                rest = rest[similar_enough(np.broadcast_to(registers[o], (len(rest), registers.shape[1])),
                                           registers[rest], np.full(len(rest), n[o]), n[rest], settings)]
            if len(rest):
                open_[int(o)] = rest
        if not open_:
            return None
        needed = np.unique(np.concatenate([[o, *rest] for o, rest in open_.items()]))
        sets = dict(zip(needed.tolist(), _shingle_sets(
            table.column("text").take(pa.array(needed)).combine_chunks(), settings)))
        found = []
        for o, rest in open_.items():
            linked: set[int] = set()
            for r in rest.tolist():
                if labels[r] not in linked and overlap_enough(sets[o], sets[r], settings.percent):
                    linked.add(labels[r])
                    found.append((ids[o], ids[r]))
        if not found:
            return None
        a, b = np.array(found).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    columns = ["key", "i", "j", "doc_id", "label", "first", "n_shingles", "registers", "bands", "text", "outer"]
    return map_groups(every.select(columns).union(outer.select(columns)), ["key", "i", "j"], compare,
                      "a long, b long")


def near_duplicate_groups(docs: DataFrame, settings: SketchSettings = SketchSettings()) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document of (doc_id, text, ...).

    Words are runs of bytes other than ASCII white space, with A-Z lowered. Two
    documents are linked if their sets of distinct shingles overlap by at least
    ``percent``; a component is everything reachable by links and named by its
    smallest doc_id, and ``kept`` marks that document. A text shorter than a
    shingle is one shingle; a null or blank text has none and links with
    nothing. Equal sets are one class from the start, so thousands of copies
    cost no more than one, and so do rows that repeat a doc_id. Other columns are ignored. An empty table gives no rows.
    """
    sketched = materialize(sketches(docs, settings))
    full = sketched.filter("n_shingles > 0")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = full.groupBy(digest).agg(F.min("doc_id").alias("class_id"))
    leaders = full.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    banded = leaders.select("doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = materialize(banded.join(shared.drop("n"), "key"))

    texts = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    star = members.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    found = connected_components(confirm(star, texts, settings))
    labelled = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "first", F.coalesce("component", "doc_id").alias("label"))
    more = _links_between_components(labelled, leaders, texts, settings)
    links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more)
    final = connected_components(links).withColumnRenamed("node", "class_id")
    named = classes.join(final, "class_id", "left").select(
        *digest, F.coalesce("component", "class_id").alias("component_id"))
    return (sketched.join(named, digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
