"""Near-duplicate embeddings, found by binary codes of randomly rotated vectors.

The signs of a rotated vector are its code. Runs of signs bring similar vectors
into one bucket. Inside, code and stored correction factor give an unbiased
estimate of each cosine with a bound on its error; only pairs that the bound
leaves open are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.sorted_groups import map_groups
from riskloom.session import materialize


@dataclass(frozen=True)
class LinkSettings:
    cosine: float = 0.98      # least cosine of linked vectors
    missed: float = 1e-6      # chance that a pair just at that cosine shares no bucket
    doubt: float = 6.0        # standard errors by which an estimate may fall short
    block: int = 512          # most rows of a bucket on either side of one comparison
    seed: int = 11

    def bands(self, vectors: int) -> tuple[int, int]:
        """Signs in a run, growing with the logarithm of the table, and the number of runs this takes."""
        width = max(8, ceil(log2(max(vectors, 2))))
        same = (1 - acos(self.cosine) / pi) ** width
        return width, ceil(log(self.missed) / log(1 - same))


@lru_cache(maxsize=4)
def rotations(size: int, signs: int, seed: int) -> np.ndarray:
    """At least ``signs`` directions, in groups that are random rotations of the axes."""
    random = np.random.default_rng([seed, size])
    groups = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-signs // size))]
    return np.concatenate(groups)


def encode(vectors: np.ndarray, width: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per unit vector: the code (signs of one rotation), its inner product with the vector, and the run of each band."""
    size = vectors.shape[1]
    rotated = vectors @ rotations(size, width * count, seed).T
    code = np.where(rotated[:, :size] >= 0, 1, -1).astype(np.int8)
    factor = np.abs(rotated[:, :size]).sum(axis=1) / np.sqrt(size)
    signs = (rotated[:, :width * count] >= 0).reshape(len(vectors), count, width)
    return code, factor, signs @ (1 << np.arange(width, dtype=np.int64))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def linked_pairs(left: np.ndarray, right: np.ndarray, code: np.ndarray, factor: np.ndarray,
                 settings: LinkSettings) -> np.ndarray:
    """Which rows of ``left`` and ``right`` are linked; ``code`` and ``factor`` belong to ``left``."""
    size = left.shape[1]
    turned = (right @ rotations(size, size, settings.seed).T).astype(np.float32)
    estimate = (code.astype(np.float32) @ turned.T) / (np.sqrt(size) * factor[:, None])
    spread = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * np.sqrt(1 - settings.cosine**2) / np.sqrt(max(size - 1, 1))
    open_ = estimate >= settings.cosine - settings.doubt * spread[:, None] - 1e-5
    a, b = np.nonzero(open_)
    linked = np.zeros_like(open_)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        linked[x, y] = np.einsum("ij,ij->i", left[x], right[y]) >= settings.cosine
    return linked


def _lowest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row on either side, the smallest id that links reach."""
    most = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], most).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], most).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_vectors(vectors: DataFrame, settings: LinkSettings = LinkSettings()) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label, ...).

    Vectors of one label and length are linked if their cosine, in double
    precision, is at least ``cosine``. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id that links reach,
    and ``kept`` marks that vector. Vectors that are null, zero or hold nulls
    or non-finite numbers, and those without a label, link with nothing. Equal
    vectors are compared as one, so copies cost nothing. Rows with one vec_id
    are separate vectors; other columns are ignored; an empty table gives no
    rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0), F.lit(False))
    key = F.when(usable, F.col("embedding"))
    rows = rows.select("vec_id", "label", key.alias("embedding"))
    classes = rows.filter("embedding IS NOT NULL").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n"))
    classes = materialize(classes.withColumn("space", F.xxhash64("label", F.size("embedding"))))
    width, count = settings.bands(classes.count())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                for start in range(0, same.num_rows, 1024):
                    part = same.slice(start, 1024)
                    values = part.column("embedding").flatten().to_numpy().reshape(-1, size)
                    codes, factor, runs = encode(unit(values), width, count, settings.seed)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(x) for x in ("id", "n", "space", "embedding")),
                         pa.array([x.tobytes() for x in codes], pa.binary()), pa.array(factor),
                         pa.array(list(runs), pa.list_(pa.int64()))],
                        names=["id", "n", "space", "embedding", "code", "factor", "runs"])

    coded = materialize(classes.drop("label").mapInArrow(
        code, "id long, n long, space long, embedding array<double>, code binary, factor double, runs array<long>"))
    members = coded.select("id", "space", F.posexplode("runs").alias("band", "run"))
    buckets = members.groupBy("space", "band", "run").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / settings.block).cast("int")
    slot = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (members.join(buckets, ["space", "band", "run"]).withColumn("blocks", blocks).withColumn("slot", slot)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "space", "band", "run", "slot", F.least("slot", "other").alias("i"),
                      F.greatest("slot", "other").alias("j")))

    def compare(table: pa.Table) -> pa.RecordBatch | None:
        side, i, j = (table.column(x).to_numpy() for x in ("slot", "i", "j"))
        left, right = np.flatnonzero(side == i), np.flatnonzero(side == j)
        if not len(left) or not len(right):
            return None
        ids, n, factor = (table.column(x).to_numpy() for x in ("id", "n", "factor"))
        values = unit(np.stack(table.column("embedding").to_numpy()))
        codes = np.stack([np.frombuffer(x, np.int8) for x in table.column("code").to_pylist()])
        linked = linked_pairs(values[left], values[right], codes[left], factor[left], settings)
        linked &= ids[left][:, None] != ids[right][None, :]
        runs = np.stack(table.column("runs").to_numpy())
        for band in range(int(table.column("band")[0].as_py())):  # pairs that met in an earlier band are counted there
            if not linked.any():
                return None
            linked &= runs[left, band][:, None] != runs[right, band][None, :]
        low_left, low_right = _lowest(linked, ids[left], ids[right])
        out = [(ids[left], linked @ n[right], low_left)]
        if i[0] != j[0]:
            out.append((ids[right], n[left] @ linked, low_right))
        found, links, low = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(x[links > 0]) for x in (found, links, low)],
                                          names=["id", "links", "low"])

    pairs = materialize(map_groups(
        placed.join(coded.drop("space"), "id"), ["space", "band", "run", "i", "j"], compare,
        "id long, links long, low long"))
    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(pairs.select(F.col("id").alias("a"), F.col("low").alias("b")))
    named = (classes.select("label", "embedding", "id", "n").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
