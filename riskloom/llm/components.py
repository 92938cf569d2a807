"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node on an edge (a, b); a component is its smallest node.

    Every round points the larger neighbours of a node, and then the smaller
    ones, at the smallest node in reach, until each component is a star. The
    number of rounds grows with the logarithm of the longest path. Neighbours
    are never gathered: minima are combined before the shuffle and joined back.
    An empty table gives an empty result.
    """
    links = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lowest, "a")
        small = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        links = materialize(small.distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """A digest that stays the same only when the edges do."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
