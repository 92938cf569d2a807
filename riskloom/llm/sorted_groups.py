"""Rows dealt out by a key and handed to Python one whole group at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch | None],
               schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, as one Arrow table.

    Groups are read one after the other from a sorted partition, so many small
    groups cost little and only the current one is held. Callers keep groups
    bounded by adding a block number to the keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish() -> Iterator[pa.RecordBatch]:
            out = function(pa.Table.from_batches(held)) if held else None
            if out is not None and out.num_rows:
                yield out

        last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tag = batch.column("_group").to_numpy()
            cuts = [0, *(np.flatnonzero(tag[1:] != tag[:-1]) + 1), len(tag)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if tag[start] != last:
                    yield from finish()
                    held, last = [], tag[start]
                held.append(batch.slice(start, stop - start))
        yield from finish()

    tagged = df.withColumn("_group", F.xxhash64(*keys))
    return tagged.repartition("_group").sortWithinPartitions("_group").mapInArrow(run, schema)
