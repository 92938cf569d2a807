"""Tables that change as a whole: each change writes a complete new version beside the old ones.

A version is a folder of Parquet files. It counts from the moment Spark marks
the finished job in it, a single step, so readers see the version before it or
all of the new one, and a writer that stops midway leaves the table as it was.
One job at a time may change a table; any number may read it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.writer import exists

FINISHED = "_SUCCESS"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all versions, finished or not, newest first."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted((file.getPath().getName() for file in files), reverse=True)


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table at ``path``, or None before there is any."""
    for name in _versions(spark, path):
        if exists(spark, os.path.join(path, name, FINISHED)):
            return spark.read.parquet(os.path.join(path, name))
    return None


def publish_version(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as the table's next version and return it."""
    spark = rows.sparkSession
    newest = next(iter(_versions(spark, path)), "0")
    folder = os.path.join(path, f"{int(newest.split('-')[0]) + 1:012d}-{uuid.uuid4().hex}")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def merge_into(path: str, start: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``merge`` to the latest version of the table at ``path``, or to ``start`` before there is any.

    The result becomes the next version, unless it has no new or changed row.
    ``merge`` may not remove rows.
    """
    stored = latest_version(start.sparkSession, path)
    merged = merge(start if stored is None else stored)
    if stored is not None and merged.exceptAll(stored.select(merged.columns)).isEmpty():
        return stored.select(merged.columns)
    return publish_version(merged, path)
