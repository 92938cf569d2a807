"""Writing result tables so that a repeated or resumed run leaves them as they were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def append_rows(rows: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows whose ``keys`` the Parquet table at ``path`` lacks; return the whole table.

    Running it again with the same rows, or after a stop midway, adds only what is missing.
    """
    spark, columns = rows.sparkSession, rows.columns
    if exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path).select(*keys)
        same = [rows[key].eqNullSafe(stored[key]) for key in keys]
        rows = rows.join(stored, same, "left_anti")
    if partition_by:  # few files for each folder, and several tasks for a large one
        rows = rows.hint("rebalance", *partition_by)
    rows.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*columns)


def append_batch(rows: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Append what a stream's micro-batch found to its own partition ``batch`` of the table at ``path``.

    A batch that is run again adds only what is missing there; no other batch's rows are read.
    """
    append_rows(rows, f"{path}/batch={batch_id}", keys)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table to ``path``, which must not exist yet, and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
