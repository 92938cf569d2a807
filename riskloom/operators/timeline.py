"""Skew-safe ordering primitives for per-key timelines.

Point-in-time features need, for every payment, the customer's earlier
payments in (time, id) order. A window partitioned by customer would put a
hot customer -- one that makes a third of all payments -- into a single task.
The helpers here never do that:

* :func:`timeline_positions` numbers each key's rows 0, 1, 2, ... in order.
  Counts are first taken per (key, minute) -- a small, partially aggregated
  table -- and running totals over those counts give each minute's offset.
  Only (key, minute) groups are ever sorted whole.
* :func:`chunked_timeline` cuts each key's timeline into chunks of bounded
  size and copies the last ``lookback`` rows of each chunk into the next one,
  so that any row's ``lookback`` predecessors sit in its own (key, chunk)
  group. Windows partitioned by (key, chunk) are then exact and bounded.
* :func:`asof_count` counts, per probe, the events of its key strictly
  earlier than the probe, through the same minute-offset scheme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import MICROS_PER_MINUTE

BUCKET_MICROS = MICROS_PER_MINUTE


def _bucket(ts_micros: str) -> Column:
    return F.floor(F.col(ts_micros) / F.lit(BUCKET_MICROS)).cast("long")


def timeline_positions(df: DataFrame, key: str, ts_micros: str, tiebreak: str | Column, tasks: int) -> DataFrame:
    """Add ``pos`` (0-based rank by (ts, tiebreak) within ``key``), ``tie_start``
    (rows of the key strictly earlier in time, i.e. the first position of the
    row's timestamp) and ``key_rows`` (rows of the key). Where ``tasks`` exceeds
    the session's shuffle partitions, the rows are sorted in so many tasks.
    """
    bucketed = df.withColumn("_bucket", _bucket(ts_micros))
    counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(key)
    offsets = counts.select(
        key, "_bucket",
        (F.sum("_n").over(by_key.orderBy("_bucket")) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(by_key).alias("key_rows"),
    )
    within = Window.partitionBy(key, "_bucket").orderBy(ts_micros, tiebreak)
    return (bucketed.repartition(tasks, key, "_bucket").join(offsets, [key, "_bucket"])
            .withColumn("pos", F.col("_offset") + F.row_number().over(within) - 1)
            .withColumn("tie_start", F.col("_offset") + F.rank().over(
                Window.partitionBy(key, "_bucket").orderBy(ts_micros)) - 1)
            .drop("_bucket", "_offset"))


def chunked_timeline(positioned: DataFrame, lookback: int, chunk_rows: int) -> DataFrame:
    """Lay out positioned rows in (key, chunk) groups for bounded windows.

    Output rows carry ``chunk``, ``okey`` (window ordering key), ``is_hist``
    (the row is history for the group's probes) and ``is_probe`` (features are
    read from this row). A history row sits in its own chunk and, when it is
    among a chunk's last ``lookback`` rows, also in the next chunk. A probe
    sits in the chunk of its ``tie_start``: rows with an equal timestamp never
    see each other, so a probe's history is positions ``[.., tie_start)``.
    Probes that are the first row of their timestamp use their own history
    row; later rows of a timestamp get a separate probe copy keyed at
    ``tie_start``.
    """
    size = max(int(chunk_rows), int(lookback), 1)
    home = F.floor(F.col("pos") / F.lit(size)).cast("long")
    next_exists = (F.col("pos") % F.lit(size) >= F.lit(size - lookback)) & (
        (home + 1) * F.lit(size) < F.col("key_rows"))
    hist_chunks = F.when(next_exists, F.array(home, home + 1)).otherwise(F.array(home))
    hist = (positioned
            .withColumn("chunk", F.explode(hist_chunks))
            .withColumn("okey", F.col("pos"))
            .withColumn("is_hist", F.lit(True))
            .withColumn("is_probe", (F.col("chunk") == home) & (F.col("pos") == F.col("tie_start"))))
    tied = (positioned.filter(F.col("pos") != F.col("tie_start"))
            .withColumn("chunk", F.floor(F.col("tie_start") / F.lit(size)).cast("long"))
            .withColumn("okey", F.col("tie_start"))
            .withColumn("is_hist", F.lit(False))
            .withColumn("is_probe", F.lit(True)))
    return hist.unionByName(tied)


def asof_count(events: DataFrame, probes: DataFrame, key: str, ts_micros: str) -> DataFrame:
    """Per probe row, the number of ``events`` rows of its key with an earlier timestamp.

    ``events`` has columns (key, ts_micros); ``probes`` any columns including
    them. Returns ``probes`` plus ``earlier``. Work is bounded per (key, minute).
    """
    ev = events.select(key, F.col(ts_micros).alias("_ets")).withColumn("_bucket", _bucket("_ets"))
    pr = probes.withColumn("_bucket", _bucket(ts_micros))
    ev_counts = ev.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    probe_buckets = pr.select(key, "_bucket").distinct().withColumn("_n", F.lit(0).cast("long"))
    # Events in minutes strictly before each probe minute: running totals over
    # the (key, minute) table, which is small even for a hot key.
    grid = (ev_counts.unionByName(probe_buckets)
            .groupBy(key, "_bucket").agg(F.sum("_n").alias("_n")))
    w = Window.partitionBy(key).orderBy("_bucket")
    before = grid.select(key, "_bucket", (F.sum("_n").over(w) - F.col("_n")).alias("_before"))
    # Events in the probe's own minute that are earlier than the probe: probe
    # times and event times of one (key, minute) are sorted together and a
    # running count of events strictly before each time is read at the probes,
    # so no event is ever paired with a probe.
    marks = (ev.select(key, "_bucket", F.col("_ets").alias("_pts"), F.lit(1).alias("_e"))
             .unionByName(pr.select(key, "_bucket", F.col(ts_micros).alias("_pts"), F.lit(0).alias("_e"))
                          .distinct()))
    earlier_in_minute = (Window.partitionBy(key, "_bucket").orderBy("_pts")
                         .rangeBetween(Window.unboundedPreceding, -1))
    same_minute = (marks.withColumn("_within", F.coalesce(F.sum("_e").over(earlier_in_minute), F.lit(0)))
                   .where(F.col("_e") == 0).select(key, "_bucket", "_pts", "_within"))
    return (pr.join(before, [key, "_bucket"], "left")
            .join(same_minute, (pr[key] == same_minute[key]) & (pr["_bucket"] == same_minute["_bucket"])
                  & (F.col(ts_micros) == same_minute["_pts"]), "left")
            .select(pr["*"], (F.coalesce(F.col("_before"), F.lit(0))
                              + F.coalesce(F.col("_within"), F.lit(0))).alias("earlier"))
            .drop("_bucket"))
