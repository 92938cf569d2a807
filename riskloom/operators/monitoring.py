"""Operational analytics over decisions, telemetry samples and consumer offsets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATENCY_WINDOW = 2048
SAMPLE_BUCKETS = 64
PRODUCED = "risk_events_produced_total"
CONSUMED = "risk_events_consumed_total"


def rule_frequency(decisions: DataFrame) -> DataFrame:
    """Decisions that triggered each rule (a rule listed twice in one decision counts once)."""
    total = decisions.count()
    per_rule = (decisions
                .select(F.explode(F.array_distinct(F.transform("triggered_rules", lambda h: h["rule_id"])))
                        .alias("rule_id"))
                .groupBy("rule_id").agg(F.count(F.lit(1)).alias("decisions")))
    return per_rule.select("rule_id", "decisions", (F.col("decisions") / F.lit(total)).alias("share"))


def series_labels(labels: str = "labels"):
    """Labels without ``instance`` as a canonical (key-sorted) map, so that equal
    label sets group together whatever their order."""
    entries = F.array_sort(F.filter(F.map_entries(F.col(labels)), lambda e: e["key"] != "instance"))
    return F.map_from_entries(entries)


def _with_series(telemetry: DataFrame) -> DataFrame:
    entries = F.array_sort(F.filter(F.map_entries("labels"), lambda e: e["key"] != "instance"))
    return telemetry.withColumn("_series", entries)


def event_counters(telemetry: DataFrame) -> DataFrame:
    """Totals of every counter (``*_total``) by name and label set, instances summed."""
    return (_with_series(telemetry.where(F.col("name").endswith("_total")))
            .groupBy("name", "_series").agg(F.sum("value").alias("total"))
            .select("name", F.map_from_entries("_series").alias("labels"), "total"))


def latency_summary(telemetry: DataFrame, window: int = LATENCY_WINDOW) -> DataFrame:
    """Per latency series: all-time count, sum, min, max, and nearest-rank p50/p95
    of the latest ``window`` samples by (observed_at, seq)."""
    s = _with_series(telemetry.where(F.col("name").endswith("_ms")))
    totals = s.groupBy("name", "_series").agg(
        F.count(F.lit(1)).alias("count"), F.sum("value").alias("sum"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    # One series can hold most samples, so the newest ``window`` are found in
    # two steps: per (series, seq hash bucket) first, then per series over at
    # most ``SAMPLE_BUCKETS * window`` candidates. A series' newest samples are
    # always among the newest of their own bucket.
    latest_first = [F.col("observed_at").desc(), F.col("seq").desc()]
    bucketed = s.withColumn("_bucket", F.pmod(F.xxhash64("seq"), F.lit(SAMPLE_BUCKETS)))
    in_bucket = Window.partitionBy("name", "_series", "_bucket").orderBy(*latest_first)
    candidates = bucketed.withColumn("_age", F.row_number().over(in_bucket)).where(F.col("_age") <= window)
    newest = Window.partitionBy("name", "_series").orderBy(*latest_first)
    recent = (candidates.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= window)
              .drop("_bucket"))
    ranked = recent.withColumn("_rank", F.row_number().over(
        Window.partitionBy("name", "_series").orderBy("value"))).withColumn(
        "_m", F.count(F.lit(1)).over(Window.partitionBy("name", "_series")))
    pct = ranked.groupBy("name", "_series").agg(
        F.min(F.when(F.col("_rank") == F.ceil(F.col("_m") * 0.5), F.col("value"))).alias("p50"),
        F.min(F.when(F.col("_rank") == F.ceil(F.col("_m") * 0.95), F.col("value"))).alias("p95"))
    return totals.join(pct, ["name", "_series"]).select(
        "name", F.map_from_entries("_series").alias("labels"), "count", "sum", "min", "max", "p50", "p95")


def consumer_lag(offsets: DataFrame) -> DataFrame:
    """Latest lag per (group, topic, partition): max(0, watermark - committed)."""
    latest = (offsets.where(F.col("committed_offset").isNotNull())
              .groupBy("consumer_group", "topic", "partition")
              .agg(F.max(F.struct("observed_at", "high_watermark", "committed_offset")).alias("_s")))
    return latest.select(
        "consumer_group", "topic", "partition", F.col("_s.observed_at").alias("observed_at"),
        F.greatest(F.lit(0), F.col("_s.high_watermark") - F.col("_s.committed_offset")).cast("long").alias("lag"))


def throughput(telemetry: DataFrame, start=None, end=None) -> DataFrame:
    """Produced and consumed events per second over ``[start, end)``.

    Without bounds the range is the table's own, from its first sample to just
    after its last one.
    """
    if start is None or end is None:
        lo, hi = telemetry.agg(F.min("observed_at"), F.max("observed_at")).first()
        start = lo if start is None else start
        end = hi + timedelta(microseconds=1) if end is None and hi is not None else end
    window = telemetry
    if start is not None:
        window = window.where(F.col("observed_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        window = window.where(F.col("observed_at") < F.lit(end).cast("timestamp"))
    secs = 1.0
    if start is not None and end is not None:
        secs = (_as_datetime(end) - _as_datetime(start)).total_seconds()
        secs = secs if secs > 0 else 1.0
    sums = window.agg(
        F.coalesce(F.sum(F.when(F.col("name") == PRODUCED, F.col("value"))), F.lit(0.0)).alias("produced"),
        F.coalesce(F.sum(F.when(F.col("name") == CONSUMED, F.col("value"))), F.lit(0.0)).alias("consumed"))
    return sums.select(
        "produced", "consumed", (F.col("produced") / F.lit(secs)).alias("produced_per_second"),
        (F.col("consumed") / F.lit(secs)).alias("consumed_per_second"))


def _as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))
