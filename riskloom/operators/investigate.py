"""Investigation and dashboard queries over decisions, history and alerts.

Pages are top-k with a total order (``orderBy().offset().limit()``), which
Spark plans as a partial top-k per partition followed by a small merge
(``TakeOrderedAndProject``), so a page never sorts the whole table on one
task. Per-customer timelines keep the 20 newest rows per customer with a
window, after a partial top-20 per (customer, minute) bucket so that a hot
customer's rows are reduced before they meet in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.percentiles import exact_percentiles

DEFAULT_LIMIT = 50
MAX_LIMIT = 200
CATEGORIES = ["low", "medium", "high"]
ALERT_STATUSES = ["open", "assigned", "resolved"]


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= int(limit) <= MAX_LIMIT:
        raise ValueError("limit must be within 1-200")
    if int(offset) < 0:
        raise ValueError("offset must not be negative")


def decided_payments(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """History joined to its decisions on transaction id."""
    d = decisions.select("transaction_id", "record_id", "rules_contribution", "anomaly_contribution",
                         "final_score", "effective_category", "recommended_action", "triggered_rules",
                         "anomaly_deviations", "explanation", "ruleset_version", "model_version",
                         "processing_latency_ms", "created_at")
    return history.join(d, "transaction_id")


def _page(df: DataFrame, order: list[Column], limit: int, offset: int) -> DataFrame:
    _check_page(limit, offset)
    return df.orderBy(*order).offset(int(offset)).limit(int(limit)) if offset else df.orderBy(*order).limit(int(limit))


def newest_first() -> list[Column]:
    """Newest payment first, then transaction id: a total order."""
    return [F.col("transaction_time").desc(), F.col("transaction_id").asc()]


def list_transactions(history: DataFrame, decisions: DataFrame, category: str | None = None,
                      customer_id: str | None = None, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """A page of decided payments, newest first, optionally by category and customer."""
    rows = decided_payments(history, decisions)
    if category is not None:
        rows = rows.where(F.col("effective_category") == category)
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id)
    return _page(rows, newest_first(), limit, offset).select(
        "transaction_id", "customer_id", "merchant_id", "amount_minor", "currency", "transaction_time",
        "final_score", "effective_category", "recommended_action")


def search_transactions(history: DataFrame, decisions: DataFrame, text: str | None,
                        limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Decided payments whose transaction, customer or merchant id contains ``text``,
    ignoring case. ``%`` and ``_`` act as wildcards; blank text filters nothing."""
    rows = decided_payments(history, decisions)
    if text is not None and text.strip():
        pattern = f"%{text}%"
        rows = rows.where(F.col("transaction_id").ilike(pattern) | F.col("customer_id").ilike(pattern)
                          | F.col("merchant_id").ilike(pattern))
    return _page(rows, newest_first(), limit, offset).select(
        "transaction_id", "customer_id", "merchant_id", "transaction_time", "final_score", "effective_category")


def customer_timelines(history: DataFrame, decisions: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` newest decided payments of every customer, numbered 1..size."""
    rows = decided_payments(history, decisions).select(
        "customer_id", "transaction_id", "transaction_time", "amount_minor", "final_score", "effective_category")
    # Partial top-k per (customer, hour) first: any row of a customer's top 20
    # is in its hour's top 20, and a hot customer's rows shrink before the
    # per-customer window sees them.
    hour = F.date_trunc("hour", "transaction_time")
    local = Window.partitionBy("customer_id", hour).orderBy(*newest_first())
    pre = rows.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= size).drop("_r")
    w = Window.partitionBy("customer_id").orderBy(*newest_first())
    return (pre.withColumn("position", F.row_number().over(w)).where(F.col("position") <= size)
            .select("customer_id", F.col("position").cast("int"), "transaction_id", "transaction_time",
                    "amount_minor", "final_score", "effective_category"))


def _only(df: DataFrame, key: str, ids) -> DataFrame:
    """Rows whose ``key`` is among ``ids``: a list of values or a one-column DataFrame."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(F.col(ids.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(ids)))


def transaction_detail(history: DataFrame, decisions: DataFrame, ids) -> DataFrame:
    """The payments with the given transaction ids and all their decision evidence."""
    return decided_payments(_only(history, "transaction_id", ids),
                            _only(decisions, "transaction_id", ids)).select(
        "transaction_id", "customer_id", "amount_minor", "transaction_time", "rules_contribution",
        "anomaly_contribution", "final_score", "effective_category", "recommended_action", "triggered_rules",
        "anomaly_deviations", "explanation", "ruleset_version", "model_version")


def list_alerts(state: DataFrame, status: str | None = None, limit: int = DEFAULT_LIMIT,
                offset: int = 0) -> DataFrame:
    """A page of the alert queue (``alert_state`` rows), newest first."""
    rows = state if status is None else state.where(F.col("status") == status)
    return _page(rows, [F.col("created_at").desc(), F.col("alert_id").asc()], limit, offset).select(
        "alert_id", "status", "assigned_to", "created_at", "transaction_id", "customer_id", "final_score",
        "effective_category")


def alert_detail(state: DataFrame, reviews: DataFrame, ids) -> DataFrame:
    """Evidence, latest accepted review and the ordered review timeline of given alerts."""
    wanted = _only(state, "alert_id", ids)
    timeline = (_only(reviews, "alert_id", ids)
                .groupBy("alert_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "reviewed_at", "review_id", "analyst_id", "outcome", "notes"))).alias("_r")))
    reordered = F.transform(F.coalesce(F.col("_r"), F.array()), lambda r: F.struct(
        r["review_id"].alias("review_id"), r["analyst_id"].alias("analyst_id"), r["outcome"].alias("outcome"),
        r["notes"].alias("notes"), r["reviewed_at"].alias("reviewed_at")))
    return (wanted.join(timeline, "alert_id", "left")
            .select("alert_id", "status", "final_score", "effective_category",
                    F.try_element_at(F.col("_r"), F.lit(-1)).getField("review_id").alias("latest_review_id"),
                    reordered.alias("reviews")))


def _summary_aggs(decisions: DataFrame, latency: list[Column]) -> DataFrame:
    return decisions.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("effective_category") == c).alias(c) for c in CATEGORIES],
        F.coalesce(F.avg("final_score"), F.lit(0.0)).alias("mean_score"),
        *latency)


def risk_summary(decisions: DataFrame, state: DataFrame, approximate: bool = False,
                 accuracy: int = 10000) -> DataFrame:
    """One-row dashboard summary; zeros when empty.

    Exact latency percentiles are interpolated (see
    :func:`~riskloom.functions.percentiles.exact_percentiles`); ``approximate=True`` uses a
    bounded-memory sketch (rank error within 1/``accuracy``) for tables too
    large to buffer every value.
    """
    lat = F.col("processing_latency_ms")
    if approximate:
        pct = [F.percentile_approx(lat, 0.5, accuracy).alias("p50_latency_ms"),
               F.percentile_approx(lat, 0.95, accuracy).alias("p95_latency_ms")]
    else:
        # Exact percentiles by distributed ranking (no single buffer of every
        # latency), fetched as two values.
        exact = exact_percentiles(decisions, "processing_latency_ms", [0.5, 0.95]).first()
        pct = [F.lit(exact["p0"] if exact else None).cast("double").alias("p50_latency_ms"),
               F.lit(exact["p1"] if exact else None).cast("double").alias("p95_latency_ms")]
    d = _summary_aggs(decisions, pct)
    alerts = state.agg(*[F.count_if(F.col("status") == s).alias(f"alerts_{s}") for s in ALERT_STATUSES]).first()
    return d.select(
        "total", "low", "medium", "high", "mean_score",
        F.coalesce(F.col("p50_latency_ms").cast("double"), F.lit(0.0)).alias("p50_latency_ms"),
        F.coalesce(F.col("p95_latency_ms").cast("double"), F.lit(0.0)).alias("p95_latency_ms"),
        *[F.lit(alerts[f"alerts_{s}"]).cast("long").alias(f"alerts_{s}") for s in ALERT_STATUSES])


def risk_distribution(decisions: DataFrame) -> DataFrame:
    """Each category's share of decisions; every category is present."""
    counts = decisions.agg(*[F.count_if(F.col("effective_category") == c).alias(c) for c in CATEGORIES],
                           F.count(F.lit(1)).alias("_total"))
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("decisions"))
                               for c in CATEGORIES]))
    return counts.select(rows.alias("_r"), "_total").select(
        "_r.category", "_r.decisions",
        F.coalesce(F.try_divide(F.col("_r.decisions").cast("double"), F.col("_total").cast("double")),
                   F.lit(0.0)).alias("share"))
