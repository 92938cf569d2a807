"""End-to-end jobs built from the operators.

``score_and_store`` is the scoring pipeline: validate and deduplicate new
messages, compute point-in-time features against stored history (new payments
see earlier new payments of the same batch), apply the rules and a saved
anomaly model, decide, explain, and store decisions, alerts, output messages
and history. Training, backtests and drift use the same features.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.percentiles import exact_percentiles
from riskloom.operators import anomaly, classifier, decisions, features, ingest, outputs, rules
from riskloom.operators.models import Model, fit_model, save_model, score_vectors
from riskloom.session import materialize
from riskloom.sources.tables import Store
from riskloom.sources.writer import append_rows


def new_payment_rows(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Accepted new events as timeline rows, carrying what scoring needs besides features."""
    accepted = ingest.accepted_events(messages, history)
    return accepted.select(
        "event_id", "transaction_id", "customer_id", "account_id", "amount_minor", "currency", "merchant_id",
        "merchant_category", "device_id", F.col("city").alias("region"), "country", "latitude", "longitude",
        F.col("auth_result").alias("authentication_result"), "failed_attempts_last_10m", "transaction_time",
        "trust_status", "event_time", "published_at", "partition", "offset")


def scoring_timeline(history: DataFrame, new_rows: DataFrame, lookback_days: int) -> DataFrame:
    """History that can matter for the new payments, plus the new payments, marked by ``is_target``.

    Customer features look at the same customers only, and back ``lookback_days``
    from the earliest new payment, so older rows are pruned by a pushed-down time
    filter. Device features need all payments of a device; they must not be
    computed from this table.
    """
    start = new_rows.agg(F.min("transaction_time")).first()[0]
    new_part = new_rows.select(*features.TIMELINE_COLUMNS, F.lit(True).alias("is_target"))
    if start is None:
        return new_part
    cutoff = F.lit(start) - F.make_interval(days=F.lit(lookback_days))
    recent = history.select(*features.TIMELINE_COLUMNS, F.lit(False).alias("is_target")).where(
        F.col("transaction_time") >= cutoff)
    return recent.join(new_rows.select("customer_id").distinct(), "customer_id", "left_semi").unionByName(new_part)


def with_anomaly(rows: DataFrame, model: Model) -> DataFrame:
    """Add the model's raw score, contribution and level to rows with a ``vector``."""
    points = anomaly.anomaly_points_column(F.col("anomaly_raw_score"), [F.lit(float(a)) for a in model.anchors])
    return (score_vectors(rows, model).withColumn("anomaly_contribution", points)
            .withColumn("anomaly_level", anomaly.anomaly_level(F.col("anomaly_contribution"))))


def decide(ruled: DataFrame, model: Model | None) -> DataFrame:
    """Rules already applied; add anomaly points, deviations, scores and explanation."""
    if model is not None:
        scored = anomaly.top_deviations(with_anomaly(ruled, model), model.centres, model.scales,
                                        points="anomaly_contribution")
        df = (scored.withColumn("anomaly_deviations", anomaly.deviation_labels(F.col("deviations")))
              .withColumn("model_version", F.lit(model.version)))
    else:
        df = (ruled.withColumn("anomaly_raw_score", F.lit(0.0))
              .withColumn("anomaly_contribution", F.lit(0))
              .withColumn("anomaly_level", F.lit("normal"))
              .withColumn("anomaly_deviations", F.array().cast("array<string>"))
              .withColumn("model_version", F.lit("none")))
    df = decisions.combine_and_decide(df)
    df = (df.withColumn("effective_category", F.col("category"))
          .withColumn("score_policy_version", F.lit(decisions.SCORE_POLICY_VERSION))
          .withColumn("decision_policy_version", F.lit(decisions.DECISION_POLICY_VERSION)))
    return df.withColumn("explanation", decisions.explanation(df))


def score_frames(new_rows: DataFrame, history: DataFrame, profiles: DataFrame, deny_list: DataFrame,
                 merchants: DataFrame, model: Model | None = None, ruleset: rules.Ruleset | None = None,
                 lookback_days: int = features.LOOKBACK_DAYS, limit: int = features.HISTORY_LIMIT) -> DataFrame:
    """Decision rows for ``new_rows`` (see :func:`new_payment_rows`), by rules alone if there is no ``model``."""
    uses = ["device_id", "account_id", "transaction_time"]
    own_uses = history.select(*uses).join(new_rows.select("device_id").distinct(), "device_id", "left_semi").unionByName(
        new_rows.select(*uses))
    feats = features.build_features(scoring_timeline(history, new_rows, lookback_days), profiles, deny_list, merchants,
                                    targets=new_rows, limit=limit, lookback_days=lookback_days,
                                    declared_trust="trust_status",
                                    device_uses=own_uses)
    feats = feats.join(new_rows.drop("trust_status"), "event_id")
    decided = decide(rules.apply_rules(anomaly.vectorize(feats, keep=feats.columns), ruleset), model)
    return decided.select(
        F.concat(F.lit("event:"), F.col("event_id")).alias("record_id"),
        F.col("event_id").alias("input_event_id"), "transaction_id", "customer_id", "amount_minor",
        "transaction_time", "rules_contribution", "rule_override_action", "triggered_rules", "hit_rules",
        "ruleset_version", "anomaly_contribution", "anomaly_raw_score", "anomaly_level", "anomaly_deviations",
        "model_version", "uncapped_score", "final_score", "score_policy_version", "score_override_action",
        "score_category", "effective_category", "recommended_action", "override_applied", "explanation",
        "decision_policy_version", F.col("published_at").alias("processed_at"),
        F.col("published_at").alias("created_at"),
        F.lit(0.0).alias("anomaly_inference_time_ms"), F.lit(0.0).alias("processing_latency_ms"),
    )


def score_and_store(messages: DataFrame, history: DataFrame, profiles: DataFrame, deny_list: DataFrame,
                    merchants: DataFrame, folder: str, model: Model | None = None,
                    ruleset: rules.Ruleset | None = None) -> DataFrame:
    """Score new payments and add decisions, alerts, output messages and history to the tables in ``folder``.

    Messages and alerts come from the stored decisions, and history is written
    last: a run repeated after a stop midway scores the same payments and adds
    only what is missing. Returns all stored decisions.
    """
    new_rows = materialize(new_payment_rows(messages, history))
    decided = append_rows(score_frames(new_rows, history, profiles, deny_list, merchants, model, ruleset),
                          os.path.join(folder, "decisions"), ["record_id"])
    ours = decided.join(new_rows.select(F.col("event_id").alias("input_event_id")), "input_event_id", "left_semi")
    append_rows(outputs.alerts_of(ours), os.path.join(folder, "alerts"), ["alert_id"])
    outputs.send(outputs.decision_messages(ours), os.path.join(folder, "outbox"))
    append_rows(new_rows.select(*ingest.HISTORY_COLUMNS), os.path.join(folder, "history"), ["event_id"])
    return decided


def score_payments(spark: SparkSession, root: str, folder: str, model: Model) -> DataFrame:
    """Score the new payments in ``root``'s ``payment_messages`` and store the results in ``folder``."""
    st = Store(spark, root)
    return score_and_store(st.payment_messages, st.payment_history, st.customer_profiles, st.device_deny_list,
                           st.merchant_risk, folder, model)


def review_queue(spark: SparkSession, root: str, ruleset: rules.Ruleset | None = None) -> DataFrame:
    """Which new payments need review and why: rules only, anomaly 0, highest score first."""
    st = Store(spark, root)
    new_rows = materialize(new_payment_rows(st.payment_messages, st.payment_history))
    scored = score_frames(new_rows, st.payment_history, st.customer_profiles, st.device_deny_list, st.merchant_risk,
                          ruleset=ruleset)
    return scored.select("transaction_id", "customer_id", "final_score", "effective_category",
                         "recommended_action", "hit_rules", "rule_override_action").orderBy(
        F.col("final_score").desc(), F.col("transaction_id"))


def history_features(spark: SparkSession, root: str, limit: int = features.HISTORY_LIMIT) -> DataFrame:
    """All 29 features of every stored payment."""
    st = Store(spark, root)
    return features.build_features(st.payment_history, st.customer_profiles, st.device_deny_list,
                                   st.merchant_risk, limit=limit)


def normal_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs of all stored payments that no label calls fraud."""
    st = Store(spark, root)
    fraud = st.fraud_labels.where(F.col("is_fraud")).select("transaction_id")
    normal = st.payment_history.select("event_id", "transaction_id").join(fraud, "transaction_id", "left_anti")
    return materialize(anomaly.vectorize(history_features(spark, root)).join(normal.select("event_id"), "event_id"))


def train_model_job(spark: SparkSession, root: str, folder: str, trees: int = 100,
                    contamination: float | None = None) -> DataFrame:
    """Fit a model on the normal stored payments, save it in ``folder`` and return its row there."""
    model = fit_model(normal_vectors(spark, root), trees=trees, contamination=contamination)
    save_model(spark, model, folder)
    return Store(spark, folder).anomaly_models.where(F.col("model_version") == model.version)


def backtest(spark: SparkSession, root: str, model: Model) -> DataFrame:
    """Re-score every stored payment with ``model`` and show which decisions would change."""
    ruled = rules.apply_rules(history_features(spark, root))
    keep = ["event_id", "rules_contribution", "rule_override_action"]
    decided = decisions.combine_and_decide(with_anomaly(anomaly.vectorize(ruled, keep=keep), model))
    stored = Store(spark, root).risk_decisions.select("record_id", F.col("effective_category").alias("stored_category"))
    return (decided.withColumn("record_id", F.concat(F.lit("event:"), F.col("event_id")))
            .join(stored, "record_id", "left").select(
                "event_id", F.round("anomaly_raw_score", 8).alias("anomaly_raw_score"), "anomaly_contribution",
                "anomaly_level", "rules_contribution", "final_score", "category", "stored_category",
                decisions.category_change("stored_category", "category").alias("change")))


def backtest_rules(spark: SparkSession, root: str, policy: Mapping, cases: DataFrame) -> DataFrame:
    """Replay the decided stored payments with another policy: whose category changes, and was it fraud?

    An invalid policy is refused before anything is read. Both policies meet the
    stored anomaly points. ``cases`` are the labelled payments.
    """
    candidate = rules.load_ruleset(policy)
    st = Store(spark, root)
    facts = st.payment_history.select("event_id", "transaction_id", "merchant_category", "amount_minor",
                                      F.concat(F.lit("event:"), F.col("event_id")).alias("record_id"))
    decided = facts.join(st.risk_decisions.select("record_id", "anomaly_contribution"), "record_id")
    rows = rules.apply_rules(history_features(spark, root).join(decided, "event_id"), prefix="current_")
    rows = decisions.combine_and_decide(rows, "current_rules_contribution", override="current_rule_override_action")
    rows = rows.withColumn("current_category", F.col("category"))
    return (decisions.combine_and_decide(rules.apply_rules(rows, candidate))
            .join(cases.select("transaction_id", "is_fraud"), "transaction_id", "left")
            .select("event_id", "hit_rules", "rules_contribution", "rule_override_action", "final_score", "category",
                    "current_category", decisions.category_change("current_category", "category").alias("change"),
                    "is_fraud"))


def train_fraud_classifier(spark: SparkSession, root: str, folder: str, cases: DataFrame, cutoff: str) -> DataFrame:
    """Train and test a supervised model on the labelled payments ``cases`` (see ``classifier.train_classifier``)."""
    paid = Store(spark, root).payment_history.select("event_id", "transaction_id", "customer_id", "transaction_time")
    labelled = cases.select("transaction_id", "is_fraud").join(paid, "transaction_id")
    vectors = anomaly.vectorize(history_features(spark, root))
    return classifier.train_classifier(labelled.join(vectors, "event_id"), cutoff, folder)


def model_drift(spark: SparkSession, root: str, model: Model) -> DataFrame:
    """Each month's median of every model input, and how far it is from the model's training data."""
    months = Store(spark, root).payment_history.select("event_id", F.date_format("transaction_time", "yyyy-MM").alias("month"))
    values = (anomaly.vectorize(history_features(spark, root)).join(months, "event_id")
              .select("month", F.posexplode("vector").alias("position", "value")))
    medians = exact_percentiles(values, "value", [0.5], keys=["month", "position"], names=["median"])

    def of_feature(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("position") + 1)

    return medians.select("month", of_feature(anomaly.FEATURE_NAMES).alias("feature"), F.col("n").alias("payments"), "median",
                          ((F.col("median") - of_feature(model.centres)) / of_feature(model.scales)).alias("shift"))
