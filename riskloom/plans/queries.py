"""Named queries over a folder of stored tables: ``fn(spark, root) -> DataFrame``.

Each function reads the tables it needs from ``root`` (``<root>/<table>.parquet``)
and returns the result of one operator or job, with the operators' default
settings. They are the entry points a scheduler or notebook calls.

Queries that add to a lasting table (history, profiles, versions, audit log,
messages) keep it under the checkpoint folder, one for each ``root``. Running
them again changes nothing, or adds what their inputs have gained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import (
    cases,
    exposure,
    features,
    investigate,
    monitoring,
    outputs,
    validation,
)
from riskloom.plans import jobs
from riskloom.session import materialize, results_path, scratch_path
from riskloom.sources import messages as msg_sources
from riskloom.sources.tables import Store
from riskloom.sources.versions import merge_into
from riskloom.sources.writer import append_rows, write_table


#: The saved model that scoring uses.
MODEL_VERSION = "iforest-2026.02.1"


def _st(spark: SparkSession, root: str) -> Store:
    return Store(spark, root)


def _history(st: Store) -> DataFrame:
    return st.payment_history.select(*features.TIMELINE_COLUMNS)


def _customer(st: Store, amounts: bool = False) -> DataFrame:
    return features.customer_features(_history(st), amounts=amounts)


# Sources, validation and ingest.

def read_payment_messages(spark, root):
    return msg_sources.read_payment_messages(spark, root)


def validate_payment_events(spark, root):
    return validation.validate_messages(_st(spark, root).payment_messages).select(
        *validation.POSITION, "is_valid", "error_paths")


def quarantine_dead_letters(spark, root):
    letters = validation.dead_letters(_st(spark, root).payment_messages).drop("published_at", "msg_key")
    return append_rows(letters, results_path(spark, root, "dead-letters"), validation.POSITION)


def parse_valid_events(spark, root):
    return validation.parse_valid_events(_st(spark, root).payment_messages)


def wrap_transactions(spark, root):
    return msg_sources.wrap_transactions(_st(spark, root).payment_history)


def read_jsonl_inputs(spark, root):
    st = _st(spark, root)
    folder = scratch_path(spark, "labels-jsonl")
    st.fraud_labels.select(F.to_json(F.struct("*")).alias("value")).write.text(folder)
    return msg_sources.read_jsonl(spark, folder, st.fraud_labels.schema)


def read_decision_events(spark, root):
    d = _st(spark, root).risk_decisions
    feed = (outputs.publish_scored_events(d).select("topic", "value")
            .unionByName(outputs.publish_alert_events(d).select("topic", "value")))
    return outputs.read_decision_events(feed).drop("value")


# Point-in-time features.

def history_as_of(spark, root):
    return features.history_as_of(_history(_st(spark, root)))


def amount_baseline(spark, root):
    return _customer(_st(spark, root), amounts=True).select("event_id", *features.AMOUNT_FEATURES[:4])


def amount_deviation(spark, root):
    return _customer(_st(spark, root), amounts=True).select("event_id", *features.AMOUNT_FEATURES[4:])


def velocity(spark, root):
    return _customer(_st(spark, root)).select("event_id", *features.VELOCITY_FEATURES)


def merchant_spread(spark, root):
    return _customer(_st(spark, root), amounts=True).select("event_id", "recent_merchant_count_1h")


def device_novelty(spark, root):
    h = _history(_st(spark, root))
    return (features.device_first_seen(h.select("event_id", "device_id", "transaction_time"), h)
            .select("event_id", "device_first_seen_known", "device_age_seconds",
                    (~F.col("device_first_seen_known")).alias("device_is_new")))


def device_sharing(spark, root):
    h = _history(_st(spark, root))
    return (features.device_sharing(h.select("event_id", "device_id", "transaction_time"), h)
            .select("event_id", "device_account_count"))


def device_deny_status(spark, root):
    st = _st(spark, root)
    h = _history(st)
    seen = features.device_first_seen(h.select("event_id", "device_id", "transaction_time"), h)
    return features.device_deny_status(seen, st.device_deny_list).select(
        "event_id", "device_deny_listed", "device_is_known")


def travel(spark, root):
    return _customer(_st(spark, root)).select("event_id", *features.TRAVEL_FEATURES)


def usual_locations(spark, root):
    st = _st(spark, root)
    return features.usual_locations(st.payment_history.select("event_id", "customer_id"),
                                    st.customer_profiles).select("event_id", "usual_countries", "usual_regions")


def unusual_location(spark, root):
    st = _st(spark, root)
    cust = _customer(st).select("event_id", "country_in_history", "region_in_history", "history_size")
    probes = st.payment_history.select("event_id", "customer_id", "country", "region").join(cust, "event_id")
    return features.unusual_location(features.usual_locations(probes, st.customer_profiles)).select(
        "event_id", "unusual_country", "unusual_region")


def merchant_familiarity(spark, root):
    return _customer(_st(spark, root)).select("event_id", "merchant_category_rarity", "merchant_is_new")


def merchant_risk_lookup(spark, root):
    st = _st(spark, root)
    return features.merchant_risk(st.payment_history.select("event_id", "merchant_id"),
                                  st.merchant_risk).select("event_id", "merchant_fraud_rate")


def auth_failures(spark, root):
    return _customer(_st(spark, root)).select(
        "event_id", "recent_authentication_failures_10m", "authentication_failures_then_success")


def build_features(spark, root):
    return write_table(jobs.history_features(spark, root), scratch_path(spark, "features"))


# Rules, model and decisions.


# An example of a user-supplied policy: conditions on transaction fields and
# history lists next to features, with an any-of group, a cap and an override.
CUSTOM_RULESET = {
    "version": "custom-example-1",
    "max_contribution": 50,
    "rules": [
        {"id": "FOREIGN_CURRENCY", "group": "currency", "points": 10,
         "reason": "Payment not in the home currency",
         "when": {"all": [{"field": "transaction.currency", "operator": "not_in", "value": ["INR"]}]}},
        {"id": "LARGE_AMOUNT", "group": "amount", "points": 20, "reason": "Large absolute amount",
         "when": {"all": [{"field": "transaction.amount_minor", "operator": "gte", "value": 500000}]}},
        {"id": "FAR_FROM_HOME", "group": "location", "points": 25, "reason": "No usual country matches",
         "override_action": "additional_verification",
         "when": {"all": [{"field": "history.usual_countries", "operator": "truthy"},
                          {"field": "unusual_country", "operator": "truthy"}],
                  "any": [{"field": "distance_from_previous_km", "operator": "gt", "value": 1000},
                          {"field": "device_is_new", "operator": "eq", "value": True}]}},
        {"id": "BURST", "group": "velocity", "points": 30, "reason": "Many payments within the hour",
         "when": {"all": [{"field": "features.transactions_previous_1h", "operator": "gte", "value": 5}]}},
    ],
}


def review_queue_rules_only(spark, root):
    return jobs.review_queue(spark, root)


def train_anomaly_model_job(spark, root):
    folder = scratch_path(spark, "models")
    return jobs.train_model_job(spark, root, folder).withColumn("saved_in", F.lit(folder))


def publish_scored_events(spark, root):
    decisions_ = _st(spark, root).risk_decisions
    return append_rows(outputs.publish_scored_events(decisions_), results_path(spark, root, "scored-events"), ["out_event_id"])


def publish_alert_events(spark, root):
    st = _st(spark, root)
    append_rows(_alerts(st), results_path(spark, root, "open-alerts"), ["alert_id"])
    return append_rows(outputs.publish_alert_events(st.risk_decisions), results_path(spark, root, "alert-events"),
                       ["alert_id"]).drop("value")


def deliver_outputs(spark, root):
    st = _st(spark, root)
    letters = outputs.dead_letter_messages(validation.dead_letters(st.payment_messages))
    return outputs.send(outputs.decision_messages(st.risk_decisions).unionByName(letters), results_path(spark, root, "outbox"))


# Case management and audit.

def _alerts(st: Store) -> DataFrame:
    return outputs.alerts_of(st.risk_decisions)


def apply_assignments(spark, root):
    st = _st(spark, root)
    return cases.apply_assignments(_alerts(st), st.alert_actions)


def apply_reviews(spark, root):
    st = _st(spark, root)
    reviews = materialize(cases.apply_reviews(_alerts(st), st.alert_actions))
    append_rows(reviews.where("accepted"), results_path(spark, root, "review-history"), ["seq"])
    return reviews


def alert_state(spark, root):
    st = _st(spark, root)
    state = cases.alert_state(_alerts(st), st.alert_actions).select(
        "alert_id", "status", "assigned_to", "assigned_at", "created_at", "updated_at")
    return write_table(state, scratch_path(spark, "alerts"))


def alert_backlog(spark, root):
    st = _st(spark, root)
    return cases.alert_backlog(_alerts(st), st.alert_actions)


def upsert_profiles(spark, root):
    st = _st(spark, root)
    return merge_into(results_path(spark, root, "profiles"), st.customer_profiles,
                      lambda profiles: cases.upsert_profiles(profiles, st.profile_updates))


def last_activity(spark, root):
    st = _st(spark, root)
    profiles = merge_into(results_path(spark, root, "active-profiles"), st.customer_profiles,
                          lambda profiles: cases.last_activity(profiles, st.payment_history))
    return profiles.drop("normal_behavior", "updated_at")


def register_versions(spark, root):
    used = cases.used_versions(_st(spark, root).risk_decisions)
    return merge_into(results_path(spark, root, "versions"), used.limit(0),
                      lambda registry: registry.unionByName(cases.register_versions(registry, used)))


def audit_trail(spark, root):
    st = _st(spark, root)
    judged = cases.judged_actions(_alerts(st), st.alert_actions)
    trail = cases.audit_trail(st.risk_decisions, validation.dead_letters(st.payment_messages), judged,
                              st.profile_updates)
    return append_rows(trail, results_path(spark, root, "audit"), ["audit_id"])


def audit_snapshot(spark, root):
    return cases.audit_snapshot(_st(spark, root).risk_decisions)


# Evaluation.


# A draft of the next policy: stricter on new devices, silent on regions, and with a rule on goods as good as cash.
DRAFT_CHANGES = {
    "NEW_DEVICE": {"points": 25},
    "UNUSUAL_REGION": {"enabled": False},
    "IMPOSSIBLE_TRAVEL": {"override_action": "additional_verification"},
}
CASH_LIKE = {
    "id": "CASH_LIKE", "group": "cash_like", "points": 20,
    "reason": "Goods as good as cash, for a large amount or from a new merchant",
    "when": {"all": [{"field": "merchant_category", "operator": "in", "value": ["crypto_exchange", "gift_cards"]}],
             "any": [{"field": "amount_minor", "operator": "gte", "value": 10000},
                     {"field": "merchant_is_new", "operator": "truthy"}]},
}


# Investigation and dashboard.

def list_transactions(spark, root):
    st = _st(spark, root)
    return investigate.list_transactions(st.payment_history, st.risk_decisions)


def search_transactions(spark, root):
    st = _st(spark, root)
    return investigate.search_transactions(st.payment_history, st.risk_decisions, "cu999")


def customer_timelines(spark, root):
    st = _st(spark, root)
    return investigate.customer_timelines(st.payment_history, st.risk_decisions)


def transaction_detail(spark, root):
    st = _st(spark, root)
    wanted = st.risk_decisions.where(F.col("effective_category") == "high").select("transaction_id")
    return investigate.transaction_detail(st.payment_history, st.risk_decisions, wanted)


def _state(st: Store) -> DataFrame:
    return cases.alert_state(_alerts(st), st.alert_actions)


def list_alerts(spark, root):
    return investigate.list_alerts(_state(_st(spark, root)))


def alert_detail(spark, root):
    st = _st(spark, root)
    reviews = cases.review_history(_alerts(st), st.alert_actions)
    wanted = st.alert_actions.select("alert_id").distinct()
    return investigate.alert_detail(_state(st), reviews, wanted)


def risk_summary(spark, root):
    st = _st(spark, root)
    return investigate.risk_summary(st.risk_decisions, _state(st))


def risk_summary_approx(spark, root):
    st = _st(spark, root)
    return investigate.risk_summary(st.risk_decisions, _state(st), approximate=True)


def risk_distribution(spark, root):
    return investigate.risk_distribution(_st(spark, root).risk_decisions)


# Operations.

def rule_frequency(spark, root):
    return monitoring.rule_frequency(_st(spark, root).risk_decisions)


def event_counters(spark, root):
    return monitoring.event_counters(_st(spark, root).telemetry)


def latency_summary(spark, root):
    return monitoring.latency_summary(_st(spark, root).telemetry)


def consumer_lag(spark, root):
    return monitoring.consumer_lag(_st(spark, root).offset_samples)


def throughput(spark, root):
    return monitoring.throughput(_st(spark, root).telemetry, None, None)


# Streaming.

