"""Builders of made-up rows for tests: each takes what matters and fills in the rest."""

from __future__ import annotations

from datetime import datetime, timedelta

START = datetime(2026, 2, 1, 12)

DECISION = {
    "record_id": "string", "input_event_id": "string", "transaction_id": "string", "customer_id": "string",
    "rules_contribution": "int", "rule_override_action": "string",
    "triggered_rules": "array<struct<rule_id string, points int, reason string>>", "ruleset_version": "string",
    "anomaly_contribution": "int", "anomaly_raw_score": "double", "anomaly_level": "string",
    "anomaly_deviations": "array<string>", "anomaly_inference_time_ms": "double", "model_version": "string",
    "uncapped_score": "int", "final_score": "int", "score_policy_version": "string", "score_override_action": "string",
    "score_category": "string", "effective_category": "string", "recommended_action": "string",
    "override_applied": "boolean", "explanation": "array<string>", "decision_policy_version": "string",
    "processing_latency_ms": "double", "processed_at": "timestamp", "created_at": "timestamp"}
PAYMENT = {
    "event_id": "string", "transaction_id": "string", "customer_id": "string", "account_id": "string",
    "amount_minor": "long", "currency": "string", "merchant_id": "string", "merchant_category": "string",
    "device_id": "string", "transaction_time": "timestamp"}
ACTION = {
    "seq": "long", "alert_id": "string", "kind": "string", "actor": "string", "analyst_id": "string",
    "review_id": "string", "outcome": "string", "notes": "string", "occurred_at": "timestamp"}


def after(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def frame(spark, types: dict[str, str], rows: list[dict]):
    unknown = {name for row in rows for name in row} - set(types)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(row.get(name) for name in types) for row in rows],
                                 ", ".join(f"{name} {kind}" for name, kind in types.items()))


def decisions(spark, *rows: dict):
    """Decisions named by ``id``: event E<id> of transaction T<id>, with the category's usual action."""
    action = {"low": "approve", "medium": "additional_verification", "high": "hold_for_review"}
    full = []
    for row in rows:
        name, category = row["id"], row.get("effective_category", "low")
        full.append({
            "record_id": f"event:E{name}", "input_event_id": f"E{name}", "transaction_id": f"T{name}", "customer_id": "C1",
            "rules_contribution": 0, "triggered_rules": [], "anomaly_contribution": 0, "final_score": 0,
            "anomaly_deviations": [], "explanation": [], "ruleset_version": "r1", "model_version": "m1",
            "decision_policy_version": "d1", "processing_latency_ms": 1.0, "effective_category": category,
            "recommended_action": action[category], "created_at": START, "processed_at": START,
        } | {key: value for key, value in row.items() if key != "id"})
    return frame(spark, DECISION, full)


def payments(spark, *rows: dict):
    """Stored payments named by ``id``, matching :func:`decisions`."""
    return frame(spark, PAYMENT, [{
        "event_id": f"E{row['id']}", "transaction_id": f"T{row['id']}", "customer_id": "C1", "account_id": "A1",
        "amount_minor": 100, "currency": "EUR", "merchant_id": "M1", "merchant_category": "grocery", "device_id": "D1",
        "transaction_time": START,
    } | {key: value for key, value in row.items() if key != "id"} for row in rows])


def actions(spark, *rows: dict):
    """Analyst actions in the given order, an hour apart unless they say otherwise."""
    return frame(spark, ACTION, [{"seq": i, "actor": "lead", "occurred_at": after(i)} | row for i, row in enumerate(rows, 1)])
