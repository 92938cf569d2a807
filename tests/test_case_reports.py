"""Analyst work on alerts, and what it means for evaluation and audit; all rows are made up for the test."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

import made_up
from riskloom.operators import cases, exposure, investigate, outputs


@pytest.fixture(scope="module")
def decided(spark):
    return made_up.decisions(
        spark, {"id": 1, "effective_category": "high", "final_score": 80}, {"id": 2, "effective_category": "medium", "final_score": 50},
        {"id": 3, "effective_category": "high", "final_score": 90, "created_at": made_up.after(48)}, {"id": 4})


@pytest.fixture(scope="module")
def actions(spark):
    return made_up.actions(
        spark, {"alert_id": "ALERT-E1", "kind": "assign", "analyst_id": "ann"},
        {"alert_id": "ALERT-E1", "kind": "assign", "analyst_id": "bob"},
        {"alert_id": "ALERT-E1", "kind": "review", "review_id": "R1", "outcome": "needs_further_investigation"},
        {"alert_id": "ALERT-E1", "kind": "review", "review_id": "R2", "outcome": "confirmed_fraud", "analyst_id": "bob"},
        {"alert_id": "ALERT-E1", "kind": "assign", "analyst_id": "ann"},  # too late
        {"alert_id": "ALERT-E2", "kind": "review", "review_id": "R2", "outcome": "legitimate"},  # the id is taken
        {"alert_id": "ALERT-E4", "kind": "assign", "analyst_id": "ann"},  # low risk raises no alert
        {"alert_id": "ALERT-E2", "kind": "review", "review_id": "R3", "outcome": "legitimate", "occurred_at": made_up.after(36)})


def test_assignments(decided, actions):
    rows = {r.seq: (r.accepted, r.previous_assignee) for r in
            cases.apply_assignments(outputs.alerts_of(decided), actions).collect()}
    assert {seq: row[0] for seq, row in rows.items()} == {1: True, 2: True, 5: False, 7: False}
    assert (rows[1][1], rows[2][1]) == (None, "ann")


def test_reviews(decided, actions):
    rows = {r.seq: (r.accepted, r.previous_status, r.new_status) for r in
            cases.apply_reviews(outputs.alerts_of(decided), actions).collect()}
    assert rows == {3: (True, "assigned", "assigned"), 4: (True, "assigned", "resolved"), 6: (False, None, None),
                    8: (True, "open", "resolved")}


def test_backlog_by_day(decided, actions):
    rows = {(r.day.day, r.category): tuple(r)[2:] for r in
            cases.alert_backlog(outputs.alerts_of(decided), actions).collect()}
    assert rows == {
        (1, "high"): (1, 1, 1, 0, 4.0), (1, "medium"): (1, 0, 0, 1, None),
        (2, "high"): (0, 0, 0, 0, None), (2, "medium"): (0, 0, 0, 1, None),
        (3, "high"): (1, 0, 0, 1, None), (3, "medium"): (0, 1, 0, 0, 36.0)}


def test_backlog_without_alerts(decided, actions):
    assert cases.alert_backlog(outputs.alerts_of(decided).limit(0), actions).collect() == []


def test_median_lies_between_two_resolutions(spark):
    decided = made_up.decisions(spark, *[{"id": i, "effective_category": "high"} for i in (1, 2)])
    reviews = made_up.actions(spark, *[{"alert_id": f"ALERT-E{i}", "kind": "review", "review_id": f"R{i}", "outcome": "legitimate",
                                        "occurred_at": made_up.after(hours)} for i, hours in ((1, 1), (2, 2.5))])
    row = cases.alert_backlog(outputs.alerts_of(decided), reviews).where("category = 'high'").first()
    assert (row.day, row.resolved, row.confirmed_fraud, row.median_hours) == (date(2026, 2, 1), 2, 0, 1.75)


def test_audit_trail(spark, decided, actions):
    letters = spark.createDataFrame([("source:t:0:7", "t", 0, 7, ["$"], made_up.START)],
                                    "dead_letter_key string, topic string, partition int, offset long, error_paths array<string>, "
                                    "published_at timestamp")
    updates = spark.createDataFrame([(1, "C1", "FR", None, made_up.START)], "update_id long, customer_id string, home_country string, "
                                                                            "home_region string, updated_at timestamp")
    judged = cases.judged_actions(outputs.alerts_of(decided), actions)
    rows = cases.audit_trail(decided, letters, judged, updates).collect()
    found = sorted((r.action, r.entity_id) for r in rows)
    assert found == [("alert.assigned", "ALERT-E1")] * 2 + [("alert.reviewed", "ALERT-E1")] * 2 + [
        ("alert.reviewed", "ALERT-E2"), ("customer_profile.upserted", "C1"), *[("decision.created", f"event:E{i}") for i in (1, 2, 3, 4)],
        ("event.rejected", "source:t:0:7")]
    assert len({r.audit_id for r in rows}) == len(rows)
    final = next(json.loads(r.details) for r in rows if r.action == "alert.reviewed" and '"R2"' in r.details)
    assert (final["previous_status"], final["new_status"]) == ("assigned", "resolved")


def test_alert_pages_and_detail(decided, actions):
    alerts = outputs.alerts_of(decided)
    state = cases.alert_state(alerts, actions)
    assert [(r.alert_id, r.status, r.assigned_to) for r in investigate.list_alerts(state).collect()] == [
        ("ALERT-E3", "open", None), ("ALERT-E1", "resolved", "bob"), ("ALERT-E2", "resolved", None)]
    assert [r.alert_id for r in investigate.list_alerts(state, "resolved", limit=1, offset=1).collect()] == ["ALERT-E2"]
    rows = {r.alert_id: (r.latest_review_id, [review.review_id for review in r.reviews]) for r in investigate.alert_detail(
        state, cases.review_history(alerts, actions), ["ALERT-E1", "ALERT-E3", "unknown"]).collect()}
    assert rows == {"ALERT-E1": ("R2", ["R1", "R2"]), "ALERT-E3": (None, [])}


def test_summary(decided, actions):
    state = cases.alert_state(outputs.alerts_of(decided), actions)
    for approximate in (False, True):
        assert tuple(investigate.risk_summary(decided, state, approximate).first()) == (4, 1, 1, 2, 55.0, 1.0, 1.0, 1, 0, 2)
        assert not any(investigate.risk_summary(decided.limit(0), state.limit(0), approximate).first())


def test_spending_after_fraud_on_a_device(spark):
    """Device D1 has fraud at hour 2; a payment in the same instant is not a later one."""
    history = made_up.payments(
        spark, {"id": 1, "transaction_time": made_up.after(1)}, {"id": 2, "transaction_time": made_up.after(2)},
        {"id": 3, "transaction_time": made_up.after(2), "customer_id": "C2"},
        {"id": 4, "transaction_time": made_up.after(3), "amount_minor": 5}, {"id": 5, "transaction_time": made_up.after(4), "amount_minor": 7},
        {"id": 6, "transaction_time": made_up.after(5), "amount_minor": 11, "customer_id": "C3"},
        {"id": 7, "device_id": "D2"}, {"id": 8, "device_id": "D3"})
    decided = made_up.decisions(spark, *[{"id": i} for i in (1, 2, 4, 7, 8)], {"id": 6, "effective_category": "high"},
                                {"id": 4, "record_id": "again"})
    labelled = spark.createDataFrame([("T1", False), ("T2", True), ("T6", True), ("T7", False), ("T8", True), ("T99", True)],
                                     "transaction_id string, is_fraud boolean")
    deny = spark.createDataFrame([("D1", made_up.after(5)), ("D3", None)], "device_id string, expires_at timestamp")
    rows = {r.device_id: tuple(r)[1:] for r in exposure.device_fraud_exposure(labelled, history, decided, deny).collect()}
    assert rows == {"D1": (2, 1, made_up.after(2), 3, 2, Decimal(23), 1, False),
                    "D3": (1, 0, made_up.START, 0, 0, Decimal(0), 0, True)}
