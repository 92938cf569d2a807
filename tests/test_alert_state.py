"""Alert state from analyst actions, against a one-action-at-a-time replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from riskloom.operators import cases, outputs

BASE = datetime(2026, 2, 1)


def _decisions(spark, n_alerts):
    rows = []
    for i in range(n_alerts + 2):
        # The last two decisions are low risk and raise no alert.
        category = "low" if i >= n_alerts else ("high" if i % 2 else "medium")
        rows.append((f"event:E{i}", f"E{i}", f"T{i}", f"C{i % 3}", 50, category, "approve",
                     BASE + timedelta(minutes=i), BASE + timedelta(minutes=i)))
    return spark.createDataFrame(rows, "record_id string, input_event_id string, transaction_id string, "
                                       "customer_id string, final_score int, effective_category string, "
                                       "recommended_action string, created_at timestamp, processed_at timestamp")


def _actions(n_alerts, n_actions, seed):
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n_actions + 1):
        # Made-up analyst actions: some on unknown alerts, reused review ids and equal times.
        alert = f"ALERT-E{rng.randrange(n_alerts + 2)}" if rng.random() > 0.1 else "ALERT-missing"
        at = BASE + timedelta(hours=1 + rng.randrange(40))
        if rng.random() < 0.5:
            rows.append((seq, alert, "assign", "system", f"A{rng.randrange(3)}", None, None, None, at))
        else:
            outcome = rng.choice(["confirmed_fraud", "legitimate", "needs_further_investigation"])
            review = f"R{rng.randrange(n_actions // 2)}"
            analyst = None if rng.random() < 0.2 else f"A{rng.randrange(3)}"
            rows.append((seq, alert, "review", "analyst", analyst, review, outcome, "note", at))
    return rows


ACTION_SCHEMA = ("seq bigint, alert_id string, kind string, actor string, analyst_id string, review_id string, "
                 "outcome string, notes string, occurred_at timestamp")


def _replay(n_alerts, actions):
    state = {}
    for i in range(n_alerts):
        state[f"ALERT-E{i}"] = {"status": "open", "assigned_to": None, "assigned_at": None,
                                "created_at": BASE + timedelta(minutes=i),
                                "updated_at": BASE + timedelta(minutes=i)}
    seen_reviews = set()
    for seq, alert, kind, _, analyst, review, outcome, _, at in sorted(actions, key=lambda a: (a[8], a[0])):
        repeated = kind == "review" and review in seen_reviews
        if kind == "review" and review is not None:
            seen_reviews.add(review)
        s = state.get(alert)
        if s is None or s["status"] == "resolved" or repeated:
            continue
        if kind == "assign":
            s.update(status="assigned", assigned_to=analyst, assigned_at=at, updated_at=at)
        else:
            if outcome in ("confirmed_fraud", "legitimate"):
                s["status"] = "resolved"
            s["updated_at"] = at
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_alert_state_matches_replay(spark, seed):
    n_alerts, actions = 6, _actions(6, 40, seed)
    alerts = outputs.alerts_of(_decisions(spark, n_alerts))
    got = {r["alert_id"]: r.asDict() for r in
           cases.alert_state(alerts, spark.createDataFrame(actions, ACTION_SCHEMA)).collect()}
    want = _replay(n_alerts, actions)
    assert set(got) == set(want)
    for alert, expected in want.items():
        row = got[alert]
        for key, value in expected.items():
            assert row[key] == value, (alert, key, row[key], value)
