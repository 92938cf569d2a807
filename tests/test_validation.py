"""Event-contract checks on made-up raw messages, including broken ones."""

from __future__ import annotations

import copy
import json

import pytest

from riskloom.operators import validation

# A made-up transaction event used as the base of every case below.
EVENT = {
    "event_id": "EVT-1",
    "event_type": "transaction.created",
    "schema_version": "1.0",
    "event_time": "2026-02-23T10:00:00Z",
    "transaction": {
        "transaction_id": "TXN-1",
        "customer_id": "CU1",
        "account_id": "AC1",
        "amount_minor": 1250,
        "currency": "INR",
        "merchant": {"merchant_id": "M1", "name": "Shop", "category": "grocery"},
        "payment_channel": "card",
        "device": {"device_id": "D1", "trust_status": "known"},
        "ip_address": "10.0.0.1",
        "location": {"city": "Pune", "country": "IN", "latitude": 18.5, "longitude": 73.8},
        "authentication": {"method": "otp", "result": "success", "failed_attempts_last_10m": 0},
        "transaction_time": "2026-02-23T09:59:00+00:00",
    },
}


def _with(path: str, value):
    event = copy.deepcopy(EVENT)
    node = event
    keys = path.split(".")
    for key in keys[:-1]:
        node = node[key]
    node[keys[-1]] = value
    return json.dumps(event).encode()


CASES = [
    ("valid", json.dumps(EVENT).encode(), []),
    ("truncated", json.dumps(EVENT).encode()[:40], ["$"]),
    ("not utf-8", b"\xff\xfe" + json.dumps(EVENT).encode(), ["$"]),
    ("array", json.dumps([EVENT]).encode(), ["$"]),
    ("lower-case currency", _with("transaction.currency", "inr"), ["transaction.currency"]),
    ("amount as text", _with("transaction.amount_minor", "1250"), ["transaction.amount_minor"]),
    ("zero amount", _with("transaction.amount_minor", 0), ["transaction.amount_minor"]),
    ("blank id", _with("transaction.customer_id", "   "), ["transaction.customer_id"]),
    ("latitude out of range", _with("transaction.location.latitude", 91.0), ["transaction.location.latitude"]),
    ("unknown field", _with("transaction.extra", 1), ["transaction.extra"]),
    ("zone-less time", _with("event_time", "2026-02-23T10:00:00"), ["event_time"]),
    ("bad ip", _with("transaction.ip_address", "300.1.1.1"), ["transaction.ip_address"]),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [("transactions.raw", 0, i, "CU1", payload, None) for i, (_, payload, _) in enumerate(CASES)]
    # The same record fetched twice at one position counts once.
    rows.append(rows[0])
    df = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, msg_key string, payload binary, published_at timestamp")
    return {r["offset"]: r for r in validation.validate_messages(df).collect()}


def test_one_row_per_position(checked):
    assert len(checked) == len(CASES)


@pytest.mark.parametrize("index", range(len(CASES)), ids=[c[0] for c in CASES])
def test_error_paths(checked, index):
    _, _, expected = CASES[index]
    row = checked[index]
    assert list(row["error_paths"]) == expected
    assert row["is_valid"] == (not expected)


def test_dead_letters_keep_payload(spark):
    payload = b"\xff\xfe broken"
    df = spark.createDataFrame(
        [("transactions.raw", 1, 7, None, payload, None)],
        "topic string, partition int, offset bigint, msg_key string, payload binary, published_at timestamp")
    row = validation.dead_letters(df).first()
    assert row["dead_letter_key"] == "source:transactions.raw:1:7"
    assert row["original_payload_encoding"] == "base64"
