"""Pages, searches, metrics and operational figures on small made-up rows."""

from __future__ import annotations

import pytest

import made_up
from riskloom.operators import investigate, monitoring

CASES = "transaction_id string, amount_minor long, is_fraud boolean, final_score int, category string, recommended_action string"


@pytest.fixture(scope="module")
def stored(spark):
    history = made_up.payments(
        spark, {"id": 1, "customer_id": "Cu_1"}, {"id": 2, "customer_id": "CuX1", "transaction_time": made_up.after(1)},
        {"id": 3, "merchant_id": "shop-cu", "transaction_time": made_up.after(1)}, {"id": 4, "merchant_id": "cu"})
    return history, made_up.decisions(spark, {"id": 1}, {"id": 2, "effective_category": "high", "final_score": 91}, {"id": 3})


def ids(rows) -> list[str]:
    return [r.transaction_id for r in rows.collect()]


def test_pages_are_newest_first(stored):
    assert ids(investigate.list_transactions(*stored)) == ["T2", "T3", "T1"]  # T4 has no decision
    assert ids(investigate.list_transactions(*stored, limit=1, offset=1)) == ["T3"]
    assert ids(investigate.list_transactions(*stored, category="high")) == ["T2"]
    assert ids(investigate.list_transactions(*stored, customer_id="Cu_1")) == ["T1"]
    for limit, offset in ((0, 0), (201, 0), (5, -1)):
        with pytest.raises(ValueError):
            investigate.list_transactions(*stored, limit=limit, offset=offset)


@pytest.mark.parametrize("text, expected", [
    ("CU", ["T2", "T3", "T1"]), ("cu_1", ["T2", "T1"]), ("s%cu", ["T3"]), ("t3", ["T3"]), ("  ", ["T2", "T3", "T1"]),
    (None, ["T2", "T3", "T1"]), ("nothing", [])])
def test_search(stored, text, expected):
    assert ids(investigate.search_transactions(*stored, text)) == expected


def test_detail(stored):
    row, = investigate.transaction_detail(*stored, ["T2", "T4", "unknown"]).collect()
    assert (row.transaction_id, row.amount_minor, row.final_score, row.recommended_action, row.model_version) == (
        "T2", 100, 91, "hold_for_review", "m1")


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([
        ("T1", 1, True, 95, "high", "hold_for_review"), ("T2", 2, True, 70, "medium", "additional_verification"),
        ("T3", 4, True, 20, "low", "approve"), ("T4", 8, False, 80, "high", "hold_for_review"),
        ("T5", 16, False, 50, "medium", "additional_verification"), ("T6", 32, False, 10, "low", "approve")], CASES)


TELEMETRY = "seq long, observed_at timestamp, name string, labels map<string,string>, value double"


def test_counters_add_up_over_instances(spark):
    samples = spark.createDataFrame([
        (1, made_up.START, "seen_total", {"a": "1", "b": "2", "instance": "i"}, 2.0),
        (2, made_up.START, "seen_total", {"b": "2", "instance": "j", "a": "1"}, 3.0),
        (3, made_up.START, "seen_total", {"a": "1"}, 7.0), (4, made_up.START, "wait_ms", {}, 9.0)], TELEMETRY)
    rows = sorted((r.name, sorted(r.labels.items()), r.total) for r in monitoring.event_counters(samples).collect())
    assert rows == [("seen_total", [("a", "1")], 7.0), ("seen_total", [("a", "1"), ("b", "2")], 5.0)]


def test_latency_of_the_newest_samples(spark):
    """The oldest sample counts in the totals only; equal times are ordered by number."""
    samples = spark.createDataFrame([(i, made_up.START, "wait_ms", {"instance": str(i)}, value)
                                     for i, value in enumerate([1.0, 2.0, 3.0, 100.0])], TELEMETRY)
    row, = monitoring.latency_summary(samples, window=3).collect()
    assert tuple(row) == ("wait_ms", {}, 4, 106.0, 1.0, 100.0, 3.0, 100.0)


def test_throughput(spark):
    samples = spark.createDataFrame([(i, made_up.after(i), name, {}, value) for i, (name, value) in enumerate(
        [(monitoring.PRODUCED, 10.0), (monitoring.CONSUMED, 4.0), (monitoring.PRODUCED, 99.0)])], TELEMETRY)
    assert tuple(monitoring.throughput(samples, made_up.START, made_up.after(2)).first()) == pytest.approx((10, 4, 10 / 7200, 4 / 7200))
    assert tuple(monitoring.throughput(samples, made_up.START, made_up.START).first()) == (0, 0, 0, 0)
