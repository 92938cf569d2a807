"""Amount features against a direct computation where few rows make up a full history; payments are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from statistics import mean, median, pstdev

import pytest

from made_up import PAYMENT, START, frame
from riskloom.operators import features


@pytest.mark.parametrize("limit,chunk_rows", [(5, 5), (7, 20), (2000, None)])
def test_amounts_with_full_histories_and_tied_times(spark, limit, chunk_rows):
    rng = random.Random(limit)
    start = datetime(2026, 1, 1)
    rows = [(f"e{i}", f"t{i:04}", rng.choice(["hot", "hot", "hot", "c2"]), "a", rng.randrange(1, 500),
             rng.choice(["EUR", "EUR", "USD"]), "m", "food", "d", "Paris", "FR", 48.8, 2.3, "success", 0,
             start + timedelta(days=rng.randrange(200))) for i in range(300)]
    schema = ("event_id string, transaction_id string, customer_id string, account_id string, amount_minor long, "
              "currency string, merchant_id string, merchant_category string, device_id string, region string, "
              "country string, latitude double, longitude double, authentication_result string, "
              "failed_attempts_last_10m int, transaction_time timestamp")
    got = {r.event_id: r for r in features.customer_features(
        spark.createDataFrame(rows, schema), limit=limit, chunk_rows=chunk_rows).collect()}
    assert len(got) == len(rows)
    for row in rows:
        now = row[-1]
        past = sorted((r for r in rows if r[2] == row[2] and now - timedelta(days=90) <= r[-1] < now),
                      key=lambda r: (r[-1], r[1]))[-limit:]
        same = [r for r in past if r[5] == row[5]]
        want = (len(same), median([r[4] for r in same]) if same else 0,
                max((r[4] for r in same if r[-1] >= now - timedelta(days=30)), default=0))
        have = got[row[0]]
        assert (have.amount_history_count, have.customer_median_amount_minor, have.recent_max_amount_minor) == want


@pytest.mark.parametrize("limit,chunk_rows", [(5, 5), (7, 20), (2000, None)])
def test_counts_and_sums_with_full_histories(spark, limit, chunk_rows):
    """Also where the sums and squares of amounts exceed 64 bits, and where many payments share a time."""
    rng = random.Random(limit)
    rows = [{"event_id": f"E{i}", "transaction_id": f"T{i}", "customer_id": rng.choice(["hot", "hot", "c2"]),
             "currency": rng.choice(["EUR", "EUR", "USD"]), "failed_attempts_last_10m": 1, "amount_minor": rng.randrange(1, 4 * 10**18),
             "merchant_id": f"M{rng.randrange(30)}", "merchant_category": rng.choice(["food", "toys"]),
             "country": rng.choice(["FR", "fr", "DE"]), "authentication_result": rng.choice(["success", "failure"]),
             "transaction_time": START + timedelta(seconds=20 * rng.randrange(400))} for i in range(300)]
    made = frame(spark, PAYMENT | {
        "region": "string", "country": "string", "latitude": "double", "longitude": "double",
        "authentication_result": "string", "failed_attempts_last_10m": "int"}, rows)
    got = {r.event_id: r for r in features.customer_features(made, limit=limit, chunk_rows=chunk_rows).collect()}
    paid = made.collect()
    assert len(got) == len(paid)
    for row in paid:
        now, have = row.transaction_time, got[row.event_id]
        past = sorted((r for r in paid if r.customer_id == row.customer_id and r.transaction_time < now),
                      key=lambda r: (r.transaction_time, r.transaction_id))[-limit:]
        near = {m: [r for r in past if r.transaction_time >= now - timedelta(minutes=m)] for m in (2, 10, 60)}
        assert (have.transactions_previous_2m, have.transactions_previous_1h) == (len(near[2]), len(near[60]))
        assert have.amount_spent_previous_2m_minor == sum(r.amount_minor for r in near[2])
        assert have.amount_spent_previous_1h_minor == sum(r.amount_minor for r in near[60])
        assert have.recent_merchant_count_1h == len({r.merchant_id for r in near[60]})
        assert have.merchant_is_new == (row.merchant_id not in {r.merchant_id for r in past})
        assert have.country_in_history == (row.country.lower() in {r.country.lower() for r in past})
        failed = max(sum(r.authentication_result == "failure" for r in near[10]), row.failed_attempts_last_10m)
        assert have.recent_authentication_failures_10m == failed
        other = sum(r.merchant_category != row.merchant_category for r in past)
        assert have.merchant_category_rarity == pytest.approx(other / max(len(past), 1), abs=1e-6)
        amounts = [r.amount_minor for r in past if r.currency == row.currency]
        if len(set(amounts)) > 1:
            assert have.amount_deviation_from_normal == pytest.approx(
                abs(row.amount_minor - mean(amounts)) / pstdev(amounts), abs=2e-6)
