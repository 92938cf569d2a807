"""Scoring sees a device's whole past, and rules name existing fields; the payments are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from riskloom.operators import features
from riskloom.plans import jobs


def payment(event: str, device: str, account: str, when: datetime) -> dict:
    return {"event_id": event, "transaction_id": f"t-{event}", "customer_id": "c1", "account_id": account,
            "amount_minor": 1000, "currency": "EUR", "merchant_id": "m1", "merchant_category": "food",
            "device_id": device, "region": "Paris", "country": "FR", "latitude": 48.8, "longitude": 2.3,
            "authentication_result": "success", "failed_attempts_last_10m": 0, "transaction_time": when}


def test_device_used_long_ago_is_known_and_shared(spark):
    now = datetime(2026, 3, 1, 12)
    schema = ("event_id string, transaction_id string, customer_id string, account_id string, amount_minor long, "
              "currency string, merchant_id string, merchant_category string, device_id string, region string, "
              "country string, latitude double, longitude double, authentication_result string, "
              "failed_attempts_last_10m int, transaction_time timestamp")
    old = spark.createDataFrame([payment("old", "d1", "a2", now - timedelta(days=200))], schema)
    new = spark.createDataFrame([payment("new", "d1", "a1", now)], schema)
    recent = jobs.scoring_timeline(old, new, features.LOOKBACK_DAYS)
    assert recent.count() == 1
    profiles = spark.createDataFrame([], "customer_id string, home_country string, home_region string, "
                                         "usual_countries array<string>, usual_regions array<string>")
    deny = spark.createDataFrame([], "device_id string, expires_at timestamp")
    merchants = spark.createDataFrame([], "merchant_id string, fraud_rate double")
    row = features.build_features(recent, profiles, deny, merchants, targets=new,
                                  device_uses=old.unionByName(new)).first()
    assert (row.device_is_new, row.device_account_count, row.device_age_seconds) == (False, 1, 200 * 86400.0)
