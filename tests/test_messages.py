"""Wrapped payments, decision messages and explanations; all payments and decisions are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom.operators import outputs, validation
from riskloom.sources.messages import wrap_transactions

PAYMENT = {
    "customer_id": "c1", "account_id": "a1", "amount_minor": 1250, "currency": "EUR", "merchant_id": "m1",
    "merchant_name": "Corner shop", "merchant_category": "groceries", "payment_channel": "card_present",
    "device_id": "d1", "trust_status": "known", "ip_address": "192.0.2.7", "region": "Lyon", "country": "France",
    "latitude": 45.76, "longitude": 4.84, "authentication_method": "pin", "authentication_result": "success",
    "failed_attempts_last_10m": 0, "transaction_time": datetime(2026, 3, 1, 12)}


def test_a_wrapped_payment_passes_validation(spark):
    channel, method = validation.PAYMENT_CHANNELS[0], validation.AUTH_METHODS[0]
    payment = PAYMENT | {"payment_channel": channel, "authentication_method": method}
    twins = spark.createDataFrame([payment | {"line": 1}, payment | {"line": 2}])
    wrapped = wrap_transactions(twins.drop("line"))
    assert wrapped.select("event_id").distinct().count() == 1
    wrapped = wrap_transactions(twins, source=F.col("line")).cache()
    assert wrapped.select("event_id", "transaction.transaction_id").distinct().count() == 2
    value = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"})
    messages = wrapped.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                              F.lit("c1").alias("msg_key"), value.cast("binary").alias("payload"),
                              F.current_timestamp().alias("published_at"))
    assert [row.error_paths for row in validation.validate_messages(messages).collect()] == [[], []]


def errors_after(spark, message: str, change) -> list[str]:
    event = json.loads(message)
    change(event)
    return outputs.read_decision_events(spark.createDataFrame([(json.dumps(event),)], "value string")).first().errors
