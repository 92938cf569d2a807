"""Results are stored once, whatever is repeated or stopped midway."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.operators import outputs, validation
from riskloom.sources.tables import read_table
from riskloom.sources.writer import append_rows


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="riskloom-stored-"), name)


def test_appending_again_adds_only_missing_rows(spark):
    path = fresh("table")
    rows = spark.createDataFrame([(1, "a", "x"), (None, "b", "y")], "id int, part string, value string")
    append_rows(rows.where("id = 1"), path, ["id"], ["part"])
    for _ in range(2):
        assert sorted(append_rows(rows, path, ["id"], ["part"]).collect(), key=str) == sorted(rows.collect(), key=str)


def test_messages_are_sent_once_with_their_headers(spark, small):
    decisions, folder = read_table(spark, small, "risk_decisions"), fresh("outbox")
    letters = outputs.dead_letter_messages(validation.dead_letters(read_table(spark, small, "payment_messages")))
    everything = outputs.decision_messages(decisions).unionByName(letters)
    outputs.send(outputs.decision_messages(decisions.where("final_score > 30")), folder)  # as if stopped midway
    first = {r.outbox_id: r for r in outputs.send(everything, folder).collect()}
    again = outputs.send(everything, folder)
    assert again.count() == len(first) == everything.select("outbox_id").distinct().count()
    assert {r.topic for r in first.values()} == set(outputs.TOPIC_OF.values())
    for row in first.values():
        assert set(row.headers) == {"content-type", "event-id", "event-type", "schema-version", "outbox-id"}
        assert row.headers["outbox-id"] == row.outbox_id and row.headers["event-type"] == row.event_type
    kafka = outputs.to_kafka_rows(everything.limit(1)).first()
    assert ("content-type", b"application/json") in {(h.key, bytes(h.value)) for h in kafka.headers}


def test_a_payload_on_the_wrong_topic_is_refused(spark, small):
    messages = outputs.decision_messages(read_table(spark, small, "risk_decisions").limit(5))
    with pytest.raises(Exception, match="doesn't belong on topic"):
        outputs.send(messages.withColumn("topic", F.lit(outputs.DEAD_LETTER_TOPIC)), fresh("outbox"))
