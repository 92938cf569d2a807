"""Output events: scored decisions and alerts, as compact JSON keyed by customer.

Messages are deterministic functions of the decision row (sorted keys, fixed
timestamp format, nulls kept), so a retried task or a replayed batch emits
byte-equal values under the same id and a downstream consumer can drop
repeats by id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.decisions import action_for, broken_invariants
from riskloom.sources.writer import append_batch, append_rows, exists

SCORED_TOPIC = "transactions.scored"
ALERT_TOPIC = "fraud.alerts"
SCORED_EVENT_TYPE = "transaction.scored"
ALERT_EVENT_TYPE = "fraud.alert.created"
DEAD_LETTER_TOPIC = "transactions.dead-letter"
DEAD_LETTER_EVENT_TYPE = "transaction.validation_failed"
TOPIC_OF = {SCORED_EVENT_TYPE: SCORED_TOPIC, ALERT_EVENT_TYPE: ALERT_TOPIC, DEAD_LETTER_EVENT_TYPE: DEAD_LETTER_TOPIC}
SCHEMA_VERSION = "1.0"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

RISK_FIELDS = [
    "anomaly_contribution", "anomaly_deviations", "anomaly_inference_time_ms", "anomaly_level",
    "category", "decision_policy_version", "explanation", "final_score", "model_version",
    "override_applied", "processing_latency_ms", "recommended_action", "rules_contribution",
    "ruleset_version", "score_category", "score_override_action", "score_policy_version",
    "triggered_rules", "uncapped_score",
]


def _sorted_struct(fields: dict[str, Column]) -> Column:
    return F.struct(*[fields[k].alias(k) for k in sorted(fields)])


def scored_event_struct(decisions: DataFrame) -> Column:
    risk = {name: F.col(name) for name in RISK_FIELDS if name != "category"}
    risk["category"] = F.col("effective_category")
    risk["triggered_rules"] = F.transform(
        F.col("triggered_rules"),
        lambda h: F.struct(h["points"].alias("points"), h["reason"].alias("reason"),
                           h["rule_id"].alias("rule_id")))
    return _sorted_struct({
        "correlation_id": F.col("input_event_id"),
        "customer_id": F.col("customer_id"),
        "event_id": F.concat(F.lit("SCORED-"), F.col("input_event_id")),
        "event_time": F.col("processed_at"),
        "event_type": F.lit(SCORED_EVENT_TYPE),
        "risk": _sorted_struct(risk),
        "schema_version": F.lit(SCHEMA_VERSION),
        "transaction_id": F.col("transaction_id"),
    })


def publish_scored_events(decisions: DataFrame) -> DataFrame:
    """One ``SCORED-<event_id>`` message per decision for the scored topic."""
    return decisions.select(
        F.concat(F.lit("SCORED-"), F.col("input_event_id")).alias("out_event_id"),
        F.lit(SCORED_TOPIC).alias("topic"),
        F.col("customer_id").alias("msg_key"),
        F.to_json(scored_event_struct(decisions), JSON_OPTIONS).alias("value"),
    )


def alerts_of(decisions: DataFrame) -> DataFrame:
    """Open alerts: one per decision whose effective category is medium or high."""
    return decisions.where(F.col("effective_category").isin("medium", "high")).select(
        F.concat(F.lit("ALERT-"), F.col("input_event_id")).alias("alert_id"),
        "record_id", "input_event_id", "transaction_id", "customer_id", "final_score",
        "effective_category", "recommended_action", F.lit("open").alias("status"), "created_at",
        "processed_at",
    )


def publish_alert_events(decisions: DataFrame) -> DataFrame:
    """Alert messages for the alert topic, one per medium or high decision."""
    alerts = alerts_of(decisions)
    value = _sorted_struct({
        "alert_id": F.col("alert_id"),
        "category": F.col("effective_category"),
        "correlation_id": F.col("input_event_id"),
        "customer_id": F.col("customer_id"),
        "event_id": F.col("alert_id"),
        "event_time": F.col("processed_at"),
        "event_type": F.lit(ALERT_EVENT_TYPE),
        "final_score": F.col("final_score"),
        "recommended_action": F.col("recommended_action"),
        "schema_version": F.lit(SCHEMA_VERSION),
        "status": F.col("status"),
        "transaction_id": F.col("transaction_id"),
    })
    return alerts.select(
        "alert_id", F.lit(ALERT_TOPIC).alias("topic"), F.col("customer_id").alias("msg_key"),
        "transaction_id", "final_score", "effective_category", "recommended_action", "status",
        "created_at", F.to_json(value, JSON_OPTIONS).alias("value"))


def _message(event_id: Column, outbox_id: Column, topic: str, event_type: str, key: Column, value: Column) -> list[Column]:
    headers = {"content-type": F.lit("application/json"), "event-id": event_id, "event-type": F.lit(event_type),
               "schema-version": F.lit(SCHEMA_VERSION), "outbox-id": outbox_id}
    return [outbox_id.alias("outbox_id"), F.lit(topic).alias("topic"), key.alias("msg_key"),
            F.lit(event_type).alias("event_type"),
            F.create_map(*[part for name, held in headers.items() for part in (F.lit(name), held)]).alias("headers"),
            value.alias("value")]


def decision_messages(decisions: DataFrame) -> DataFrame:
    """The scored message of every decision and the alert message of every medium or high one, with headers."""
    scored, alerts = publish_scored_events(decisions), publish_alert_events(decisions)
    outbox = F.lit("OUTBOX-")
    return scored.select(*_message(F.col("out_event_id"), F.concat(outbox, "out_event_id"), SCORED_TOPIC,
                                   SCORED_EVENT_TYPE, F.col("msg_key"), F.col("value"))).unionByName(
        alerts.select(*_message(F.col("alert_id"), F.concat(outbox, "alert_id"), ALERT_TOPIC,
                                ALERT_EVENT_TYPE, F.col("msg_key"), F.col("value"))))


def dead_letter_messages(dead_letters: DataFrame) -> DataFrame:
    """One message per dead letter, named after its source position so that every run gives the same id."""
    source = F.concat_ws(":", F.lit("source"), "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    event_id = F.concat(F.lit("DEAD-"), source)
    value = _sorted_struct({
        "event_id": event_id, "event_time": F.col("published_at"), "event_type": F.lit(DEAD_LETTER_EVENT_TYPE),
        "schema_version": F.lit(SCHEMA_VERSION),
        **{name: F.col(name) for name in ("error_paths", "original_event_id", "original_payload",
                                          "original_payload_encoding", "topic", "partition", "offset")}})
    key = F.when(F.col("original_event_id") != "", F.col("original_event_id")).otherwise(source)
    return dead_letters.select(*_message(event_id, F.concat(F.lit("OUTBOX-"), source), DEAD_LETTER_TOPIC,
                                         DEAD_LETTER_EVENT_TYPE, key, F.to_json(value, JSON_OPTIONS)))


def checked_messages(messages: DataFrame) -> DataFrame:
    """The same messages; one whose payload is of a type that doesn't belong on its topic fails the job."""
    payload_type = F.get_json_object("value", "$.event_type")
    belongs = F.lit(False)
    for event_type, topic in TOPIC_OF.items():
        belongs = belongs | ((F.col("topic") == topic) & (payload_type == event_type))
    fits = F.coalesce(belongs & (payload_type == F.col("event_type")), F.lit(False))
    refused = F.raise_error(F.concat_ws(" ", F.lit("payload type doesn't belong on topic"), "topic", "outbox_id"))
    return messages.withColumn("value", F.when(fits, F.col("value")).otherwise(refused.cast("string")))


def send(messages: DataFrame, folder: str) -> DataFrame:
    """Write messages to one folder per topic, each outbox id once however often this runs; return all that were sent.

    The stored messages are the record of what was sent, so no stop can fall between sending and recording.
    """
    return append_rows(checked_messages(messages.dropDuplicates(["outbox_id"])), folder, ["outbox_id"], ["topic"])


def unsent(outbox: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """The stored messages that have no receipt yet."""
    return outbox if receipts is None else outbox.join(receipts.select("outbox_id"), "outbox_id", "left_anti")


def deliver(messages: DataFrame, folder: str, batch_id: int, write: Callable[[DataFrame], None]) -> None:
    """Store a micro-batch's messages, hand those without a receipt to ``write``, then store their receipts.

    A batch that stops midway and runs again reads its stored messages and sends the rest of them. What it had
    sent when it stopped before the receipts were stored goes out again under the same outbox id; a ``write``
    that adds to a table by that id, or consumers that do, take it once.
    """
    spark, outbox, receipts = messages.sparkSession, f"{folder}/outbox", f"{folder}/receipts"
    append_batch(checked_messages(messages.dropDuplicates(["outbox_id"])), outbox, batch_id, ["outbox_id"])
    stored = spark.read.schema(messages.schema).parquet(f"{outbox}/batch={batch_id}")
    known = f"{receipts}/batch={batch_id}"
    rest = unsent(stored, spark.read.parquet(known) if exists(spark, known) else None)
    write(rest)
    sent = rest.select("outbox_id", F.col("headers")["event-id"].alias("output_id"), "topic")
    append_batch(sent, receipts, batch_id, ["outbox_id"])


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Messages in the columns that Spark's Kafka sink takes."""
    headers = F.transform(F.map_entries("headers"), lambda h: F.struct(h["key"].alias("key"), h["value"].cast("binary").alias("value")))
    return checked_messages(messages).select("topic", F.col("msg_key").alias("key"), "value", headers.alias("headers"))


ZONED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9]{2}:[0-9]{2})$"
SCORED_KEYS = ["correlation_id", "customer_id", "event_id", "event_time", "event_type", "risk",
               "schema_version", "transaction_id"]
ALERT_KEYS = ["alert_id", "category", "correlation_id", "customer_id", "event_id", "event_time",
              "event_type", "final_score", "recommended_action", "schema_version", "status",
              "transaction_id"]


RULE_KEYS = ["points", "reason", "rule_id"]
RISK_SCHEMA = ("risk struct<rules_contribution int, anomaly_contribution int, uncapped_score int, final_score int, "
               "score_category string, category string, recommended_action string, override_applied boolean, "
               "score_override_action string>")
#: The invariants of a decision that a message shows.
MESSAGE_CHECKS = ["rules_range", "anomaly_range", "uncapped_sum", "final_cap", "score_category", "category", "action",
                  "override_flag"]


def read_decision_events(feed: DataFrame, value: str = "value") -> DataFrame:
    """Split a mixed feed of scored and alert messages into typed rows.

    Unknown keys at any level, event times without a zone, scores and
    categories that contradict each other, and alerts for low risks make a
    message invalid (``errors`` lists why); nothing is dropped.
    """
    doc = F.try_parse_json(F.col(value))
    top = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
    risk_keys = F.map_keys(F.try_variant_get(doc, "$.risk", "map<string,variant>"))
    etype = F.try_variant_get(doc, "$.event_type", "string")
    allowed = F.when(etype == SCORED_EVENT_TYPE, F.array(*[F.lit(k) for k in SCORED_KEYS])).otherwise(
        F.array(*[F.lit(k) for k in ALERT_KEYS]))
    unknown = F.array_except(F.coalesce(top, F.array().cast("array<string>")), allowed)
    unknown_risk = F.when(etype == SCORED_EVENT_TYPE, F.array_except(
        F.coalesce(risk_keys, F.array().cast("array<string>")), F.array(*[F.lit(k) for k in RISK_FIELDS])))
    rule_keys = F.array_distinct(F.flatten(F.transform(
        F.try_variant_get(doc, "$.risk.triggered_rules", "array<map<string,variant>>"), F.map_keys)))
    unknown_rule = F.array_except(rule_keys, F.array(*[F.lit(k) for k in RULE_KEYS]))
    risk = F.from_json(value, RISK_SCHEMA)["risk"]
    broken = F.when(etype == SCORED_EVENT_TYPE, broken_invariants(
        lambda name: (F.array().cast("array<struct<points: int>>") if name == "triggered_rules"
                      else risk["category" if name == "effective_category" else name]), checks=MESSAGE_CHECKS))
    alert_category = F.try_variant_get(doc, "$.category", "string")
    unfounded = (etype == ALERT_EVENT_TYPE) & ~F.coalesce(
        alert_category.isin("medium", "high")
        & (F.try_variant_get(doc, "$.recommended_action", "string") == action_for(alert_category)), F.lit(False))
    event_time = F.try_variant_get(doc, "$.event_time", "string")
    errors = F.array_compact(F.array(
        F.when(doc.isNull(), F.lit("$")),
        F.when(~etype.isin(SCORED_EVENT_TYPE, ALERT_EVENT_TYPE) | etype.isNull(), F.lit("event_type")),
        F.when(~F.coalesce(event_time.rlike(ZONED_TIME), F.lit(False)), F.lit("event_time")),
        F.when(unfounded, F.lit("category")),
    ))
    errors = F.array_distinct(F.concat(
        errors, F.transform(unknown, lambda k: k),
        *[F.coalesce(F.transform(found, lambda k: F.concat(F.lit(prefix), k)), F.array().cast("array<string>"))
          for found, prefix in ((unknown_risk, "risk."), (unknown_rule, "risk.triggered_rules."), (broken, "risk: "))]))
    return feed.select(
        "*",
        etype.alias("event_type"),
        F.try_variant_get(doc, "$.event_id", "string").alias("event_id"),
        F.try_to_timestamp(event_time).alias("event_time"),
        F.try_variant_get(doc, "$.transaction_id", "string").alias("transaction_id"),
        F.try_variant_get(doc, "$.customer_id", "string").alias("customer_id"),
        F.coalesce(F.try_variant_get(doc, "$.risk.final_score", "int"),
                   F.try_variant_get(doc, "$.final_score", "int")).alias("final_score"),
        F.coalesce(F.try_variant_get(doc, "$.risk.category", "string"),
                   F.try_variant_get(doc, "$.category", "string")).alias("category"),
        F.coalesce(F.try_variant_get(doc, "$.risk.recommended_action", "string"),
                   F.try_variant_get(doc, "$.recommended_action", "string")).alias("recommended_action"),
        F.try_variant_get(doc, "$.alert_id", "string").alias("alert_id"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("is_valid"),
    )

