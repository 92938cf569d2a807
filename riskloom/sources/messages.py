"""Readers for the raw topic, JSON-lines inputs and bare transactions.

``read_payment_messages`` reads topic records with a fixed schema from a
folder of Parquet files with Kafka's columns; ``kafka_messages`` reads the
same columns from a Kafka topic (batch or stream) when the Kafka connector is
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.columns import strip_ws
from riskloom.sources.tables import table_path

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("published_at", T.TimestampType()),
])


def read_payment_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per source position with the payload bytes and their UTF-8 text (null if invalid)."""
    raw = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, "payment_messages"))
    return (raw.dropDuplicates(["topic", "partition", "offset"])
            .select("topic", "partition", "offset", "msg_key", "payload",
                    F.try_validate_utf8(F.col("payload").cast("string")).alias("payload_text"),
                    "published_at"))


def kafka_messages(spark: SparkSession, servers: str, topic: str, stream: bool = False,
                   starting_offsets: str = "earliest") -> DataFrame:
    """Topic records from Kafka in the same shape as the stored topic table.

    Reads from the earliest offset by default; a streaming read commits its
    progress in the query checkpoint, so a restart resumes where it stopped.
    """
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("msg_key"),
                      F.col("value").alias("payload"), F.col("timestamp").alias("published_at"))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines records with a fixed schema. Blank lines are skipped; a line that
    is not a JSON object fails the job."""
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("value")).startswith("OBJECT"), F.lit(False))
    checked = lines.withColumn("_ok", F.when(is_object, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("JSON-lines record is not an object: "), F.substring("value", 1, 80)))))
    parsed = checked.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("r"), "_ok")
    return parsed.where("_ok").select("r.*")


def features_from_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Feature rows given bare or nested under ``features``."""
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    nested = F.get_json_object("value", "$.features")
    text = F.when(nested.isNotNull() & nested.startswith("{"), nested).otherwise(F.col("value"))
    return lines.select(F.from_json(text, schema, {"mode": "FAILFAST"}).alias("r")).select("r.*")


def wrap_transactions(transactions: DataFrame, as_of=None, source: Column | None = None) -> DataFrame:
    """Bare transactions wrapped in the event envelope.

    The event id is ``EVT-`` plus a hash of the transaction's content, so a
    retried task produces the same id; an absent transaction id is filled the
    same way with ``TXN-``, and an absent time with ``as_of`` (default: the
    time the row was recorded, else the current timestamp). Equal payments
    without an id need ``source``, such as their line number, to count as two.
    Merchant name, payment channel, device trust, IP address and authentication
    method are passed on if the transactions have them.
    """
    given = set(transactions.columns)
    content = F.sha2(F.concat_ws("|", F.to_json(F.struct(*sorted(given))),
                                 F.lit("") if source is None else source.cast("string")), 256)
    when = F.col("transaction_time") if "transaction_time" in given else F.lit(None)
    fallback = (F.lit(as_of).cast("timestamp") if as_of is not None
                else F.col("recorded_at") if "recorded_at" in given else F.current_timestamp())
    txn_id = F.col("transaction_id") if "transaction_id" in given else F.lit(None)
    txn_id = F.when(F.coalesce(F.length(strip_ws(txn_id)), F.lit(0)) > 0, txn_id).otherwise(
        F.concat(F.lit("TXN-"), F.substring(content, 1, 24)))

    def passed(**fields: str) -> list[Column]:
        """Those of the fields, named as in the event, that the transactions have."""
        return [F.col(column).alias(field) for field, column in fields.items() if column in given]

    t = transactions.withColumn("_tx_time", F.coalesce(when.cast("timestamp"), fallback))
    return t.select(
        F.concat(F.lit("EVT-"), F.substring(content, 1, 24)).alias("event_id"),
        F.lit("transaction.created").alias("event_type"), F.lit("1.0").alias("schema_version"),
        F.col("_tx_time").alias("event_time"),
        F.struct(txn_id.alias("transaction_id"), "customer_id", "account_id", "amount_minor", "currency",
                 F.struct(*passed(merchant_id="merchant_id", name="merchant_name", category="merchant_category"))
                 .alias("merchant"),
                 *passed(payment_channel="payment_channel"),
                 F.struct(*passed(device_id="device_id", trust_status="trust_status")).alias("device"),
                 *passed(ip_address="ip_address"),
                 F.struct(F.col("region").alias("city"), "country", "latitude", "longitude").alias("location"),
                 F.struct(*passed(method="authentication_method", result="authentication_result"),
                          "failed_attempts_last_10m").alias("authentication"),
                 F.col("_tx_time").alias("transaction_time")).alias("transaction"))
