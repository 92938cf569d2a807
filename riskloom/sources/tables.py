"""Named Parquet tables of the payment-risk store.

Every job reads its inputs through :func:`read_table`, so the folder layout
(``<root>/<name>.parquet``) lives in one place and scans stay plain Parquet
scans that Catalyst can prune and push filters into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import configure

TABLES = (
    "payment_messages",
    "payment_history",
    "risk_decisions",
    "alert_actions",
    "fraud_labels",
    "customer_profiles",
    "profile_updates",
    "device_deny_list",
    "merchant_risk",
    "telemetry",
    "offset_samples",
    "anomaly_models",
    "anomaly_trees",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from ``root``, in a session set up as the operators assume."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


class Store:
    """Lazy accessor for the tables under one folder: ``Store(spark, root).payment_history``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
