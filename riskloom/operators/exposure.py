"""What is paid with a device after fraud on it is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.features import device_deny_status


def device_fraud_exposure(cases: DataFrame, history: DataFrame, decisions: DataFrame,
                          deny_list: DataFrame) -> DataFrame:
    """Every device with a fraud case, and all payments made with it after the first one.

    ``cases`` are labelled payments (``evaluation.decided_cases``). ``deny_listed``
    is the device's status at its latest payment. Payments are summed per device
    and customer before they meet per device, so a device with very many of them
    arrives as partial sums.
    """
    labelled = cases.select("transaction_id", "is_fraud").join(
        history.select("transaction_id", "device_id", "transaction_time"), "transaction_id")
    devices = labelled.groupBy("device_id").agg(
        F.count_if("is_fraud").alias("fraud_cases"), F.count_if(~F.col("is_fraud")).alias("legitimate_cases"),
        F.min(F.when(F.col("is_fraud"), F.col("transaction_time"))).alias("first_fraud_at")).where("fraud_cases > 0")
    approved = (decisions.where(F.col("recommended_action") == "approve")
                .select("transaction_id", F.lit(True).alias("_approved")).distinct())
    payments = (history.select("transaction_id", "device_id", "customer_id", "amount_minor", "transaction_time")
                .join(devices, "device_id").join(approved, "transaction_id", "left"))
    later = F.col("transaction_time") > F.col("first_fraud_at")
    by_customer = payments.groupBy(*devices.columns, "customer_id").agg(
        F.max("transaction_time").alias("transaction_time"), F.count_if(later).alias("_payments"),
        F.sum(F.when(later, F.col("amount_minor").cast("decimal(38,0)"))).alias("_amount"),
        F.count_if(later & F.col("_approved")).alias("_approved"))
    exposed = by_customer.groupBy(*devices.columns).agg(
        F.max("transaction_time").alias("transaction_time"), F.sum("_payments").alias("later_payments"),
        F.count_if(F.col("_payments") > 0).alias("later_customers"),
        F.coalesce(F.sum("_amount"), F.lit(0)).cast("decimal(38,0)").alias("later_amount_minor"),
        F.sum("_approved").alias("later_approved"))
    return device_deny_status(exposed.withColumn("device_first_seen_known", F.lit(True)), deny_list).select(
        *devices.columns, "later_payments", "later_customers", "later_amount_minor", "later_approved",
        F.col("device_deny_listed").alias("deny_listed"))
