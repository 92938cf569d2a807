"""A supervised fraud model: gradient-boosted trees over the model inputs of labelled payments.

Customers are split between training and testing, and time is cut, so the
reported quality is that of later payments by customers the model never saw.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import anomaly, evaluation
from riskloom.operators.models import FEATURE_SCHEMA_VERSION, TRANSFORMS
from riskloom.session import materialize
from riskloom.sources.tables import table_path
from riskloom.sources.writer import append_rows

TEST_PERCENT = 30
REPORT_SCHEMA = ("model_version string, feature_schema_version string, feature_names array<string>, "
                 "feature_transforms array<string>, fraud_share double, trees_path string, training_rows long, "
                 "test_rows long, precision double, recall double, average_precision double")


def with_split(cases: DataFrame, cutoff: str) -> DataFrame:
    """Add ``split``: training customers' payments before ``cutoff``, test customers' later ones, the rest unused."""
    tested = F.pmod(F.xxhash64("customer_id"), F.lit(100)) < TEST_PERCENT
    early = F.col("transaction_time") < F.lit(cutoff).cast("timestamp")
    return cases.withColumn("split", F.when(~tested & early, "train").when(tested & ~early, "test").otherwise("unused"))


def fit_trees(train: DataFrame, share: float, rounds: int = 20, depth: int = 4, bins: int = 256,
              seed: int = 42) -> GBTClassificationModel:
    """Boosted trees for rows with ``vector`` and ``is_fraud``, of which ``share`` are fraud.

    Both classes weigh the same in total, which also spreads the candidate
    thresholds evenly over both, however rare fraud is. Rows are put in a fixed
    order first, so that equal rows give the same model.
    """
    weight = F.when(F.col("is_fraud"), 0.5 / share).otherwise(0.5 / (1 - share))
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = train.select("transaction_id", array_to_vector("vector").alias("features"),
                        F.col("is_fraud").cast("double").alias("label"), weight.alias("weight"))
    ordered = materialize(rows.repartition(partitions, "transaction_id").sortWithinPartitions("transaction_id"))
    return GBTClassifier(weightCol="weight", maxIter=rounds, maxDepth=depth, maxBins=bins, seed=seed).fit(ordered)


def with_probability(rows: DataFrame, trees: GBTClassificationModel | None, share: float) -> DataFrame:
    """Add ``fraud_probability``; without trees it is the training rows' ``share`` of fraud."""
    if trees is None:
        return rows.withColumn("fraud_probability", F.lit(share))
    scored = trees.transform(rows.withColumn("features", array_to_vector("vector")))
    # The trees saw as much fraud as legitimate weight; this puts fraud's real share back.
    fraud, legitimate = (vector_to_array("probability")[1] * share, vector_to_array("probability")[0] * (1 - share))
    return scored.withColumn("fraud_probability", fraud / (fraud + legitimate)).select(*rows.columns, "fraud_probability")


def train_classifier(cases: DataFrame, cutoff: str, folder: str) -> DataFrame:
    """Fit on the training cases, save the model in ``folder`` and return every case with its probability.

    ``cases`` have ``transaction_id``, ``customer_id``, ``transaction_time``, ``is_fraud`` and ``vector``.
    The table ``fraud_classifiers`` in ``folder`` gets a row with the model's version, feature schema and
    quality on the test cases, where a probability of one half or more counts as a warning.
    """
    spark = cases.sparkSession
    rows = materialize(with_split(cases, cutoff))
    train = rows.where(F.col("split") == "train")
    size, fraud = train.agg(F.count(F.lit(1)), F.count_if("is_fraud")).first()
    share = fraud / size if size else 0.0
    trees = fit_trees(train, share) if 0 < fraud < size else None
    scored = materialize(with_probability(rows, trees, share).select(
        "transaction_id", "customer_id", "split", "is_fraud", "fraud_probability"))

    test = scored.where(F.col("split") == "test")
    warned = F.when(F.col("fraud_probability") >= 0.5, "warned").otherwise("passed")
    quality = evaluation.classification_metrics(test.withColumn("category", warned), positive=["warned"]).first()
    ranked = evaluation.average_precision(test.withColumnRenamed("fraud_probability", "final_score")).first()
    # The first line of the description holds a random id.
    content = trees.toDebugString.split("\n", 1)[1] if trees else "no trees"
    version = f"fraud-trees-{hashlib.sha256(f'{share} {content}'.encode()).hexdigest()[:16]}"
    path = os.path.join(folder, "fraud_trees", f"{version}-{uuid.uuid4().hex}") if trees else None
    if trees:
        trees.save(path)
    report = (version, FEATURE_SCHEMA_VERSION, anomaly.FEATURE_NAMES, TRANSFORMS, share, path, size, test.count(),
              quality["precision"], quality["recall"], ranked["average_precision"])
    append_rows(spark.createDataFrame([report], REPORT_SCHEMA), table_path(folder, "fraud_classifiers"), ["model_version"])
    return scored
