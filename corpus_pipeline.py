"""Preparing a document table for training a language model, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps; ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import UNDETERMINED, fit_network, predict_languages
from riskloom.llm.line_chunks import remove_shared_passages
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.packing import pack_documents
from riskloom.llm.secret_scan import find_secrets
from riskloom.session import configure, scratch_path
from riskloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Name the language of documents that lack it; drop those without a letter, whose language can't be told.

    Where no document names its language, none can be told, and all stay. Repeated rows stay.
    """
    configure(spark)
    network = fit_network(docs)
    if network is None:
        return docs.select(COLUMNS)
    predicted = predict_languages(docs, network)
    named = predicted.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.filter(F.col("lang_pred") != UNDETERMINED).select(COLUMNS)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that an earlier document has; drop documents of which nothing is left.

    Null texts and null ids stay as they are; repeated rows lose the same passages.
    """
    configure(spark)
    cleaned = remove_shared_passages(docs).filter("size(removed) = 0 OR text != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of the rows that repeat it.

    Rows without an id can't be told apart and all stay.
    """
    configure(spark)
    kept = near_duplicate_groups(docs).filter("kept").select("doc_id")
    one_each = docs.select(COLUMNS).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(docs.select(COLUMNS).filter("doc_id IS NULL"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mark; null texts and repeated rows stay as they are."""
    configure(spark)
    return find_secrets(docs, mark="[secret]").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut and join the documents into training sequences; a null text is an empty document."""
    configure(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("shared passages", drop_shared_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables and return the last one's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
