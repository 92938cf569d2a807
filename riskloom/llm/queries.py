"""One function (spark, folder of tables) for each corpus job, over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_tokens import decode, encode
from riskloom.llm.chat_format import format_chats, learned_text, read_chats
from riskloom.llm.language import fit_network, predict_languages
from riskloom.llm.lexical_search import rank_documents
from riskloom.llm.line_chunks import remove_shared_passages
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.packing import pack_documents
from riskloom.llm.page_text import extract_article_text
from riskloom.llm.quality import judge_quality
from riskloom.llm.secret_scan import find_secrets
from riskloom.llm.toxicity import score_toxicity
from riskloom.llm.vector_links import link_vectors
from riskloom.llm.word_runs import find_word_runs
from riskloom.sources.tables import read_table


def _fold(parts: int) -> Column:
    """A stable number below ``parts`` for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that never saw the quarter held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    network = fit_network(docs.filter(_fold(4) != 2))
    return predict_languages(docs.drop("lang"), network).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """How many near duplicates every embedding has, and the group that it belongs to."""
    return link_vectors(read_table(spark, root, "embeddings"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document has secrets, and how many of the three basic kinds."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, judged by labelled documents outside the fifth held out."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").filter(_fold(5) != 0)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "evidence")


def formatted_chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of all conversations and of what a model learns from them, read back from their training texts."""
    chats = format_chats(turns).select("conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"),
                                       learned_text(F.col("segments")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and which one stays."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def document_byte_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    there_and_back = decode(encode(read_table(spark, root, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return there_and_back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                 F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                                 F.sha2("bytes", 256).alias("decoded_sha256"))


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has already."""
    return remove_shared_passages(read_table(spark, root, "documents").select("doc_id", "text"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), _tokenizer_file(tokenizer_dir, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_table(spark, root, "documents"))


def word_run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, and digests of all its runs and of the text without repeats."""
    found = find_word_runs(docs)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # Runs are in order, so the first one stays where two repeat equally often.
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are closest in words to each benchmark item, which may leak it into training."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page as plain text."""
    return extract_article_text(read_table(spark, root, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
