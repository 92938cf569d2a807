"""Chat transcripts as one training text each, with Spark expressions only.

Every turn's text stands between marks; neighbouring turns of one role share a
block. Strings in a text that could pass for a mark get a backslash after
their first character, which reading takes away again, so any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ROLE_END, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

# Control strings of common chat formats: everything in <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Return conv_id, formatted and segments for every conversation of (conv_id, turn, role, text, ...).

    ``segments`` cuts the formatted text into pieces (text, loss), where loss
    marks the texts of ``learned_role``, without any marks. Turns follow one
    another by number, then role, then text, nulls first; a null role or text
    counts as empty, and repeated rows stay. Other columns are ignored; an
    empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    chats = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("at")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))

    def pieces(turn: Column, before: Column) -> Column:
        header = F.concat(F.lit(BLOCK), escape(turn["role"]), F.lit(ROLE_END))
        mark = (F.when(before.isNull(), header).when(before["role"] == turn["role"], F.lit(NEXT))
                .otherwise(F.concat(F.lit(CLOSE), header)))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss")))

    previous = F.concat(F.array(F.lit(None)), F.expr("slice(turns, 1, size(turns) - 1)"))
    end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    segments = F.concat(F.flatten(F.zip_with("turns", previous, pieces)), end)
    return chats.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    def block(text: Column) -> Column:
        parts = F.split(text, r"<\|im_sep\|>")
        return F.struct(unescape(parts[0]).alias("role"),
                        F.split(F.regexp_replace(parts[1], r"<\|im_end\|>", ""), r"<\|im_next\|>").alias("texts"))

    blocks = F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != ""), block)
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        b["texts"], lambda t: F.struct(b["role"].alias("role"), unescape(t).alias("text")))))


def learned_text(segments: Column) -> Column:
    """All text that a model is to learn, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
