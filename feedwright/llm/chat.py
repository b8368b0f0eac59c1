"""Format conversations as training text with a loss mask, in Spark expressions only.

Turns are collected per conversation and sorted, neighbouring turns of one role share a block, and
everything is joined to one string:

    <|turn|>user<|text|>Hello.<|more|>Are you there?<|end|><|turn|>assistant<|text|>Yes.<|end|>

Control strings inside a text get a backslash after their first character, and one more if they
have some already, so ``turns_of`` gives back every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
# What follows the first character of control strings: ours, and those of other common templates.
_CONTROL = r"(?=\||/?s>|<?/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with its ``segments`` and, joined, its ``formatted`` text.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Rows go by ``turn``,
    ties by role and text; null roles and texts are empty, and repeated rows are turns of their own.
    A segment is a struct of ``text`` and ``loss``: only texts of ``loss_role`` are under the loss,
    without any mark.
    """
    empty = F.lit("")
    rows = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def rendered(row: Column, at: Column) -> Column:
        before = F.get("rows", at - 1)["role"]
        head = F.concat(F.lit(TURN), escape(row["role"]), F.lit(TEXT))
        mark = F.when(at == 0, head).when(before == row["role"], F.lit(MORE)).otherwise(F.concat(F.lit(END), head))
        return F.array(segment(mark, F.lit(False)), segment(escape(row["text"]), row["role"] == loss_role))

    return (turns.groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.concat(F.flatten(F.transform("rows", rendered)),
                                        F.array(segment(F.lit(END), F.lit(False)))).alias("segments"))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    def marked(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"), -1)

    def block(text: Column) -> Column:
        parts = marked(F.substring(text, len(TURN) + 1, F.length(text)), TEXT)
        return F.transform(marked(parts[1], MORE), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.filter(marked(formatted, END), lambda b: b != ""), block))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of what the formatted conversations say when they are read back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (format_conversations(turns).withColumns({"turns": turns_of(F.col("formatted")), "learnt": F.array_join(learnt, "")})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
