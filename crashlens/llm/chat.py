"""Chat training examples: one per assistant reply, with all earlier turns as context.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Texts and roles may hold
anything: every ``<|`` in them gets a backslash before its bar (``<\\|``), and one that
already looks so gets one more, so that no marker can be forged and the original
comes back by taking one backslash away. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Training examples: conv_id, example (from 1), text, loss_start, loss_length.

    ``conversations`` has one row per turn: conv_id, turn, role, text; other
    columns are ignored. The loss covers ``loss_length`` characters from
    ``loss_start`` (from 0): the text of the example's last turn, an assistant
    reply. Turns after the last reply would be in no example; such a
    conversation gets one more, whole and with an empty loss. Null texts
    and roles count as empty. Rows of one turn number are ordered by role, then text,
    and repeated rows stay. The turns of one conversation come together in
    one task, as they do in its last example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    talks = talks.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), escaped(t.text).alias("text"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escaped(t.role), F.lit(TEXT), t.text, F.lit(END)))
    talks = talks.select("conv_id", "turns", written.alias("written"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda i: (F.element_at("turns", i).role == TRAINED_ROLE) | (i == F.size("turns")))
    rows = talks.select("conv_id", "turns", "written", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    text = F.array_join(F.slice("written", 1, F.col("end")), "")
    rows = rows.select("conv_id", (F.col("example") + 1).alias("example"), text.alias("text"),
                       F.when(last.role == TRAINED_ROLE, F.length(last.text)).otherwise(0).alias("loss_length"))
    return rows.select("conv_id", "example", "text", (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length")


def examples_read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say: conv_id, n_turns, turns_sha256, loss_chars,
    loss_sha256, formatted_chars.

    The turns are parsed from the last example, which holds them all.
    turns_sha256 digests role, line feed, text and line feed of each turn;
    loss_sha256 digests the trained texts in order; formatted_chars is the length of
    all examples.
    """
    trained = unescaped(F.expr("substring(text, loss_start + 1, loss_length)"))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))), lambda x: x.text), "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = F.transform(F.filter(F.split("whole", r"<\|turn\|>"), lambda t: t != ""), lambda t: F.concat(
        unescaped(F.substring_index(t, TEXT, 1)), F.lit("\n"),
        unescaped(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)), F.lit("\n")))
    return talks.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
