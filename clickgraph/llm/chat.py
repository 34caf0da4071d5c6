"""Rebuild conversations from their event logs and format them for training.

An event log holds what a chat service recorded: text that was streamed in
pieces (``delta``), replaced by its author (``edit``) or generated again
(``regenerate``). Folding the events of a message in sequence gives its final
text. A conversation is then rendered with turn marks:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text, of this template and of other common ones, get
a backslash after their first character, so no reader takes them for marks;
``parse_chat`` undoes that exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"(<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\]))"
ESCAPED = r"(<(?=\\\||\\/?s>|\\</?SYS>>)|\[(?=\\/?INST\]))\\"
ROLE_BREAK = r"<\n>"  # literal backslash and n: a line break inside a role


def escape_text(text: Column) -> Column:
    """Break up control strings. Backslashes are doubled, so a single one marks a break."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescape_text(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, ESCAPED, "$1"), F.lit("\\\\"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id, message, role, text`` from ``conv_id, message, seq, kind, role, text``.

    ``delta`` appends its text; ``edit`` and ``regenerate`` drop what the
    message held before. Other kinds count as ``delta``, null text as empty.
    The role is the last one given. Events with the same sequence number apply
    in order of kind, role and text.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("kind").isin("edit", "regenerate"), F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text")))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"), F.max(restart).alias("restart")
    )
    live = F.filter("log", lambda e: F.col("restart").isNull() | (e >= F.col("restart")))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.select(
        "conv_id",
        "message",
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def format_conversations(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and its ``segments``.

    The segments, joined, are the formatted text; ``loss`` is true for those a
    model learns from, the texts of ``learn_role``. Messages come in order of
    ``message``. Null roles and texts count as empty; a null ``conv_id`` is a
    conversation of its own.
    """
    role = F.replace(escape_text(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(ROLE_BREAK))
    turn = F.struct(
        "message",
        F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
        escape_text(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("loss"),
    )
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), t["loss"].alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return (
        messages.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", segments.alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def parse_chat(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape_text(F.replace(F.replace(role(p), F.lit(START), F.lit("")), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape_text(F.substr(p, F.length(role(p)) + 2)).alias("text"),
        ),
    )


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape_text(s["text"])), "")
