"""Chat transcripts as training text.

A conversation becomes one string of messages::

    <|im_start|>role
    text<|im_sep|>text of the next turn of the same role<|im_end|>

Adjacent turns of one role share a message; ``<|im_sep|>`` marks where one turn
ends inside it, so the turns can be read back exactly. A control string inside
a text is written with a backslash after its ``<`` (and one more for each that
is already there), so a text never closes or opens a message.

All work is done by SQL functions: turns are collected per conversation (with
partial lists before the shuffle), sorted, merged and concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Text in which ``<|`` no longer occurs; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at its line's end, so its own line breaks are spelled out.
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``trained``: the
    pieces of the output in order, with the loss mask) and ``formatted`` (their
    concatenation). Only the texts of ``trained_role`` are under the mask, no
    marks. Null roles and texts count as empty; turns with equal numbers are
    ordered by role and text, and repeated rows stay. Rows without a
    conversation id form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn"),
        _escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    role_of = lambda i: F.get("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role_of(i) != role_of(i - 1)))
    with_starts = sorted_turns.withColumn("starts", starts)

    def message(start: Column, k: Column) -> Column:
        end = F.coalesce(F.get("starts", k + 1), F.size("turns"))
        return F.struct(role_of(start).alias("role"), F.slice("turns", start + 1, end - start).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def spell(m: Column) -> Column:
        opening = F.concat(F.lit(START), m["role"], F.lit("\n"))
        body = F.transform(
            m["turns"],
            lambda t, i: F.array(
                segment(F.when(i == 0, opening).otherwise(F.lit(SEPARATOR)), F.lit(False)),
                segment(t["text"], m["role"] == F.lit(trained_role)),
            ),
        )
        return F.concat(F.flatten(body), F.array(segment(F.lit(END), F.lit(False))))

    segments = F.flatten(F.transform(F.transform("starts", message), spell))
    return with_starts.select("conv_id", segments.alias("segments")).select(
        "conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted")
    )


def read_turns(formatted: Column) -> Column:
    """The turns (array of ``role`` and ``text``) that a formatted string holds."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END))
        texts = F.split(body, r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
