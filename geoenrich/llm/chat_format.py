"""Chat formatting: conversations become one training string each, with a loss mask, and can be read back.

A turn is written ``<|start|>role<|message|>text<|end|>``. Adjacent turns of one role share a
block, their texts kept apart by ``<|next|>``, so nothing about the turns is lost. A text that
itself holds a control string gets a backslash inside it (``<\\|end|>``), one more than it had,
and reading takes that one away again: no text can close its own turn or open another.

Everything is Spark expressions: the turns of a conversation are collected, sorted and joined as
arrays, each in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"

# What may follow "<" or "[" in a control string: this template's own and those of other common ones.
_GUARDED = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break every control string in ``text`` with one more backslash."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _GUARDED, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _GUARDED, "$1$2")


def _literal(mark: str) -> str:
    return mark.replace("|", r"\|")


def format_conversations(turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. ``segments`` cuts
    ``formatted`` into pieces ``(text, loss)``; the loss counts only where ``loss`` is true, that
    is on the texts of ``trained_roles``, not on any mark.

    Null texts and roles count as empty. Null turns come first; equal turn numbers are ordered by
    role and text, and repeated rows are kept. Rows with a null conv_id form one conversation. An
    empty table gives an empty result.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    with_previous = sorted_turns.withColumn(
        "previous",
        F.slice(F.concat(F.array(F.lit(None).cast("string")), F.col("turns.role")), F.lit(1), F.size("turns")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column, previous: Column) -> Column:
        opening = F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE))
        mark = (
            F.when(previous.isNull(), opening)
            .when(previous == t["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(segment(mark, F.lit(False)), segment(escape(t["text"]), t["role"].isin(*trained_roles)))

    return with_previous.select(
        "conv_id",
        F.concat(
            F.flatten(F.zip_with("turns", "previous", written)), F.array(segment(F.lit(END), F.lit(False)))
        ).alias("segments"),
    ).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` that a formatted conversation holds, in order."""

    def block_turns(block: Column) -> Column:
        body = F.substring_index(block, END, 1)
        role = unescape(F.substring_index(body, MESSAGE, 1))
        texts = F.split(F.substring_index(body, MESSAGE, -1), _literal(NEXT))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, _literal(START))
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block_turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what the output says: its turns, its text under the loss mask and its length."""
    read = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
