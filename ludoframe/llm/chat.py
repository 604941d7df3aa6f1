"""Training text of conversations: one string each, with markers that texts cannot forge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"

#: What follows the opening ``<`` or ``[`` of this template's markers and of other common control strings.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>|/SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, next to any backslashes it already has there."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _CONTROL, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``: take one backslash out of every escaped control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``segments`` and their concatenation ``formatted``.

    Turns are ordered by number, then role and text; NULL comes first, and a NULL role or text counts
    as empty. Neighbouring turns of one role share a header, and a marker keeps them apart inside, so
    ``read_turns`` restores every turn. A segment is a piece of text with ``loss``, true for exactly
    the texts of the role to ``learn``. Repeated rows are turns of their own.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conv_col).alias("conv")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        same = (i > 0) & turn["role"].eqNullSafe(F.get("turns", i - 1)["role"])
        header = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(turn["role"]), F.lit(BODY))
        return F.array(
            F.struct(F.when(same, MORE).otherwise(header).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learn).alias("loss")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = sorted_turns.select("conv", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
    return segments.select(F.col("conv").alias(conv_col), "segments", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of ``role`` and ``text``."""

    def cut(text: Column, marker: str) -> Column:
        return F.split(text, marker.replace("|", r"\|"), -1)

    def texts(block: Column) -> Column:
        halves = cut(block, BODY)
        return F.transform(cut(F.get(halves, F.lit(1)), MORE), lambda t: F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(cut(formatted, END), lambda b: F.startswith(b, F.lit(TURN)))
    return F.flatten(F.transform(blocks, lambda b: texts(F.substr(b, F.lit(len(TURN) + 1)))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the formatted text and the loss mask give back.

    Per conversation: the number of turns, a digest of role and text of each, the characters and
    digest of all text to learn, and the length of the formatted text.
    """
    out = format_conversations(turns)
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    back = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
