"""Link bridges: many-to-many rows from items to their typed links, from packed stage lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.functions.lists import unpacked
from ludoframe.preset import DENIED_LABELS, LINK_KINDS, NA_TOKEN, SEP
from ludoframe.sources.stage import by_item


def link_pairs(stage: DataFrame, kind: str, keep: Sequence[str] = (), sep: str = SEP) -> DataFrame:
    """``(keep..., date, game_id, id, label)`` per positional pair of the kind's packed lists.

    Exploding the zipped pairs is linear in the list lengths; pairing by offset with a
    lateral cross join would build the full product of the two lists first.
    """
    ids, labels = f"boardgame_{kind}_id", f"boardgame_{kind}"
    packed = by_item(stage.select(*keep, F.to_date("date").alias("date"), "game_id", ids, labels))
    return unpacked(packed, ids, labels, ("id", "label"), sep)


def bridge(
    stage: DataFrame,
    kind: str,
    denied_labels: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    na_token: str = NA_TOKEN,
) -> DataFrame:
    """Distinct ``(date, game_id, <kind>_id, <kind>)`` rows of one link kind.

    Denied labels and the empty-list id are dropped before the id is read as an integer, and
    the NULL-if guard inside the cast keeps the cast safe whatever order the filter runs in.
    The rows move while they are packed, so the distinct needs no shuffle of its own.
    """
    denied_labels = DENIED_LABELS[kind] if denied_labels is None else denied_labels
    pairs = link_pairs(stage, kind, keep)
    kept = pairs.where(~F.col("label").isin(list(denied_labels)) & (F.col("id") != F.lit(na_token)))
    out = kept.select(
        *[F.col(k) for k in keep],
        "date",
        "game_id",
        F.nullif(F.col("id"), F.lit(na_token)).cast("long").alias(f"{kind}_id"),
        F.col("label").alias(kind),
    )
    return out.distinct()


def bridges(stage: DataFrame, kinds: Sequence[str] = LINK_KINDS, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """All bridges of ``kinds`` from one stage frame."""
    return {k: bridge(stage, k, keep=keep) for k in kinds}


def bridges_long(
    stage: DataFrame,
    kinds: Sequence[str] = LINK_KINDS,
    keep: Sequence[str] = (),
    denied: dict[str, Sequence[str]] | None = None,
    na_token: str = NA_TOKEN,
    sep: str = SEP,
) -> DataFrame:
    """All bridges in one frame: ``(keep..., kind, date, game_id, link_id, label)``.

    One scan of the stage feeds every kind: the rows move packed to the task of their date and item, where the
    kinds' lists become rows, are unpacked alike and deduplicated.
    """
    denied = denied or DENIED_LABELS
    by_kind = [F.struct(F.lit(k).alias("kind"), F.col(f"boardgame_{k}_id").alias("ids"), F.col(f"boardgame_{k}").alias("labels")) for k in kinds]
    lists = [f"boardgame_{k}{part}" for k in kinds for part in ("_id", "")]
    packed = by_item(stage.select(*keep, F.to_date("date").alias("date"), "game_id", *lists))
    rows = unpacked(packed.select(*keep, "date", "game_id", F.inline(F.array(*by_kind))), "ids", "labels", ("id", "label"), sep)
    is_denied = reduce(
        lambda a, b: a | b,
        [(F.col("kind") == F.lit(k)) & F.col("label").isin(list(denied[k])) for k in kinds],
    )
    kept = rows.where(~is_denied & (F.col("id") != F.lit(na_token)))
    return kept.select(
        *[F.col(c) for c in keep],
        "kind",
        "date",
        "game_id",
        F.nullif(F.col("id"), F.lit(na_token)).cast("long").alias("link_id"),
        "label",
    ).distinct()
