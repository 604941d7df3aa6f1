"""Keyed merge of ordered loads: the result of applying loads one after another as upserts.

Applying loads L1..Ln in order to a history, each updating the keys it holds and inserting new
ones, leaves for every key the row of the latest accepted load that holds it. That final state
is computed here in one pass instead of n sequential rewrites, which is what lets a backfill of
many loads run as a single distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_key(key: Sequence[str]) -> Column:
    """Whether a column of the key is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])


def judged_loads(rows: DataFrame, key: Sequence[str], load_cols: Sequence[str]) -> DataFrame:
    """One row per load with ``refused``: whether it holds a NULL key column or two different rows for one key.

    ``rows`` must already be deduplicated.
    """
    per_key = rows.groupBy(*load_cols, *[k for k in key if k not in load_cols]).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.groupBy(*load_cols).agg(F.bool_or(null_key(key) | (F.col("_rows") > 1)).alias("refused"))


def without_refused(rows: DataFrame, judged: DataFrame, load_cols: Sequence[str]) -> DataFrame:
    """Rows of the loads that are not refused. The refused loads are broadcast: at most one row per load."""
    bad = judged.where("refused").select(*[F.col(c).alias(f"_bad_{c}") for c in load_cols])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_bad_{c}")) for c in load_cols])
    return rows.join(F.broadcast(bad), same, "left_anti")


def accepted_rows(loads: DataFrame, key: Sequence[str], load_cols: Sequence[str]) -> DataFrame:
    """Distinct rows of the loads that are not refused.

    Identical repeated rows count once; the distinct runs map-side first, so a key repeated in
    a large share of the rows is collapsed before it reaches a shuffle.
    """
    distinct = loads.distinct()
    return without_refused(distinct, judged_loads(distinct, key, load_cols), load_cols)


def latest_per_key(rows: DataFrame, key: Sequence[str], order_col: str, drop: Sequence[str] = ()) -> DataFrame:
    """For each key, the row with the greatest ``order_col``.

    ``max_by`` is a partial aggregate: each map task keeps one candidate per key before the
    shuffle, so a key present in every load costs one row per task, not one per load row.
    """
    values = [c for c in rows.columns if c not in key and c not in drop and c != order_col]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_row"))
    out = best.select(*key, *[F.col("_row")[c].alias(c) for c in values])
    ordered = [c for c in rows.columns if c not in drop and c != order_col]
    return out.select(*ordered)


def merge_loads(
    loads: DataFrame,
    key: Sequence[str],
    load_cols: Sequence[str],
    order_col: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Final keyed state after applying every load in ``order_col`` order to an empty history.

    ``load_cols`` identify a load (a refused load is refused whole); ``order_col`` orders the
    loads; ``drop`` names load-identity columns that are not part of the result.
    """
    acc = accepted_rows(loads, key, load_cols)
    return latest_per_key(acc, key, order_col, drop)
