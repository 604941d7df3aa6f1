"""Building blocks of the data-quality reports: many row rules in one aggregation, and labels per id."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_label_per_id(df: DataFrame, id_col: str, label_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Ids carrying more than one distinct label, NULL counting as a label, with ``label_count``."""
    pairs = df.select(*within, id_col, label_col).distinct()
    return pairs.groupBy(*within, id_col).agg(F.count(F.lit(1)).alias("label_count")).where(F.col("label_count") > 1)


def count_if_columns(df: DataFrame, group: Sequence[str], tests: dict[str, Column]) -> DataFrame:
    """One aggregation counting, per group, the rows passing each named test.

    Returns ``(group..., name, failures)`` rows for tests with at least one hit. All tests of a
    table share one scan and one shuffle of the (small) per-group partial counts.
    """
    aggs = [F.count_if(t).cast("long").alias(f"_t{i}") for i, t in enumerate(tests.values())]
    wide = df.groupBy(*group).agg(*aggs)
    names = list(tests)
    stacked = [
        F.struct(F.lit(n).alias("name"), F.col(f"_t{i}").alias("failures")) for i, n in enumerate(names)
    ]
    long = wide.select(*group, F.inline(F.array(*stacked)))
    return long.where(F.col("failures") > 0)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
