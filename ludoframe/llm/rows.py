"""Numbers for rows: their places within groups of any size, and ids where the given ones are no keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoframe.session import WorkTables


def numbered(work: WorkTables, rows: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, from 0 on, in their group and ``of``, the group's size.

    ``order`` starts with the columns of ``group``; NULL comes first, and NULLs form a group. One sort
    by ranges spreads a large group over many tasks. Where each task's share of a group begins
    follows from one count per task and group, so no task has to see a whole group.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    table = work.write(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered")
    task, key = F.shiftright("row", 33), F.struct(F.lit(0), *group)
    shares = table.groupBy(key.alias("in_group"), task.alias("task")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("in_group")
    before = F.sum("rows").over(whole.orderBy("task")) - F.col("rows")
    shares = shares.select("in_group", "task", (before - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("of"))
    placed = table.join(shares, (key == F.col("in_group")) & (task == F.col("task")))
    return placed.select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "of")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added as long as ``df`` has such a column."""
    while name in df.columns:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, into: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a whole number in ``into`` that only equal rows share.

    That is the row's id where no other row has it. Rows with a repeated or missing id get a negative
    number from a hash of all their columns, so that reading the rows again gives the same numbers.
    """
    own = F.col(id_col).cast("long")
    shared = docs.groupBy(own.alias("id")).count().where("count > 1 OR id IS NULL").select("id")
    if shared.isEmpty():
        return docs.withColumn(into, own)
    known = shared.select(F.col("id").alias("_shared"), F.lit(True).alias("_is_shared"))
    found = docs.join(known, own.eqNullSafe(F.col("_shared")), "left")
    content = F.xxhash64(*docs.columns).bitwiseOR(F.lit(-(1 << 63)))
    return found.select(*docs.columns, F.when(F.col("_is_shared"), content).otherwise(own).alias(into))
