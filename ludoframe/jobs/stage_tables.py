"""The day's stages as stored tables: one partition per date, holding the date's latest load only."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ludoframe import catalog
from ludoframe.schemas import ITEM_STAGE, POLL_STAGE
from ludoframe.session import scratch_path
from ludoframe.sources.stage import current_rows
from ludoframe.storage.tables import PartitionedTable


def store_current(stage: DataFrame, path: str, declared: T.StructType, dates: Sequence[dt.date] | None = None) -> PartitionedTable:
    """Replace dates of the stage table at ``path`` by their latest load in ``stage``.

    ``dates`` are the dates being loaded, by default those of ``stage``. Named dates without rows are left
    empty; all other dates of the table stay as they are.
    """
    table = PartitionedTable(stage.sparkSession, path, "date", declared=declared)
    table.replace_partitions(current_rows(stage), dates)
    return table


def current_item_stage(spark: SparkSession, root: str) -> DataFrame:
    """The item stage as a truncate-and-reload keeps it, stored by date: each date's latest load only."""
    return store_current(catalog.item_stage(spark, root), scratch_path(spark, "item-stage"), ITEM_STAGE).read()


def current_poll_stage(spark: SparkSession, root: str) -> DataFrame:
    """The poll stage as a truncate-and-reload keeps it, stored by date: each date's latest load only."""
    return store_current(catalog.poll_stage(spark, root), scratch_path(spark, "poll-stage"), POLL_STAGE).read()
