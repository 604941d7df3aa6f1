"""Backfill: stages and history tables of a range of run dates, rebuilt from archived raw documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.jobs.ingest_job import ingest
from ludoframe.operators.quality import union_all
from ludoframe.preset import LINK_KINDS
from ludoframe.session import scratch_path


def backfill(spark: SparkSession, archive: DataFrame, base: str, first_date: dt.date | None = None, last_date: dt.date | None = None) -> DataFrame:
    """Ingest the archive's run dates from ``first_date`` to ``last_date`` and merge them into histories.

    Stages are kept in ``<base>/stage`` and histories in ``<base>/history``. Dates ingested before
    and loads merged before are left alone, so a repeated or overlapping backfill changes nothing.
    A run date with a broken document stores no rows; its reasons are in ``<base>/stage/_failed``.

    Returns, for each run date of the range and history table, the stored rows and distinct items.
    """
    if first_date is not None:
        archive = archive.where(F.col("run_date") >= F.lit(first_date))
    if last_date is not None:
        archive = archive.where(F.col("run_date") <= F.lit(last_date))
    dates = archive.select(F.col("run_date").alias("date")).distinct()
    store = ingest(spark, archive, f"{base}/stage")
    chosen = [r[0] for r in dates.collect()]
    in_range = F.col("date").cast("date").isin(chosen)
    items, polls = store.items.read().where(in_range), store.polls.read().where(in_range)
    histories = [
        (F.lit("items"), J.load_item_history(spark, items, f"{base}/history/items")),
        (F.col("kind"), J.load_bridge_histories(spark, items, f"{base}/history/bridges")),
        (F.lit("suggested_players_full"), J.load_poll_vote_history(spark, polls, f"{base}/history/poll_votes")),
        (F.lit("suggested_players"), J.load_recommendation_history(spark, polls, f"{base}/history/recommendations")),
    ]
    counts = union_all(
        [
            table.read().where(in_range).groupBy("date", name.alias("table_name")).agg(
                F.count(F.lit(1)).alias("row_count"), F.count_distinct("game_id").alias("items")
            )
            for name, table in histories
            if table.exists()
        ]
    )
    names = ["items", *LINK_KINDS, "suggested_players_full", "suggested_players"]
    return dates.select("date", F.explode(F.array(*map(F.lit, names))).alias("table_name")).join(
        counts, ["date", "table_name"], "left"
    ).select("date", "table_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "items")))


def raw_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the histories of every archived run date of a catalogue folder."""
    return backfill(spark, catalog.xml_batches(spark, root), scratch_path(spark, "backfill"))
