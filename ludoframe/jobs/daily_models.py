"""The daily run for one date: its ten models, each stored as a table that is replaced in full."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.functions.dates import calendar_days
from ludoframe.operators.bridges import bridges
from ludoframe.operators.polls import poll_recommendations, poll_votes
from ludoframe.operators.snapshot import item_snapshot
from ludoframe.session import scratch_path
from ludoframe.sources.stage import current_rows


def build_models(spark: SparkSession, item_stage: DataFrame, poll_stage: DataFrame, path: str, run_date: dt.date | None = None) -> DataFrame:
    """Store the models of ``run_date`` (default: the last staged date) as ``<path>/<model>``.

    Only that date's stage rows are read. Returns each table's rows and distinct items; the
    calendar has no items.
    """
    day = F.col("date").cast("date")
    if run_date is None:
        run_date = item_stage.agg(F.max(day)).first()[0]
    items, polls = (current_rows(stage.where(day == F.lit(run_date))) for stage in (item_stage, poll_stage))

    def store(name: str, model: DataFrame) -> DataFrame:
        model.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(model.schema).parquet(f"{path}/{name}")

    tables = {"item_snapshot": store("item_snapshot", item_snapshot(items))}
    for kind, links in bridges(items).items():
        tables[f"{kind}_bridge"] = store(f"{kind}_bridge", links)
    tables["poll_votes"] = store("poll_votes", poll_votes(polls))
    tables["poll_recommendations"] = store("poll_recommendations", poll_recommendations(tables["poll_votes"]))
    tables["calendar_days"] = store("calendar_days", calendar_days(spark))
    counts = []
    for name, table in tables.items():
        distinct_items = F.count_distinct("game_id") if "game_id" in table.columns else F.lit(None)
        counts.append((name, *table.agg(F.count(F.lit(1)), distinct_items).first()))
    return spark.createDataFrame(counts, "model string, row_count long, items long")


def run_date_models(spark: SparkSession, root: str) -> DataFrame:
    """Store the models of the last staged date of a catalogue folder; returns their sizes."""
    return build_models(spark, catalog.item_stage(spark, root), catalog.poll_stage(spark, root), scratch_path(spark, "models"))
