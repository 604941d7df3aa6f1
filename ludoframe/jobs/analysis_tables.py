"""Tables for dashboards: every analysis of the catalogue, computed from stored history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.plans import analysis
from ludoframe.plans.history import Histories
from ludoframe.session import scratch_path

ANALYSES = (
    analysis.crowdfunding_cohort,
    analysis.crowdfunding_comparison,
    analysis.mechanic_popularity,
    analysis.weekly_calendar_rollup,
    analysis.designer_portfolio,
    analysis.publisher_catalogue_growth,
    analysis.rank_movers,
    analysis.new_items,
    analysis.vanished_items,
    analysis.label_renames,
    analysis.rank_change_log,
    analysis.daily_rating_totals,
    analysis.expansion_share_by_year,
    analysis.item_profiles,
)


def refresh(spark: SparkSession, histories: Histories, path: str) -> DataFrame:
    """Replace the table ``<path>/<analysis>`` of every analysis; returns each one's row count."""
    counts = []
    for query in ANALYSES:
        table = f"{path}/{query.__name__}"
        query.of(histories).write.mode("overwrite").parquet(table)
        counts.append((query.__name__, spark.read.parquet(table).count()))
    return spark.createDataFrame(counts, "analysis string, row_count long")


def refresh_analysis_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the histories of a catalogue folder, then store every analysis of them as a table."""
    base = scratch_path(spark, "analyses")
    stage, polls = catalog.item_stage(spark, root), catalog.poll_stage(spark, root)
    stored = Histories(
        J.load_item_history(spark, stage, f"{base}/history/items").read(),
        J.load_bridge_histories(spark, stage, f"{base}/history/bridges").read(),
        J.load_poll_vote_history(spark, polls, f"{base}/history/poll_votes").read(),
    )
    return refresh(spark, stored, f"{base}/tables")
