from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import analysis_tables, daily_models, history_load
from ludoframe.plans import analysis, daily
from ludoframe.plans.history import Histories, StageHistories
from ludoframe.session import scratch_path
from tests.compare import rows_of


def content(df):
    return sorted(map(str, rows_of(df)))


def test_analyses_of_stored_histories_equal_those_of_the_stage(spark, sf0001):
    base = scratch_path(spark, "t-analyses")
    stage, polls = catalog.item_stage(spark, sf0001), catalog.poll_stage(spark, sf0001)
    stored = Histories(
        history_load.load_item_history(spark, stage, f"{base}/items").read(),
        history_load.load_bridge_histories(spark, stage, f"{base}/bridges").read(),
        history_load.load_poll_vote_history(spark, polls, f"{base}/votes").read(),
    )
    counts = {r.analysis: r.row_count for r in analysis_tables.refresh(spark, stored, f"{base}/tables").collect()}
    assert len(counts) == len(analysis_tables.ANALYSES)
    for query in analysis_tables.ANALYSES[:8]:
        rows = content(spark.read.parquet(f"{base}/tables/{query.__name__}"))
        assert rows == content(query(spark, sf0001)) and len(rows) == counts[query.__name__]


def test_refresh_replaces_tables_even_with_nothing(spark, sf0001):
    full = StageHistories(spark, sf0001)
    path = scratch_path(spark, "t-analyses")
    analysis_tables.refresh(spark, full, path)
    empty = Histories(full.items.limit(0), full.bridges.limit(0), full.votes.limit(0))
    assert {r.row_count for r in analysis_tables.refresh(spark, empty, path).collect()} == {0}


def test_models_of_one_date_replace_those_of_another(spark, sf0001):
    stage, polls = catalog.item_stage(spark, sf0001), catalog.poll_stage(spark, sf0001)
    first, last = stage.select(F.min("date").cast("date"), F.max("date").cast("date")).first()
    path = scratch_path(spark, "t-models")
    daily_models.build_models(spark, stage, polls, path, first)
    report = {r.model: r for r in daily_models.build_models(spark, stage, polls, path, last).collect()}
    assert len(report) == 10 and report["calendar_days"]["items"] is None
    for query in (daily.item_snapshot, daily.designer_bridge, daily.poll_votes, daily.poll_recommendations):
        stored = spark.read.parquet(f"{path}/{query.__name__}")
        assert content(stored) == content(query(spark, sf0001).where(F.col("date") == last))
        assert report[query.__name__].row_count == stored.count() > 0
