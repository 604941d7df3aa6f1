import datetime as dt

from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.jobs.trends import TrendTables, combine, partial_results, period_trends
from ludoframe.plans import history as H
from ludoframe.session import scratch_path
from tests.compare import assert_same

ITEMS = "date date, game_id long, type string, avg_rating double, game_rank long"


def test_an_item_seen_on_several_days_counts_once(spark):
    feb, mar = dt.date(2024, 2, 29), dt.date(2024, 3, 1)  # Thursday and Friday of one week
    items = [(feb, 1, "base", 6.0, 5), (feb, 70_000, "base", None, None), (mar, 1, "extra", 8.0, 3), (mar, 2, None, 7.0, None)]
    designers = [(feb, 1, 9), (feb, 70_000, 9), (mar, 1, 9), (mar, 1, 0), (mar, 5, 8)]
    parts = partial_results(spark.createDataFrame(items, ITEMS), spark.createDataFrame(designers, "date date, game_id long, link_id long"))
    periods = spark.createDataFrame([("week", dt.date(2024, 2, 26)), ("month", mar), ("all", feb)], "period string, period_start date")
    found = {(r.period, r.type): tuple(r)[3:] for r in combine(parts, periods, feb).collect()}
    whole = {None: (2, 3, 2, 7.0, 3), "base": (1, 2, 1, 6.0, 5), "extra": (1, 1, 2, 8.0, 3)}
    assert {t: v for (p, t), v in found.items() if p == "week"} == whole
    assert {t: v for (p, t), v in found.items() if p == "all"} == whole
    assert {t: v for (p, t), v in found.items() if p == "month"} == {None: (1, 2, 2, 7.5, 3), "extra": (1, 1, 2, 8.0, 3)}


def test_trends_equal_their_statement(spark, odd):
    assert_same(period_trends(spark, odd), odd, H.PERIOD_TRENDS_SQL)


def test_new_loads_read_their_own_dates_and_leave_trends_of_the_whole_history(spark, sf001):
    stage, base = catalog.item_stage(spark, sf001), scratch_path(spark, "t-trends")
    trends = TrendTables(spark, f"{base}/trends")

    def load(rows):
        return trends.refresh(J.load_item_history(spark, rows, f"{base}/items"), J.load_bridge_histories(spark, rows, f"{base}/bridges", ["designer"]))

    last_rerun = F.lit(stage.agg(F.max("staged_at")).first()[0])
    first_day = F.lit(stage.agg(F.min("date")).first()[0])
    early = stage.where((F.col("staged_at") < last_rerun) & (F.col("date") > first_day))
    assert len(load(early)) > 1
    late = {r[0].date() for r in stage.where((F.col("staged_at") == last_rerun) | (F.col("date") == first_day)).select("date").distinct().collect()}
    assert set(load(stage)) == late
    assert_same(trends.read(), sf001, H.PERIOD_TRENDS_SQL)
    assert load(stage) == []


def test_an_empty_history_has_no_trends(spark, sf0001):
    stage, base = catalog.item_stage(spark, sf0001).limit(0), scratch_path(spark, "t-trends")
    trends = TrendTables(spark, f"{base}/trends")
    assert trends.refresh(J.load_item_history(spark, stage, f"{base}/items"), J.load_bridge_histories(spark, stage, f"{base}/bridges")) == []
    assert trends.read().count() == 0
