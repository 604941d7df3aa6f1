import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.plans import history as H
from ludoframe.session import scratch_path
from ludoframe.storage.tables import HistoryTable, SchemaMismatch, list_dirs
from tests.compare import rows_of


def same(a, b):
    ra, rb = rows_of(a.select(*sorted(a.columns))), rows_of(b.select(*sorted(b.columns)))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(ra, key=key) == sorted(rb, key=key)


def test_item_history_job_equals_declarative_merge(spark, sf001):
    same(J.upsert_item_history(spark, sf001), H.item_history(spark, sf001))


def test_bridge_history_job_equals_declarative_merge(spark, odd):
    same(J.upsert_bridge_histories(spark, odd), H.bridge_history(spark, odd))


def test_poll_histories_equal_declarative_merge(spark, sf001):
    same(J.upsert_poll_vote_history(spark, sf001), H.poll_vote_history(spark, sf001))
    same(J.upsert_recommendation_history(spark, sf001), H.recommendation_history(spark, sf001))


def test_load_by_load_equals_one_pass_and_replay_changes_nothing(spark, sf001):
    stage = catalog.item_stage(spark, sf001)
    path = scratch_path(spark, "t-hist")
    t = J.load_item_history(spark, stage, path, one_at_a_time=True)
    same(t.read(), H.item_history(spark, sf001))
    before = t.read().collect()
    J.load_item_history(spark, stage, path)  # every load is logged: nothing pending
    t.merge(H.item_loads(stage.where(F.col("date") == F.lit("2024-03-14").cast("timestamp_ntz"))), drop=["staged_at"])
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted(map(tuple, before), key=str)


@pytest.mark.parametrize("step", ["after_staging", "before_publish", "after_publish"])
def test_interrupted_merge_restarts_to_the_same_history(spark, sf0001, step):
    stage = catalog.item_stage(spark, sf0001)
    path = scratch_path(spark, "t-resume")

    def cut(s):
        if s == step:
            raise RuntimeError("stop")

    J.load_item_history(spark, stage, path, one_at_a_time=True, stop_after=14)
    with pytest.raises(RuntimeError):
        J.load_item_history(spark, stage, path, one_at_a_time=True, hook=cut)
    final = J.load_item_history(spark, stage, path, one_at_a_time=True).read()
    same(final, H.item_history(spark, sf0001))


def test_schema_change_is_refused_and_history_unchanged(spark, sf0001):
    stage = catalog.item_stage(spark, sf0001)
    path = scratch_path(spark, "t-schema")
    t = J.load_item_history(spark, stage, path)
    before = t.read().count()
    changed = H.item_loads(stage).withColumn("num_own", F.col("num_own").cast("string"))
    with pytest.raises(SchemaMismatch):
        HistoryTable(spark, path, H.ITEM_KEY, ("date", "staged_at"), "staged_at").merge(changed, drop=["staged_at"])
    assert t.read().count() == before


def test_conflicting_load_is_refused_whole(spark):
    # made-up rows: load b holds two different rows for key (d1, 2)
    rows = [
        ("a", "2024-03-01", 1, "x"), ("a", "2024-03-01", 2, "y"),
        ("b", "2024-03-01", 1, "X"), ("b", "2024-03-01", 2, "p"), ("b", "2024-03-01", 2, "q"),
        ("c", "2024-03-01", 3, "z"),
    ]
    df = spark.createDataFrame(rows, "staged_at string, date string, game_id long, v string")
    path = scratch_path(spark, "t-refuse")
    t = HistoryTable(spark, path, ("date", "game_id"), ("date", "staged_at"), "staged_at")
    info = t.merge(df, drop=["staged_at"])
    assert info["refused"] == [("2024-03-01", "b")]
    got = sorted((r.game_id, r.v) for r in t.read().collect())
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_stored_loads_are_merged_without_another_copy(spark):
    rows = spark.createDataFrame([(dt.date(2024, 3, 1), 1, dt.datetime(2024, 3, 1), 5)], "date date, game_id long, staged_at timestamp, votes long")
    path, copied = scratch_path(spark, "t-stored"), []
    hook = lambda step: step == "before_publish" and copied.extend(d for txn in list_dirs(spark, f"{path}/_rows") for d in list_dirs(spark, f"{path}/_rows/{txn}"))
    table = HistoryTable(spark, path, ("date", "game_id"), ("date", "staged_at"), "staged_at", hook=hook)
    table.load(rows, drop=["staged_at"], stored=True)
    assert copied == ["loads"] and table.read().count() == 1


def test_latest_rows_are_found_while_the_loads_are_written(spark):
    # made-up rows: two loads of one date, and a later date
    rows = [("a", "2024-03-01", 1, "x"), ("a", "2024-03-01", 2, "y"), ("b", "2024-03-01", 1, "X"), ("b", "2024-03-01", 1, "X"), ("c", "2024-03-02", 1, "z")]
    df = spark.createDataFrame(rows, "staged_at string, date string, game_id long, v string").withColumn("date", F.to_date("date"))
    path, staged = scratch_path(spark, "t-newest"), []

    def look(step):
        if step in ("before_publish", "after_publish"):
            staged.append([d for txn in list_dirs(spark, f"{path}/_staging") for d in list_dirs(spark, f"{path}/_staging/{txn}")])

    table = HistoryTable(spark, path, ("date", "game_id"), ("date", "staged_at"), "staged_at", hook=look)
    copy, judged = table._judged_copy(df, f"{path}/_rows/t", stored=False)
    assert {(r.staged_at, str(r.date), r.game_id): r._newest for r in copy.collect()} == {
        ("a", "2024-03-01", 1): False, ("a", "2024-03-01", 2): True, ("b", "2024-03-01", 1): True, ("c", "2024-03-02", 1): True
    }
    assert judged.where("refused").isEmpty()
    table.load(df.where("date = '2024-03-01'"), drop=["staged_at"])
    table.load(df, drop=["staged_at"])
    assert sorted((str(r.date), r.game_id, r.v) for r in table.read().collect()) == [("2024-03-01", 1, "X"), ("2024-03-01", 2, "y"), ("2024-03-02", 1, "z")]
    # The files of new dates have moved into the table.
    assert staged == [["date=2024-03-01"], [], ["date=2024-03-02"], []]
