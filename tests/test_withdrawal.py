from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.jobs import withdrawal as W
from ludoframe.plans import history as H
from ludoframe.session import scratch_path
from tests.compare import assert_same, rows_of


def _sorted(df):
    return sorted(rows_of(df), key=str)


def test_withdrawing_reruns_equals_its_statement(spark, odd):
    assert_same(W.withdraw_stage_loads(spark, odd), odd, W.WITHDRAW_STAGE_LOADS_SQL)


def test_withdrawn_loads_stay_out_and_other_loads_come_back(spark, sf0001):
    stage, path = catalog.item_stage(spark, sf0001), scratch_path(spark, "t-withdraw")
    loads = stage.select(F.to_date("date").alias("date"), "staged_at").distinct()
    per_date = loads.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.max("staged_at").alias("staged_at"))
    single, rerun = per_date.where("n = 1").orderBy("date").first(), per_date.where("n > 1").orderBy("date").first()
    gone = spark.createDataFrame([(r.date, r.staged_at) for r in (single, rerun)], loads.schema)
    rest = stage.where(~F.col("staged_at").isin(single.staged_at, rerun.staged_at) | ~F.to_date("date").isin(single.date, rerun.date))

    table = J.load_item_history(spark, stage, path)
    changes = {r.date: r for r in table.withdraw(H.item_loads(stage), gone, drop=["staged_at"])}
    assert changes[single.date].rows_after == 0 and changes[single.date].removed == changes[single.date].rows_before > 0
    assert changes[rerun.date].restored > 0
    expected = _sorted(H.item_history_from(rest))
    assert _sorted(table.read()) == expected
    assert _sorted(J.load_item_history(spark, stage, path).read()) == expected
    again = table.withdraw(H.item_loads(stage), gone, drop=["staged_at"])
    assert {(r.removed, r.restored) for r in again} <= {(0, 0)}
    assert _sorted(table.read()) == expected


def test_a_withdrawal_cut_short_is_finished_by_the_next_load(spark, sf0001):
    stage, path = catalog.item_stage(spark, sf0001), scratch_path(spark, "t-withdraw")
    J.load_item_history(spark, stage, path)
    gone = W.reruns(W.staged_loads(stage, catalog.poll_stage(spark, sf0001)))

    def cut(step):
        if step == "before_publish":
            raise InterruptedError(step)

    try:
        J.item_history_table(spark, path, cut).withdraw(H.item_loads(stage), gone, drop=["staged_at"])
    except InterruptedError:
        pass
    kept = stage.join(gone.select("staged_at", F.col("date").cast("timestamp_ntz").alias("date")), ["date", "staged_at"], "left_anti").select(*stage.columns)
    assert _sorted(J.load_item_history(spark, stage, path).read()) == _sorted(H.item_history_from(kept))


def test_withdrawal_scores_the_polls_once(spark, sf0001, monkeypatch):
    scored, build = [], H.poll_vote_loads
    monkeypatch.setattr(H, "poll_vote_loads", lambda stage: scored.append(stage) or build(stage))
    W.withdraw_stage_loads(spark, sf0001)
    assert len(scored) == 1
