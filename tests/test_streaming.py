import datetime as dt

from ludoframe.plans import history
from ludoframe.session import scratch_path
from ludoframe.streaming import jobs as S
from tests.compare import rows_of


def _sorted(df):
    return sorted(rows_of(df.select(*sorted(df.columns))), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stage_stream_equals_batch_merge(spark, sf0001):
    assert _sorted(S.streaming_stage_upsert(spark, sf0001)) == _sorted(history.item_history(spark, sf0001))


def test_stream_over_load_files_and_restart(spark, sf0001):
    # land the stage as one folder per load, in load order, so loads arrive one by one
    stage = spark.read.parquet(f"{sf0001}/item_stage.parquet")
    landing = scratch_path(spark, "t-landing")
    loads = sorted({r.staged_at for r in stage.select("staged_at").distinct().collect()})
    for i, at in enumerate(loads[:8]):
        stage.where(stage.staged_at == at).coalesce(1).write.parquet(f"{landing}/part{i:03d}")
    base = scratch_path(spark, "t-stream")
    src = f"{landing}/*"
    S.stage_upsert_stream(spark, src, f"{base}/h", f"{base}/c")
    for i, at in enumerate(loads[8:], start=8):
        stage.where(stage.staged_at == at).coalesce(1).write.parquet(f"{landing}/part{i:03d}")
    table = S.stage_upsert_stream(spark, src, f"{base}/h", f"{base}/c", finished=True)
    assert _sorted(table.read()) == _sorted(history.item_history(spark, sf0001))
