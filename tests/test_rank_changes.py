import pytest

from ludoframe import catalog
from ludoframe.plans import history as H
from ludoframe.session import scratch_path
from ludoframe.streaming import rank_changes as R
from tests.compare import assert_same, rows_of


def test_each_change_is_announced_once_across_restarts(spark, sf001, monkeypatch):
    stage = catalog.item_stage(spark, sf001)
    landing, path = scratch_path(spark, "t-landing"), scratch_path(spark, "t-changes")
    times = sorted(r[0] for r in stage.select("staged_at").distinct().collect())

    def land(some):
        stage.where(stage.staged_at.isin(some)).coalesce(1).write.mode("append").parquet(landing)

    land(times[:6])
    early = rows_of(R.rank_change_stream(spark, landing, path))
    land(times[6:10])
    with monkeypatch.context() as stopped, pytest.raises(Exception):
        # The run ends after its loads were judged and before anything is announced.
        stopped.setattr(R, "FOUND", "no schema")
        R.rank_change_stream(spark, landing, path)
    land(times[10:])
    changes = R.rank_change_stream(spark, landing, path)
    assert_same(changes, sf001, H.LIVE_RANK_CHANGES_SQL)
    assert early and set(early) <= set(rows_of(changes))
    assert_same(R.rank_change_stream(spark, landing, path), sf001, H.LIVE_RANK_CHANGES_SQL)


class Known:
    """The part of a keyed state that the function uses."""

    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_earlier_days_and_rows_read_twice_are_passed_over():
    import pandas as pd

    state, columns = Known(), ["game_id", "day", "loaded", "rank"]

    def arrive(*rows):
        found = R.changes_of_item((7,), [pd.DataFrame([(7, *r) for r in rows], columns=columns)], state)
        return [tuple(None if pd.isna(v) else int(v) for v in row) for f in found for row in f.itertuples(index=False)]

    assert arrive((1, 10, 5)) == []
    assert arrive((3, 30, None), (2, 20, 5)) == [(7, 3, 30, 2, 5, None)]
    assert arrive((2, 40, 9)) == []  # an earlier day
    assert arrive((2, 20, 5), (3, 30, None)) == []  # read before
    assert arrive((3, 50, 4)) == [(7, 3, 50, 3, None, 4)]  # a rerun of the same day
    assert arrive((4, 50, 4)) == []
