import datetime as dt
import random

import pytest

from ludoframe.operators.as_of import state_at
from ludoframe.plans.analysis import RATING_TURNING_POINTS_SQL, rating_turning_points
from ludoframe.plans.history import Histories
from tests.compare import assert_same

FIRST = dt.date(2024, 3, 1)


def day(n):
    return FIRST + dt.timedelta(days=n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_turning_points_equal_a_search_of_all_splits(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(rating_turning_points(spark, root), root, RATING_TURNING_POINTS_SQL, rel=1e-6)


def test_planted_shift_is_found_and_flat_or_short_series_have_none(spark):
    series = {1: [6.0] * 5 + [7.5] * 4, 2: [7.0] * 9, 3: [6.0, 6, 6, 8, 8], 4: [None, 5.0, float("nan"), 5, 5, 8, 8, 8], 5: [1.0, 2, 1, 2, 1, 2, 1, 2]}
    rows = [(i, day(n), None if x is None else float(x)) for i, xs in series.items() for n, x in enumerate(xs)]
    items = spark.createDataFrame(rows, "game_id long, date date, avg_rating double")
    found = {r.game_id: (r.date, r.mean_before, r.mean_after, r.strength) for r in rating_turning_points.of(Histories(items, None, None)).collect()}
    assert set(found) == {1, 4, 5}
    assert found[1] == (day(5), pytest.approx(6.0), pytest.approx(7.5), 1.0) and found[4][:1] == (day(5),)


def test_state_at_equals_a_search_and_keeps_every_entry_of_a_hot_item(spark):
    rng = random.Random(4)
    states = {(k, rng.randrange(30)): rng.random() for k in range(20) for _ in range(5)}
    log = [(i, 3 if i % 3 else rng.randrange(25), rng.randrange(-2, 35)) for i in range(3000)] + [(3000, None, 4), (3001, 3, None), (3001, 3, None)]
    left = spark.createDataFrame([(i, k, None if d is None else day(d), "kept") for i, k, d in log], "event long, item long, day date, date string")
    right = spark.createDataFrame([(k, day(d), x) for (k, d), x in states.items()], "item long, date date, x double")
    got = state_at(left, right, "item", "day", "date", ["x"]).collect()

    def expected(k, d):
        at = max((s for key, s in states if key == k and d is not None and s <= d), default=None)
        return (None, None) if at is None else (day(at), states[k, at])

    assert sorted(map(str, ((r.event, r["date"], r.state_date, r.x) for r in got))) == sorted(map(str, ((i, "kept", *expected(k, d)) for i, k, d in log)))
