import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.operators.versions import as_recorded, row_versions
from ludoframe.plans import history as H
from ludoframe.session import scratch_path
from ludoframe.storage.versions import LoadOutOfOrder
from tests.compare import assert_same, rows_of


def test_a_version_lasts_while_the_row_stays_the_same(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    nan = float("nan")
    states = [
        (1, at(1), "a", None), (1, at(2), "a", None), (1, at(3), "b", None), (1, at(4), "a", None),
        (2, at(1), "a", nan), (2, at(3), "a", nan), (2, at(4), "a", 1.0),
        (3, at(2), "A", 1.0), (3, at(3), "a", 1.0), (4, at(2), None, None), (4, at(3), None, None),
    ]
    df = spark.createDataFrame(states, "id long, recorded_from timestamp, name string, rating double")
    found = row_versions(df, ["id"])
    spans = sorted((r.id, r.recorded_from.hour, r.recorded_to and r.recorded_to.hour) for r in found.collect())
    assert spans == [(1, 1, 3), (1, 3, 4), (1, 4, None), (2, 1, 4), (2, 4, None), (3, 2, 3), (3, 3, None), (4, 2, None)]
    again = row_versions(found.drop("recorded_to"), ["id"])
    assert sorted(rows_of(again), key=str) == sorted(rows_of(found), key=str)
    assert sorted((r.id, r.name) for r in as_recorded(found, at(3)).collect()) == [(1, "b"), (2, "a"), (3, "a"), (4, None)]


def test_recorded_history_equals_its_statement(spark, odd):
    assert_same(J.item_history_as_recorded(spark, odd), odd, H.ITEM_HISTORY_AS_RECORDED_SQL)


def test_history_reads_as_it_stood_after_any_load(spark, sf001):
    stage = catalog.item_stage(spark, sf001)
    times = sorted(r[0] for r in stage.select("staged_at").distinct().collect())
    path, middle = scratch_path(spark, "t-versions"), times[len(times) // 2]
    J.load_item_versions(spark, stage.where(F.col("staged_at") <= middle), path)
    table = J.load_item_versions(spark, stage, path)
    assert_same(table.read(), sf001, H.ITEM_HISTORY_AS_RECORDED_SQL)
    for instant in (times[0], middle, times[-1]):
        expected = H.item_history_from(stage.where(F.col("staged_at") <= F.lit(instant)))
        assert sorted(rows_of(as_recorded(table.read(), instant)), key=str) == sorted(rows_of(expected), key=str)


def test_loads_of_a_date_are_recorded_in_their_order(spark, sf001):
    stage = catalog.item_stage(spark, sf001)
    loads = stage.groupBy("date").agg(F.min("staged_at").alias("a"), F.max("staged_at").alias("b")).where("a < b").first()
    day, path = stage.where(F.col("date") == F.lit(loads.date)), scratch_path(spark, "t-versions")
    J.load_item_versions(spark, day.where(F.col("staged_at") == F.lit(loads.b)), path)
    with pytest.raises(LoadOutOfOrder):
        J.load_item_versions(spark, day, path)
