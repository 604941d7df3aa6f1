"""Packed stage rows move once, into as many tasks as the session sets, whatever the table's size."""

import pytest
from pyspark.sql import functions as F

from ludoframe.operators.bridges import bridges_long
from ludoframe.operators.polls import poll_votes
from ludoframe.session import by_key
from ludoframe.sources import stage as stage_source


@pytest.mark.parametrize("build, columns, sorts", [
    (poll_votes, ["suggested_player_count", "player_count_rating", "player_count_votes"], 1),
    (lambda stage: bridges_long(stage, ["category"]), ["boardgame_category_id", "boardgame_category"], 0),
])
def test_rows_by_item_are_shuffled_once(spark, capsys, build, columns, sorts):
    stage = spark.range(9).select(F.timestamp_seconds("id").alias("date"), F.col("id").alias("game_id"), *(F.col("id").cast("string").alias(c) for c in columns))
    build(stage).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan and plan.count("Sort [") == sorts


def test_tasks_of_packed_rows_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(stage_source, "PACKED_ROWS", 10)
    stage = spark.range(95).select(F.timestamp_seconds("id").alias("date"), F.col("id").alias("game_id"))
    assert [stage_source.by_item(s).rdd.getNumPartitions() for s in (stage, stage.limit(9))] == [10, 4]


def test_tasks_that_bring_keys_together_grow_in_number_and_not_in_size(spark):
    assert [by_key(spark.range(n), "id", most=10).rdd.getNumPartitions() for n in (95, 9)] == [10, 4]
