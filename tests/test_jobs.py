import datetime as dt

import pytest
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import daily_transform as D
from ludoframe.jobs import history_load as J
from ludoframe.jobs.stage_tables import store_current
from ludoframe.plans import history
from ludoframe.plans.audits import SchemaDrift
from ludoframe.plans.checks import CheckFailed, DailyModels, failing_items, gate
from ludoframe.plans.rules import Rule
from ludoframe.schemas import ITEM_STAGE, POLL_STAGE
from ludoframe.session import scratch_path
from tests.compare import rows_of


def _sorted(df):
    return sorted(rows_of(df.select(*sorted(df.columns))), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_failing_items_are_held_back_and_all_others_merged(spark, sf0001):
    stage, polls = catalog.item_stage(spark, sf0001), catalog.poll_stage(spark, sf0001)
    days = [r[0] for r in stage.select(F.to_date("date").alias("d")).distinct().orderBy("d").limit(2).collect()]
    failing = failing_items(DailyModels.from_stage(stage, polls)).select("game_id")
    one = stage.where(F.to_date("date").isin(days)).join(failing, "game_id", "left_anti").groupBy("game_id").agg(F.count_distinct("date").alias("n")).where("n = 2").first()[0]
    # Planted fault: one item of the first day has a negative number of owners.
    bad = (F.to_date("date") == days[0]) & (F.col("game_id") == one)
    faulty = stage.withColumn("num_own", F.when(bad, F.lit(-5)).otherwise(F.col("num_own")).cast("long"))
    base = scratch_path(spark, "t-daily")
    report = D.transform(spark, faulty, polls, base, run_dates=days).collect()
    assert len(report) == 18 and all(r.built_rows == r.held_rows + r.merged_rows for r in report)
    merged = {(r.date, r.table_name): r.merged_rows for r in report}
    table = J.item_history_table(spark, f"{base}/history/items").read()
    stored = {r.date: r["count"] for r in table.groupBy("date").count().collect()}
    assert {d: merged[d, "items"] for d in days} == {d: stored.get(d, 0) for d in days} and all(stored.values())
    on_first_day = table.where((F.col("date") == days[0]) & (F.col("game_id") == one))
    assert on_first_day.isEmpty() and not table.where(F.col("game_id") == one).isEmpty()
    again = D.transform(spark, faulty, polls, base, run_dates=days).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))
    assert _sorted(J.item_history_table(spark, f"{base}/history/items").read()) == _sorted(table)


def test_corrected_load_releases_items_held_back_before(spark, sf0001):
    stage, polls = catalog.item_stage(spark, sf0001), catalog.poll_stage(spark, sf0001)
    day = stage.agg(F.min(F.to_date("date"))).first()[0]
    failing = failing_items(DailyModels.from_stage(stage, polls)).select("game_id").distinct()
    clean, clean_polls = (s.where(F.to_date("date") == day).join(failing, "game_id", "left_anti").select(s.columns) for s in (stage, polls))
    one = clean.agg(F.min("game_id")).first()[0]
    # Planted fault: one item has a negative number of owners until the date is loaded again.
    faulty = clean.withColumn("num_own", F.when(F.col("game_id") == one, F.lit(-5)).otherwise(F.col("num_own")).cast("long"))
    later = F.col("staged_at") + F.expr("INTERVAL 1 HOUR")
    base = scratch_path(spark, "t-daily")
    held = [sum(r.held_rows for r in D.transform(spark, s, clean_polls, base, run_dates=dates).collect()) for s, dates in ((faulty, [day]), (clean.withColumn("staged_at", later), None))]
    assert held[0] > 0 and held[1] == 0
    assert J.item_history_table(spark, f"{base}/history/items").read().where(F.col("game_id") == one).count() == 1
    fresh = D.transform(spark, clean, clean_polls, scratch_path(spark, "t-daily"), run_dates=[day]).collect()
    assert sum(r.held_rows for r in fresh) == 0 < sum(r.merged_rows for r in fresh)


DAY, LOADED = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 1, 9)


def staged_item(game_id, **values):
    """A made-up stage row without links."""
    row = {f.name: "<NA>" if f.name.startswith("boardgame_") else 2 if f.dataType.typeName() == "long" else 2.5 if f.dataType.typeName() == "double" else "x" for f in ITEM_STAGE}
    return row | {"date": DAY, "staged_at": LOADED, "game_id": game_id, "type": "boardgame", "name": f"G{game_id}", "url": f"u/{game_id}", "game_rank": str(game_id)} | values


def stages(spark, *items):
    polls = [{"date": DAY, "game_id": 1, "suggested_player_count": "2", "player_count_rating": "Best|,|Recommended", "player_count_votes": "6|,|1", "staged_at": LOADED}] * 3
    return spark.createDataFrame([tuple(i[f.name] for f in ITEM_STAGE) for i in items], ITEM_STAGE), spark.createDataFrame([tuple(p[f.name] for f in POLL_STAGE) for p in polls], POLL_STAGE)


def test_repeated_rows_count_once_and_are_merged(spark):
    popular = staged_item(1, boardgame_category_id="7|,|8", boardgame_category="Dice|,|War", boardgame_designer_id="5", boardgame_designer="Ann")
    bad = staged_item(2, num_own=-5, boardgame_category_id="7", boardgame_category="Dice")
    items, polls = stages(spark, popular, popular, popular, bad, staged_item(3), staged_item(3, name="G3"))
    report = {r.table_name: (r.built_rows, r.held_rows, r.merged_rows) for r in D.transform(spark, items, polls, scratch_path(spark, "t-daily")).collect()}
    assert report == {
        "items": (3, 1, 2), "category": (3, 1, 2), "designer": (1, 0, 1), "mechanic": (0, 0, 0), "family": (0, 0, 0), "artist": (0, 0, 0),
        "publisher": (0, 0, 0), "suggested_players_full": (2, 0, 2), "suggested_players": (1, 0, 1),
    }


def test_drifted_stages_and_broken_rules_stop_the_load(spark):
    items, polls = stages(spark, staged_item(1))
    base = scratch_path(spark, "t-daily")
    for changed in (items.withColumn("extra", F.lit(1)), items.drop("url"), items.withColumn("num_own", F.lit("1"))):
        with pytest.raises(SchemaDrift):
            D.transform(spark, changed, polls, base)
        with pytest.raises(SchemaDrift):
            J.load_item_history(spark, changed, f"{base}/history")
    with pytest.raises(CheckFailed, match="no_ones"):
        D.transform(spark, items, polls, base, rules=[Rule("no_ones", "item_snapshot", "game_id = 1")])
    assert not J.item_history_table(spark, f"{base}/history/items").exists() and not J.item_history_table(spark, f"{base}/history").exists()


def test_checks_come_before_each_merge_of_the_whole_run(spark, sf0001):
    _, polls = stages(spark, staged_item(1))
    documents, base = catalog.xml_batches(spark, sf0001), scratch_path(spark, "t-e2e")
    with pytest.raises(CheckFailed):
        D.end_to_end(spark, stages(spark, staged_item(1, num_own=-1))[0], polls, documents, base, accept=gate)
    assert not J.item_history_table(spark, f"{base}/history").exists()
    seen = []
    D.end_to_end(spark, stages(spark, staged_item(1))[0], polls, documents, base, accept=lambda failures: seen.append((failures.count() > 0, J.item_history_table(spark, f"{base}/history").exists())))
    assert [exists for _, exists in seen] == [False, True] and not seen[0][0]


def test_reloaded_dates_of_a_stored_stage_are_replaced_or_emptied(spark):
    path, later = scratch_path(spark, "t-stage"), dt.datetime(2024, 3, 5)
    first, _ = stages(spark, staged_item(1), staged_item(2), staged_item(1, date=later), staged_item(9, staged_at=dt.datetime(2024, 2, 1)))
    table = store_current(first, path, ITEM_STAGE)
    assert sorted((r.date, r.game_id) for r in table.read().collect()) == [(DAY, 1), (DAY, 2), (later, 1)]
    store_current(stages(spark, staged_item(3))[0], path, ITEM_STAGE, [DAY])
    assert sorted((r.date, r.game_id) for r in table.read().collect()) == [(DAY, 3), (later, 1)]
    store_current(first.where("false"), path, ITEM_STAGE, [DAY])
    assert [(r.date, r.game_id) for r in table.read().collect()] == [(later, 1)] and table.read().schema == ITEM_STAGE
