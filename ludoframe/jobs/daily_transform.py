"""The daily transform job and the end-to-end run.

Daily transform: store the ten daily models of each date's current stage load, run every declared
check on them, hold back the items that fail, and merge all other rows into nine histories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.functions.dates import calendar_days
from ludoframe.jobs import history_load as J
from ludoframe.jobs.ingest_job import ingest
from ludoframe.operators.bridges import bridges_long
from ludoframe.operators.polls import poll_recommendations, poll_votes
from ludoframe.operators.quality import union_all
from ludoframe.operators.snapshot import item_snapshot
from ludoframe.plans.audits import require_declared
from ludoframe.plans.checks import DailyModels, failing_items, suite_failures
from ludoframe.plans.rules import Rule, require
from ludoframe.preset import LINK_KINDS
from ludoframe.schemas import ITEM_STAGE, POLL_STAGE
from ludoframe.session import path_exists, scratch_path
from ludoframe.sources.stage import current_rows
from ludoframe.storage.tables import list_dirs

LOAD = "staged_at"


def _empty(df: DataFrame, path: str, days: set[str], parts: Sequence[str], filled: set[str], place: str = "") -> None:
    """Leave no rows of ``days`` in the table of ``df`` at ``path``, whose last partition column is the date, but in ``filled``."""
    for folder in list_dirs(df.sparkSession, f"{path}{place}"):
        column, _, value = folder.partition("=")
        if column == parts[0] and len(parts) > 1:
            _empty(df.drop(column), path, days, parts[1:], filled, f"{place}/{folder}")
        elif column == parts[0] and value[:10] in days and f"{place}/{folder}" not in filled:
            df.sparkSession.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(f"{path}{place}/{folder}")


def _stored(spark: SparkSession, df: DataFrame, path: str, days: set[str], *parts: str) -> DataFrame:
    """Make the partitions of ``days`` hold exactly the rows of ``df``, and read the table.

    A date without rows in ``df`` ends up empty, so nothing of an earlier run of that date remains. The write
    itself notes the partitions that it fills.
    """
    written = Observation()
    place = F.concat(*(F.concat(F.lit(f"/{part}="), F.col(part).cast("string")) for part in parts))
    noted = df.observe(written, F.array_join(F.collect_set(place), "\n").alias("places"))
    noted.hint("rebalance", *parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    if days:
        _empty(df, path, days, parts, set((written.get.get("places") or "").split("\n")))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def transform(spark: SparkSession, item_stage: DataFrame, poll_stage: DataFrame, base: str, run_dates: Sequence[dt.date] | None = None, rules: Sequence[Rule] = ()) -> DataFrame:
    """Run the daily transform under the folder ``base``, for ``run_dates`` or every staged date.

    The models are stored in ``daily/<model>``, held-back items with the checks they failed in
    ``daily/held``, and the histories in ``history``. An item is held back for a date when any of its
    rows that date fails a check, alone or as part of a failing group. Loads already merged are not
    merged again, so a rerun changes nothing. Nothing is merged when a rule in ``rules`` has violating rows
    (``CheckFailed``), or when a stage has other columns than declared (``SchemaDrift``).

    Returns one row per date and history table: ``built_rows``, ``held_rows`` and ``merged_rows``.
    """
    require_declared(item_stage, ITEM_STAGE)
    require_declared(poll_stage, POLL_STAGE)
    chosen = None if run_dates is None else F.to_date("date").isin(list(run_dates))
    items, polls = (current_rows(s if chosen is None else s.where(chosen)) for s in (item_stage, poll_stage))
    days = {day.isoformat()[:10] for day in run_dates or ()}
    if run_dates is None and path_exists(spark, f"{base}/daily"):
        staged = items.select(F.to_date("date").alias("day")).union(polls.select(F.to_date("date").alias("day")))
        days = {str(row["day"]) for row in staged.distinct().collect()}
    votes = _stored(spark, poll_votes(polls, keep=[LOAD]), f"{base}/daily/poll_votes", days, "date")
    models = DailyModels(
        _stored(spark, item_snapshot(items, keep=[LOAD]).distinct(), f"{base}/daily/item_snapshot", days, "date"),
        _stored(spark, bridges_long(items, keep=[LOAD]), f"{base}/daily/bridges", days, "kind", "date"),
        votes,
        _stored(spark, poll_recommendations(votes, keep=[LOAD]), f"{base}/daily/poll_recommendations", days, "date"),
    )
    calendar_days(spark).write.mode("overwrite").parquet(f"{base}/daily/calendar")
    if chosen is not None:
        models = DailyModels(*(df.where(chosen) for df in (models.items, models.bridges, models.votes, models.recommendations)))
    require(models.tables(), rules)
    failed = _stored(spark, failing_items(models), f"{base}/daily/held", days, "date")
    held = (failed if chosen is None else failed.where(chosen)).select(F.col("date").alias("_date"), F.col("game_id").alias("_game")).distinct()

    def marked(df: DataFrame) -> DataFrame:
        same = (F.col("date") == F.col("_date")) & F.col("game_id").eqNullSafe(F.col("_game"))
        return df.join(held, same, "left").withColumn("_held", F.col("_date").isNotNull()).drop("_date", "_game")

    def counted(df: DataFrame, name: F.Column) -> DataFrame:
        return df.groupBy("date", name.alias("table_name")).agg(F.count(F.lit(1)).alias("built_rows"), F.count_if("_held").alias("held_rows"))

    history = f"{base}/history"
    snapshot, bridges, scored, best = map(marked, (models.items, models.bridges, models.votes, models.recommendations))
    free = [df.where("NOT _held").drop("_held") for df in (snapshot, bridges, scored, best)]
    # The stored models repeat no row, so the merges need no copy of their own.
    J.item_history_table(spark, f"{history}/items").load(free[0], drop=[LOAD], stored=True)
    J.bridge_history_table(spark, f"{history}/bridges").load(free[1], drop=[LOAD], stored=True)
    J.poll_vote_history_table(spark, f"{history}/suggested_players_full").load(free[2], drop=[LOAD], stored=True)
    J.recommendation_history_table(spark, f"{history}/suggested_players").load(free[3], drop=[LOAD], stored=True)

    names = ["items", *LINK_KINDS, "suggested_players_full", "suggested_players"]
    dates = items.select(F.to_date("date").alias("date")).union(polls.select(F.to_date("date").alias("date"))).distinct()
    tables = dates.select("date", F.explode(F.array(*map(F.lit, names))).alias("table_name"))
    counts = union_all([counted(snapshot, F.lit(names[0])), counted(bridges, F.col("kind")), counted(scored, F.lit(names[-2])), counted(best, F.lit(names[-1]))])
    built, kept_back = (F.coalesce(c, F.lit(0)).cast("long") for c in ("built_rows", "held_rows"))
    return tables.join(counts, ["date", "table_name"], "left").select(
        "date", "table_name", built.alias("built_rows"), kept_back.alias("held_rows"), (built - kept_back).alias("merged_rows")
    )


def daily_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily transform over every staged date; returns built, held-back and merged rows per table."""
    return transform(spark, catalog.item_stage(spark, root), catalog.poll_stage(spark, root), scratch_path(spark, "daily"))


def end_to_end(spark: SparkSession, item_stage: DataFrame, poll_stage: DataFrame, batches: DataFrame, base: str, accept: Callable[[DataFrame], None] = lambda failures: None) -> DataFrame:
    """Ingest new documents into a stage, then merge staged and ingested loads into one history.

    Ingested loads are stamped when written, so they apply after every staged load; a failed run
    date writes no rows and leaves the history as it was. Before each of the two merges the declared
    checks run over the models of its loads; their failures are kept in ``check_failures``. ``accept`` gets
    them and stops the merge by raising, as ``plans.checks.gate`` does on any failure.
    """
    store = ingest(spark, batches, f"{base}/stage")
    for name, items, polls in (("staged", item_stage, poll_stage), ("ingested", store.items.read(), store.polls.read())):
        models = DailyModels.from_stage(items, polls).stored(spark)
        failures = suite_failures(models)
        failures.write.mode("overwrite").parquet(f"{base}/check_failures/{name}")
        accept(spark.read.schema(failures.schema).parquet(f"{base}/check_failures/{name}"))
        history = J.load_item_history(spark, items, f"{base}/history")
    return history.read()


def end_to_end_item_history(spark: SparkSession, root: str) -> DataFrame:
    """The item history after the staged loads and then the ingested documents' loads."""
    return end_to_end(
        spark, catalog.item_stage(spark, root), catalog.poll_stage(spark, root), catalog.xml_batches(spark, root), scratch_path(spark, "e2e")
    )
