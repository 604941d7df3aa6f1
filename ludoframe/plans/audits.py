"""Audits of stage loads, reruns, schemas and history keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoframe import catalog
from ludoframe.functions.dates import local_day
from ludoframe.operators.polls import poll_recommendations, poll_votes
from ludoframe.operators.quality import union_all
from ludoframe.plans import history
from ludoframe.preset import BUSINESS_TZ
from ludoframe.schemas import ITEM_STAGE


def load_rows(stage: DataFrame) -> DataFrame:
    """Per load ``(date, staged_at)``: rows (repeats included) and distinct items."""
    return stage.groupBy("date", "staged_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("game_id").alias("items")
    )


def late_stage_loads(spark: SparkSession, root: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Loads written on a local calendar day other than their snapshot date."""
    loads = load_rows(catalog.item_stage(spark, root))
    out = loads.select(
        F.to_date("date").alias("date"),
        "staged_at",
        local_day("staged_at", tz).alias("sydney_day"),
        F.col("rows").alias("row_count"),
    )
    return out.where(F.col("sydney_day") != F.col("date"))


def stage_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load in either stage: item rows, distinct items, poll rows and whether it stands.

    Everything after the first aggregation is one row per load, so the per-date window over
    the loads is small whatever the stage size.
    """
    items = load_rows(catalog.item_stage(spark, root)).select(
        "date", "staged_at", F.col("rows").alias("item_rows"), F.col("items").alias("distinct_items")
    )
    polls = catalog.poll_stage(spark, root).groupBy("date", "staged_at").agg(F.count(F.lit(1)).alias("poll_rows"))
    loads = items.join(polls, ["date", "staged_at"], "full")
    latest = F.max("staged_at").over(Window.partitionBy("date"))
    return loads.select(
        F.to_date("date").alias("date"),
        "staged_at",
        F.coalesce("item_rows", F.lit(0).cast("long")).alias("item_rows"),
        F.coalesce("distinct_items", F.lit(0).cast("long")).alias("distinct_items"),
        F.coalesce("poll_rows", F.lit(0).cast("long")).alias("poll_rows"),
        (F.col("staged_at") == latest).alias("is_current"),
    )


def poll_winner_changes(spark: SparkSession, root: str) -> DataFrame:
    """Player-count groups whose winning options differ between a date's first and last load."""
    stage = catalog.poll_stage(spark, root)
    span = (
        stage.groupBy("date")
        .agg(F.min("staged_at").alias("first"), F.max("staged_at").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    # one row per date: bounded by the calendar, broadcast
    tagged = stage.join(F.broadcast(span), "date").where(
        (F.col("staged_at") == F.col("first")) | (F.col("staged_at") == F.col("last"))
    ).withColumn("which", F.when(F.col("staged_at") == F.col("first"), F.lit("first")).otherwise(F.lit("last")))
    both = (
        tagged.groupBy(F.to_date("date").alias("date"), "game_id", "suggested_player_count")
        .agg(F.count_distinct("which").alias("_loads"))
        .where(F.col("_loads") == 2)
        .drop("_loads")
    )
    base = tagged.drop("first", "last")
    recs = poll_recommendations(poll_votes(base, keep=["which"]), keep=["which"])
    winners = recs.groupBy("date", "game_id", "suggested_player_count").agg(
        F.array_sort(F.collect_set(F.when(F.col("which") == "first", F.col("player_count_recommendation")))).alias("first_winners"),
        F.array_sort(F.collect_set(F.when(F.col("which") == "last", F.col("player_count_recommendation")))).alias("last_winners"),
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    out = both.join(winners, ["date", "game_id", "suggested_player_count"], "left").select(
        "date",
        "game_id",
        "suggested_player_count",
        F.coalesce("first_winners", empty).alias("first_winners"),
        F.coalesce("last_winners", empty).alias("last_winners"),
    )
    return out.where(F.col("first_winners") != F.col("last_winners"))


def schema_differences(found: T.StructType, declared: T.StructType = ITEM_STAGE) -> list[tuple]:
    """``(column_name, issue, declared_type, found_type)`` per difference, by exact name."""
    d = {f.name: f.dataType for f in declared.fields}
    f_ = {f.name: f.dataType for f in found.fields}
    out = []
    for name, dtype in d.items():
        if name not in f_:
            out.append((name, "missing", dtype.simpleString(), None))
        elif f_[name] != dtype:
            out.append((name, "type", dtype.simpleString(), f_[name].simpleString()))
    for name, dtype in f_.items():
        if name not in d:
            out.append((name, "extra", None, dtype.simpleString()))
    return out


class SchemaDrift(RuntimeError):
    """A stage whose columns are not the declared ones; nothing of it is merged."""


def require_declared(stage: DataFrame, declared: T.StructType) -> None:
    """Raise ``SchemaDrift`` with every difference between a stage's columns and the declared ones."""
    found = schema_differences(stage.schema, declared)
    if found:
        raise SchemaDrift("; ".join(f"{name}: {issue}, declared {want}, found {got}" for name, issue, want, got in found))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the item stage as read and its declared schema; none gives no rows."""
    found = catalog.item_stage(spark, root).schema
    return spark.createDataFrame(
        schema_differences(found), "column_name string, issue string, declared_type string, found_type string"
    )


def key_counts(table: str | F.Column, df: DataFrame, key: list[str], group: list[str] = ()) -> DataFrame:
    """Rows, distinct keys (NULLs grouped) and repeated keys of a table."""
    per_key = df.groupBy(*group, *key).agg(F.count(F.lit(1)).alias("_n"))
    name = F.lit(table) if isinstance(table, str) else table
    return per_key.groupBy(*group).agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"),
    ).select(name.alias("table_name"), "row_count", "distinct_keys", "duplicate_keys")


@history.over_histories
def history_key_check(h: history.Histories) -> DataFrame:
    """Key check of all nine histories: rows, distinct keys and repeated keys.

    ``history_key_check.of`` reads stored tables, of which it needs the key columns only.
    """
    return union_all(
        [
            key_counts("items", h.items, list(history.ITEM_KEY)),
            key_counts(F.col("kind"), h.bridges, ["date", "game_id", "link_id"], ["kind"]),
            key_counts("suggested_players_full", h.votes, list(history.POLL_VOTE_KEY)),
            key_counts("suggested_players", h.recommendations, list(history.RECOMMENDATION_KEY)),
        ]
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

LATE_STAGE_LOADS_SQL = """
SELECT CAST(date AS DATE) AS date, staged_at,
  CAST(timezone('Australia/Sydney', staged_at) AS DATE) AS sydney_day, count(*) AS row_count
FROM item_stage GROUP BY date, staged_at
HAVING CAST(timezone('Australia/Sydney', staged_at) AS DATE) <> CAST(date AS DATE)
"""

STAGE_LOAD_AUDIT_SQL = """
WITH i AS (SELECT date, staged_at, count(*) AS item_rows, count(DISTINCT game_id) AS distinct_items FROM item_stage GROUP BY ALL),
p AS (SELECT date, staged_at, count(*) AS poll_rows FROM poll_stage GROUP BY ALL),
l AS (SELECT coalesce(i.date, p.date) AS date, coalesce(i.staged_at, p.staged_at) AS staged_at,
             coalesce(item_rows, 0) AS item_rows, coalesce(distinct_items, 0) AS distinct_items,
             coalesce(poll_rows, 0) AS poll_rows
      FROM i FULL JOIN p ON i.date = p.date AND i.staged_at = p.staged_at)
SELECT CAST(date AS DATE) AS date, staged_at, item_rows, distinct_items, poll_rows,
  staged_at = max(staged_at) OVER (PARTITION BY date) AS is_current
FROM l
"""

HISTORY_KEY_CHECK_SQL = f"""
WITH ih AS ({history.ITEM_HISTORY_SQL}), bh AS ({history.BRIDGE_HISTORY_SQL}),
vh AS ({history.POLL_VOTE_HISTORY_SQL}), rh AS ({history.RECOMMENDATION_HISTORY_SQL})
SELECT 'items' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys
FROM (SELECT count(*) AS n FROM ih GROUP BY date, game_id)
UNION ALL
SELECT kind, CAST(sum(n) AS BIGINT), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT kind, count(*) AS n FROM bh GROUP BY kind, date, game_id, link_id) GROUP BY kind
UNION ALL
SELECT 'suggested_players_full', CAST(sum(n) AS BIGINT), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM vh GROUP BY date, game_id, suggested_player_count, player_count_rating)
UNION ALL
SELECT 'suggested_players', CAST(sum(n) AS BIGINT), count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM rh GROUP BY date, game_id, suggested_player_count, player_count_recommendation)
"""

_VOTES_BY_LOAD = history.POLL_VOTE_LOADS_SQL

POLL_WINNER_CHANGES_SQL = f"""
WITH span AS (SELECT date, min(staged_at) AS f, max(staged_at) AS l FROM poll_stage GROUP BY date HAVING min(staged_at) < max(staged_at)),
g AS (SELECT CAST(p.date AS DATE) AS date, p.game_id, p.suggested_player_count
      FROM poll_stage p JOIN span s ON p.date = s.date
      GROUP BY ALL
      HAVING count(DISTINCT CASE WHEN p.staged_at = s.f THEN 1 WHEN p.staged_at = s.l THEN 2 END) = 2),
v AS ({_VOTES_BY_LOAD}),
w AS (SELECT v.date, v.game_id, v.suggested_player_count,
        list_sort(list(DISTINCT player_count_recommendation) FILTER (WHERE v.staged_at = s.f AND player_count_recommendation IS NOT NULL)) AS fw,
        list_sort(list(DISTINCT player_count_recommendation) FILTER (WHERE v.staged_at = s.l AND player_count_recommendation IS NOT NULL)) AS lw
      FROM v JOIN span s ON v.date = CAST(s.date AS DATE) GROUP BY ALL)
SELECT g.date, g.game_id, g.suggested_player_count,
  coalesce(w.fw, []) AS first_winners, coalesce(w.lw, []) AS last_winners
FROM g LEFT JOIN w ON g.date = w.date AND g.game_id = w.game_id AND g.suggested_player_count = w.suggested_player_count
WHERE coalesce(w.fw, []) <> coalesce(w.lw, [])
"""

