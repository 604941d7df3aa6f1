"""Taking back faulty stage loads from the nine history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs import history_load as J
from ludoframe.operators.polls import poll_recommendations
from ludoframe.plans import history as H
from ludoframe.plans.audits import require_declared
from ludoframe.preset import LINK_KINDS
from ludoframe.schemas import ITEM_STAGE, POLL_STAGE
from ludoframe.session import WorkTables, scratch_path

TABLES = ("items", *LINK_KINDS, "suggested_players_full", "suggested_players")


def staged_loads(item_stage: DataFrame, poll_stage: DataFrame) -> DataFrame:
    """``(date, staged_at)`` of every load found in either stage."""
    items, polls = (s.select(F.to_date("date").alias("date"), H.LOAD).distinct() for s in (item_stage, poll_stage))
    return items.union(polls).distinct()


def reruns(loads: DataFrame) -> DataFrame:
    """Every load but the first of its date."""
    first = loads.groupBy("date").agg(F.min(H.LOAD).alias("_first"))
    return loads.join(F.broadcast(first), "date").where(F.col(H.LOAD) > F.col("_first")).drop("_first")


def withdraw(spark: SparkSession, item_stage: DataFrame, poll_stage: DataFrame, base: str, loads: DataFrame | None = None) -> DataFrame:
    """Merge the stages' new loads into the histories under ``base``, then take back ``loads``.

    The histories are those that ``ludoframe.jobs.history_load`` keeps, with whole loads and no items held back.

    ``loads`` has the columns ``date`` and ``staged_at``; by default all loads but the first of each date go. Loads
    that neither stage holds are ignored. The stages must still hold the other loads of the same dates, since
    these dates are merged again from them. Withdrawn loads stay out of later history loads.

    Returns one row per date and history table: its rows before and after, the keys ``removed``, and the keys
    ``restored`` to the row of another load.
    """
    require_declared(item_stage, ITEM_STAGE)
    require_declared(poll_stage, POLL_STAGE)
    work = WorkTables(spark, "withdrawal")
    staged = staged_loads(item_stage, poll_stage)
    chosen = reruns(staged) if loads is None else staged.join(loads, ["date", H.LOAD], "left_semi")
    chosen = work.write(chosen, "loads")
    # Each model is built once; the merge and the withdrawal both read its rows.
    votes = work.write(H.poll_vote_loads(poll_stage), "votes")
    histories = {
        "items": (J.item_history_table, work.write(H.item_loads(item_stage).distinct(), "items")),
        "bridges": (J.bridge_history_table, work.write(H.bridge_loads(item_stage), "bridges")),
        "suggested_players_full": (J.poll_vote_history_table, votes),
        "suggested_players": (J.recommendation_history_table, poll_recommendations(votes, keep=[H.LOAD])),
    }
    changes = []
    for name, (history, rows) in histories.items():
        table = history(spark, f"{base}/{name}")
        table.load(rows, drop=[H.LOAD], stored=True)
        for found in table.withdraw(rows, chosen, drop=[H.LOAD], stored=True):
            row = found.asDict()
            changes.append((row["date"], row.get("kind", name), *(row[c] for c in ("rows_before", "removed", "restored", "rows_after"))))
    counts = spark.createDataFrame(changes, "date date, table_name string, rows_before long, removed long, restored long, rows_after long")
    tables = chosen.select("date").distinct().select("date", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    return tables.join(F.broadcast(counts), ["date", "table_name"], "left").na.fill(0)


def withdraw_stage_loads(spark: SparkSession, root: str) -> DataFrame:
    """Take back every rerun of a date from all nine histories; returns what that changed by date and table."""
    return withdraw(spark, catalog.item_stage(spark, root), catalog.poll_stage(spark, root), scratch_path(spark, "withdrawal"))


# ---------------------------------------------------------------------------------------------
# DuckDB statement.


def _rows_sql(first_loads: bool) -> str:
    """All rows of the nine histories as text: table, date, key and other columns."""
    stages = "WITH nothing AS (SELECT 1)"
    if first_loads:
        stages = "WITH " + ", ".join(f"{s} AS (SELECT s.* FROM main.{s} s SEMI JOIN firsts USING (date, staged_at))" for s in ("item_stage", "poll_stage"))
    values = H.ITEM_COLUMNS.removeprefix("date, game_id, ")
    return f"""{stages}
SELECT 'items' AS table_name, date, CAST(game_id AS VARCHAR) AS k, CAST(row({values}) AS VARCHAR) AS v FROM ({H.ITEM_HISTORY_SQL})
UNION ALL SELECT kind, date, CAST(row(game_id, link_id) AS VARCHAR), label FROM ({H.BRIDGE_HISTORY_SQL})
UNION ALL SELECT 'suggested_players_full', date, CAST(row(game_id, suggested_player_count, player_count_rating) AS VARCHAR),
  CAST(row(player_count_votes, total_votes_by_player_count, total_votes, perc_by_player_count, perc_total_votes,
           rank_by_player_count, player_count_recommendation) AS VARCHAR) FROM ({H.POLL_VOTE_HISTORY_SQL})
UNION ALL SELECT 'suggested_players', date, CAST(row(game_id, suggested_player_count, player_count_recommendation) AS VARCHAR), ''
FROM ({H.RECOMMENDATION_HISTORY_SQL})"""


WITHDRAW_STAGE_LOADS_SQL = f"""
WITH loads AS (SELECT date, staged_at FROM main.item_stage UNION SELECT date, staged_at FROM main.poll_stage),
firsts AS (SELECT date, min(staged_at) AS staged_at FROM loads GROUP BY date),
days AS (SELECT CAST(date AS DATE) AS date FROM loads GROUP BY date HAVING count(*) > 1),
names AS (SELECT unnest([{", ".join(f"'{t}'" for t in TABLES)}]) AS table_name),
b AS ({_rows_sql(False)}),
a AS ({_rows_sql(True)}),
c AS (
  SELECT table_name, date, count(*) AS rows_before, count(*) FILTER (WHERE a.k IS NULL) AS removed,
    count(*) FILTER (WHERE a.k IS NOT NULL AND a.v IS DISTINCT FROM b.v) AS restored, count(a.k) AS rows_after
  FROM b LEFT JOIN a USING (table_name, date, k) GROUP BY ALL)
SELECT date, table_name, coalesce(rows_before, 0) AS rows_before, coalesce(removed, 0) AS removed,
  coalesce(restored, 0) AS restored, coalesce(rows_after, 0) AS rows_after
FROM days CROSS JOIN names LEFT JOIN c USING (date, table_name)
"""
