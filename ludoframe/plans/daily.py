"""Daily models built from each date's current stage load.

Each function takes a session and the catalogue folder and returns a lazy DataFrame. The SQL
constants state the same results for DuckDB over the stage tables, as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoframe import catalog
from ludoframe.operators.bridges import bridge
from ludoframe.operators.polls import poll_recommendations as _recommendations
from ludoframe.operators.polls import poll_votes as _votes
from ludoframe.operators.snapshot import item_snapshot as _snapshot
from ludoframe.preset import DENIED_LABELS
from ludoframe.sources.stage import current_rows


def _current_items(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(catalog.item_stage(spark, root))


def _current_polls(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(catalog.poll_stage(spark, root))


def item_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed item snapshot of each date's current load, one row per staged row."""
    return _snapshot(_current_items(spark, root))


def _bridge(kind: str):
    def build(spark: SparkSession, root: str) -> DataFrame:
        return bridge(_current_items(spark, root), kind)

    build.__name__ = f"{kind}_bridge"
    build.__doc__ = f"Distinct links from items to their {kind} ids and labels, per date."
    return build


category_bridge = _bridge("category")
mechanic_bridge = _bridge("mechanic")
family_bridge = _bridge("family")
artist_bridge = _bridge("artist")
publisher_bridge = _bridge("publisher")
designer_bridge = _bridge("designer")


def poll_votes(spark: SparkSession, root: str) -> DataFrame:
    """Poll votes of each date's current load with totals, shares, rank and recommendation."""
    return _votes(_current_polls(spark, root))


def poll_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Winning options per item and player count of each date's current load."""
    return _recommendations(poll_votes(spark, root))


# ---------------------------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the stage tables.

CURRENT_ITEM_STAGE_SQL = """
SELECT s.* FROM item_stage s
JOIN (SELECT date, max(staged_at) AS staged_at FROM item_stage GROUP BY date) l
  ON s.date = l.date AND s.staged_at = l.staged_at
"""

CURRENT_POLL_STAGE_SQL = """
SELECT s.* FROM poll_stage s
JOIN (SELECT date, max(staged_at) AS staged_at FROM poll_stage GROUP BY date) l
  ON s.date = l.date AND s.staged_at = l.staged_at
"""

ITEM_SNAPSHOT_SQL = f"""
WITH cur AS ({CURRENT_ITEM_STAGE_SQL})
SELECT CAST(date AS DATE) AS date, game_id,
  CASE WHEN type = 'boardgameexpansion' THEN 'expansion' ELSE type END AS type,
  name, url,
  nullif(year_published, 0) AS year_published, nullif(min_players, 0) AS min_players,
  nullif(max_players, 0) AS max_players, nullif(play_time, 0) AS play_time,
  nullif(min_play_time, 0) AS min_play_time, nullif(max_play_time, 0) AS max_play_time,
  num_ratings, nullif(avg_rating, 0) AS avg_rating,
  nullif(standard_deviation_rating, 0) AS standard_deviation_rating,
  nullif(bayesian_avg_rating, 0) AS geek_rating,
  num_comments, num_complexity_ratings,
  nullif(avg_complexity_rating, 0) AS avg_complexity_rating,
  CASE WHEN avg_complexity_rating = 0 THEN NULL
       WHEN avg_complexity_rating < 2 THEN 'Light'
       WHEN avg_complexity_rating < 3 THEN 'Medium light'
       WHEN avg_complexity_rating < 4 THEN 'Medium heavy'
       WHEN avg_complexity_rating <= 5 THEN 'Heavy' END AS avg_complexity,
  num_own, num_wishlist, num_for_trade, num_want_in_trade,
  CAST(nullif(game_rank, 'Not Ranked') AS BIGINT) AS game_rank
FROM cur
"""


def bridge_sql(kind: str) -> str:
    """DuckDB statement of one bridge over the current item stage."""
    deny = ", ".join("'" + v.replace("'", "''") + "'" for v in DENIED_LABELS[kind])
    return f"""
WITH cur AS ({CURRENT_ITEM_STAGE_SQL}),
p AS (
  SELECT CAST(date AS DATE) AS date, game_id,
         string_split(boardgame_{kind}_id, '|,|') AS ids,
         string_split(boardgame_{kind}, '|,|') AS labels
  FROM cur),
e AS (
  SELECT date, game_id, ids, labels, unnest(range(1, least(len(ids), len(labels)) + 1)) AS i FROM p)
SELECT DISTINCT date, game_id,
  CAST(nullif(ids[i], '<NA>') AS BIGINT) AS {kind}_id, labels[i] AS {kind}
FROM e
WHERE labels[i] NOT IN ({deny}) AND ids[i] <> '<NA>'
"""


CATEGORY_BRIDGE_SQL = bridge_sql("category")
MECHANIC_BRIDGE_SQL = bridge_sql("mechanic")
FAMILY_BRIDGE_SQL = bridge_sql("family")
ARTIST_BRIDGE_SQL = bridge_sql("artist")
PUBLISHER_BRIDGE_SQL = bridge_sql("publisher")
DESIGNER_BRIDGE_SQL = bridge_sql("designer")

POLL_VOTES_SQL = f"""
WITH cur AS ({CURRENT_POLL_STAGE_SQL}),
p AS (
  SELECT CAST(date AS DATE) AS date, game_id, suggested_player_count,
         string_split(player_count_rating, '|,|') AS r, string_split(player_count_votes, '|,|') AS v
  FROM cur),
e AS (
  SELECT date, game_id, suggested_player_count, r, v, unnest(range(1, least(len(r), len(v)) + 1)) AS i FROM p),
d AS (
  SELECT DISTINCT date, game_id, suggested_player_count, r[i] AS player_count_rating,
         CAST(nullif(v[i], '<NA>') AS BIGINT) AS player_count_votes
  FROM e WHERE r[i] <> '<NA>' AND v[i] <> '<NA>'),
w AS (
  SELECT *,
    CAST(sum(player_count_votes) OVER (PARTITION BY date, game_id, suggested_player_count) AS BIGINT) AS total_votes_by_player_count,
    CAST(sum(player_count_votes) OVER (PARTITION BY date, game_id) AS BIGINT) AS total_votes,
    CAST(rank() OVER (PARTITION BY date, game_id, suggested_player_count ORDER BY player_count_votes DESC) AS BIGINT) AS rank_by_player_count
  FROM d)
SELECT date, game_id, suggested_player_count, player_count_rating, player_count_votes,
  total_votes_by_player_count, total_votes,
  CASE WHEN player_count_votes <> 0 THEN CAST(round(100 * player_count_votes / total_votes_by_player_count) AS BIGINT) END AS perc_by_player_count,
  CASE WHEN player_count_votes <> 0 THEN CAST(round(100 * player_count_votes / total_votes) AS BIGINT) END AS perc_total_votes,
  rank_by_player_count,
  CASE WHEN suffix(suggested_player_count, '+') THEN NULL
       WHEN total_votes_by_player_count < 5 THEN NULL
       WHEN rank_by_player_count = 1 THEN player_count_rating END AS player_count_recommendation
FROM w
"""

POLL_RECOMMENDATIONS_SQL = f"""
SELECT date, game_id, suggested_player_count, player_count_recommendation
FROM ({POLL_VOTES_SQL}) WHERE player_count_recommendation IS NOT NULL
"""
