"""History tables as the upsert of every stage load, in load order, leaves them.

These are the declarative forms: one distributed job computes the final history of any number
of loads. ``ludoframe.jobs.history_load`` writes the same rows incrementally to date-partitioned
tables; the two agree by construction and the tests hold them to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.operators.bridges import bridges_long
from ludoframe.operators.merge import merge_loads
from ludoframe.operators.polls import poll_recommendations, poll_votes
from ludoframe.operators.snapshot import item_snapshot
from ludoframe.preset import DENIED_LABELS, LINK_KINDS
from ludoframe.sources.stage import by_item

LOAD = "staged_at"

ITEM_KEY = ("date", "game_id")
BRIDGE_KEY = ("kind", "date", "game_id", "link_id")
POLL_VOTE_KEY = ("date", "game_id", "suggested_player_count", "player_count_rating")
RECOMMENDATION_KEY = ("date", "game_id", "suggested_player_count", "player_count_recommendation")


def item_loads(item_stage: DataFrame) -> DataFrame:
    """Item snapshot rows of every load, tagged with the load time."""
    return item_snapshot(by_item(item_stage.withColumn("date", F.to_date("date"))), keep=[LOAD])


def bridge_loads(item_stage: DataFrame, kinds: Sequence[str] = LINK_KINDS) -> DataFrame:
    """Bridge rows of every load and kind: ``(staged_at, kind, date, game_id, link_id, label)``."""
    return bridges_long(item_stage, kinds, keep=[LOAD])


def poll_vote_loads(poll_stage: DataFrame) -> DataFrame:
    """Poll votes of every load, each scored within its own load."""
    return poll_votes(poll_stage, keep=[LOAD])


def recommendation_loads(poll_stage: DataFrame) -> DataFrame:
    """Winning options of every load, each from its own load's votes."""
    return poll_recommendations(poll_vote_loads(poll_stage), keep=[LOAD])


def item_history_from(item_stage: DataFrame) -> DataFrame:
    return merge_loads(item_loads(item_stage), ITEM_KEY, ("date", LOAD), LOAD, drop=[LOAD])


def bridge_history_from(item_stage: DataFrame, kinds: Sequence[str] = LINK_KINDS) -> DataFrame:
    return merge_loads(bridge_loads(item_stage, kinds), BRIDGE_KEY, ("kind", "date", LOAD), LOAD, drop=[LOAD])


def poll_vote_history_from(poll_stage: DataFrame) -> DataFrame:
    return merge_loads(poll_vote_loads(poll_stage), POLL_VOTE_KEY, ("date", LOAD), LOAD, drop=[LOAD])


def recommendation_history_from(poll_stage: DataFrame) -> DataFrame:
    """Keyed by all its columns, so the merge is the distinct union of every load's rows."""
    return recommendation_loads(poll_stage).drop(LOAD).distinct()


def item_history(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot history: one row per date and item, from the latest accepted load holding it."""
    return item_history_from(catalog.item_stage(spark, root))


def bridge_history(spark: SparkSession, root: str) -> DataFrame:
    """Bridge history of all six kinds: one row per kind, date, item and link id."""
    return bridge_history_from(catalog.item_stage(spark, root))


def poll_vote_history(spark: SparkSession, root: str) -> DataFrame:
    return poll_vote_history_from(catalog.poll_stage(spark, root))


def recommendation_history(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_history_from(catalog.poll_stage(spark, root))


# ---- histories as the input of analyses --------------------------------------------------------


def _boundary_date(item_stage: DataFrame, pick: Callable, beyond: Callable) -> dt.date | None:
    """The first or last date with history rows, found by merging single dates only.

    Starts at the stage's own boundary and moves on only past dates whose loads are all refused.
    """
    day, rest = F.col("date").cast("date"), item_stage
    while (date := rest.agg(pick(day)).first()[0]) is not None:
        if not item_history_from(rest.where(day == F.lit(date))).isEmpty():
            return date
        rest = rest.where(beyond(day, F.lit(date)))
    return None


@dataclass
class Histories:
    """Stored histories as analyses read them.

    ``first_date`` and ``last_date`` are plain dates, so that filters on them prune partitions.
    """

    items: DataFrame
    bridges: DataFrame
    votes: DataFrame
    recommendations: DataFrame | None = None

    def links(self, *kinds: str) -> DataFrame:
        """The rows of ``bridges`` of some kinds."""
        return self.bridges.where(F.col("kind").isin(*kinds))

    @cached_property
    def first_date(self) -> dt.date | None:
        return self.items.agg(F.min("date")).first()[0]

    @cached_property
    def last_date(self) -> dt.date | None:
        return self.items.agg(F.max("date")).first()[0]


class StageHistories(Histories):
    """Histories merged on the fly from a catalogue folder's stage loads, each planned when first used.

    Filters on the boundary dates reach the stage before its loads are merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @cached_property
    def items(self) -> DataFrame:
        return item_history(self.spark, self.root)

    @cached_property
    def bridges(self) -> DataFrame:
        return bridge_history(self.spark, self.root)

    def links(self, *kinds: str) -> DataFrame:
        """Other kinds are neither unpacked nor merged."""
        return bridge_history_from(catalog.item_stage(self.spark, self.root), kinds)

    @cached_property
    def votes(self) -> DataFrame:
        return poll_vote_history(self.spark, self.root)

    @cached_property
    def recommendations(self) -> DataFrame:
        return recommendation_history(self.spark, self.root)

    @cached_property
    def first_date(self) -> dt.date | None:
        return _boundary_date(catalog.item_stage(self.spark, self.root), F.min, lambda day, date: day > date)

    @cached_property
    def last_date(self) -> dt.date | None:
        return _boundary_date(catalog.item_stage(self.spark, self.root), F.max, lambda day, date: day < date)


def over_histories(analysis: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an analysis of ``Histories`` callable with a session and a catalogue folder.

    ``analysis(spark, root)`` merges the folder's stage loads; ``analysis.of(histories)`` reads
    given histories, such as stored tables.
    """

    @wraps(analysis)
    def query(spark: SparkSession, root: str, **options) -> DataFrame:
        return analysis(StageHistories(spark, root), **options)

    query.of = analysis
    return query


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

_SNAPSHOT_EXPRS = """
  CAST(date AS DATE) AS date, game_id,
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
"""

ITEM_COLUMNS = (
    "date, game_id, type, name, url, year_published, min_players, max_players, play_time, "
    "min_play_time, max_play_time, num_ratings, avg_rating, standard_deviation_rating, geek_rating, "
    "num_comments, num_complexity_ratings, avg_complexity_rating, avg_complexity, num_own, "
    "num_wishlist, num_for_trade, num_want_in_trade, game_rank"
)

_ACCEPTED_ITEMS_SQL = f"""
WITH s AS (SELECT DISTINCT staged_at, {_SNAPSHOT_EXPRS} FROM item_stage),
bad AS (
  SELECT DISTINCT date, staged_at FROM (
    SELECT date, staged_at, game_id, count(*) AS n FROM s GROUP BY ALL)
  WHERE n > 1 OR game_id IS NULL OR date IS NULL),
acc AS (SELECT s.* FROM s ANTI JOIN bad ON s.date IS NOT DISTINCT FROM bad.date AND s.staged_at = bad.staged_at)
"""

ITEM_HISTORY_SQL = f"""{_ACCEPTED_ITEMS_SQL}
SELECT {ITEM_COLUMNS} FROM acc
QUALIFY row_number() OVER (PARTITION BY date, game_id ORDER BY staged_at DESC) = 1
"""

_ITEM_VALUES = ITEM_COLUMNS.removeprefix("date, game_id, ")

ITEM_HISTORY_AS_RECORDED_SQL = f"""{_ACCEPTED_ITEMS_SQL},
begun AS (
  SELECT * FROM acc
  WINDOW w AS (PARTITION BY date, game_id ORDER BY staged_at)
  QUALIFY row_number() OVER w = 1 OR lag(row({_ITEM_VALUES})) OVER w IS DISTINCT FROM row({_ITEM_VALUES}))
SELECT date, game_id, staged_at AS recorded_from,
  lead(staged_at) OVER (PARTITION BY date, game_id ORDER BY staged_at) AS recorded_to, {_ITEM_VALUES}
FROM begun
"""

LIVE_RANK_CHANGES_SQL = f"""{_ACCEPTED_ITEMS_SQL},
counted AS (
  SELECT game_id, date, staged_at, game_rank FROM acc
  QUALIFY date >= max(date) OVER (PARTITION BY game_id ORDER BY staged_at, date)),
known AS (
  SELECT game_id, date, staged_at, lag(date) OVER w AS prev_date, lag(game_rank) OVER w AS prev_rank, game_rank AS rank
  FROM counted WINDOW w AS (PARTITION BY game_id ORDER BY staged_at, date))
SELECT * FROM known WHERE prev_date IS NOT NULL AND prev_rank IS DISTINCT FROM rank
"""


def _bridge_union_sql() -> str:
    parts = []
    for kind in LINK_KINDS:
        deny = ", ".join("'" + v.replace("'", "''") + "'" for v in DENIED_LABELS[kind])
        parts.append(f"""
  SELECT DISTINCT staged_at, '{kind}' AS kind, date, game_id,
         CAST(nullif(ids[i], '<NA>') AS BIGINT) AS link_id, labels[i] AS label
  FROM (SELECT staged_at, CAST(date AS DATE) AS date, game_id, ids, labels,
               unnest(range(1, least(len(ids), len(labels)) + 1)) AS i
        FROM (SELECT staged_at, date, game_id, string_split(boardgame_{kind}_id, '|,|') AS ids,
                     string_split(boardgame_{kind}, '|,|') AS labels FROM item_stage))
  WHERE labels[i] NOT IN ({deny}) AND ids[i] <> '<NA>'""")
    return " UNION ALL ".join(parts)


BRIDGE_LOADS_SQL = _bridge_union_sql()

BRIDGE_HISTORY_SQL = f"""
WITH s AS ({BRIDGE_LOADS_SQL}),
bad AS (
  SELECT DISTINCT kind, date, staged_at FROM (
    SELECT kind, date, staged_at, game_id, link_id, count(*) AS n FROM s GROUP BY ALL)
  WHERE n > 1 OR game_id IS NULL OR link_id IS NULL OR date IS NULL),
acc AS (SELECT s.* FROM s ANTI JOIN bad ON s.kind = bad.kind AND s.date IS NOT DISTINCT FROM bad.date AND s.staged_at = bad.staged_at)
SELECT kind, date, game_id, link_id, label FROM acc
QUALIFY row_number() OVER (PARTITION BY kind, date, game_id, link_id ORDER BY staged_at DESC) = 1
"""

POLL_VOTE_LOADS_SQL = """
WITH p AS (
  SELECT staged_at, CAST(date AS DATE) AS date, game_id, suggested_player_count,
         string_split(player_count_rating, '|,|') AS r, string_split(player_count_votes, '|,|') AS v
  FROM poll_stage),
e AS (
  SELECT staged_at, date, game_id, suggested_player_count, r, v,
         unnest(range(1, least(len(r), len(v)) + 1)) AS i FROM p),
d AS (
  SELECT DISTINCT staged_at, date, game_id, suggested_player_count, r[i] AS player_count_rating,
         CAST(nullif(v[i], '<NA>') AS BIGINT) AS player_count_votes
  FROM e WHERE r[i] <> '<NA>' AND v[i] <> '<NA>'),
w AS (
  SELECT *,
    CAST(sum(player_count_votes) OVER (PARTITION BY staged_at, date, game_id, suggested_player_count) AS BIGINT) AS total_votes_by_player_count,
    CAST(sum(player_count_votes) OVER (PARTITION BY staged_at, date, game_id) AS BIGINT) AS total_votes,
    CAST(rank() OVER (PARTITION BY staged_at, date, game_id, suggested_player_count ORDER BY player_count_votes DESC) AS BIGINT) AS rank_by_player_count
  FROM d)
SELECT staged_at, date, game_id, suggested_player_count, player_count_rating, player_count_votes,
  total_votes_by_player_count, total_votes,
  CASE WHEN player_count_votes <> 0 THEN CAST(round(100 * player_count_votes / total_votes_by_player_count) AS BIGINT) END AS perc_by_player_count,
  CASE WHEN player_count_votes <> 0 THEN CAST(round(100 * player_count_votes / total_votes) AS BIGINT) END AS perc_total_votes,
  rank_by_player_count,
  CASE WHEN suffix(suggested_player_count, '+') THEN NULL
       WHEN total_votes_by_player_count < 5 THEN NULL
       WHEN rank_by_player_count = 1 THEN player_count_rating END AS player_count_recommendation
FROM w
"""

POLL_VOTE_HISTORY_SQL = f"""
WITH s AS ({POLL_VOTE_LOADS_SQL}),
bad AS (
  SELECT DISTINCT date, staged_at FROM (
    SELECT date, staged_at, game_id, suggested_player_count, player_count_rating, count(*) AS n FROM s GROUP BY ALL)
  WHERE n > 1 OR game_id IS NULL OR date IS NULL OR suggested_player_count IS NULL OR player_count_rating IS NULL),
acc AS (SELECT s.* FROM s ANTI JOIN bad ON s.date IS NOT DISTINCT FROM bad.date AND s.staged_at = bad.staged_at)
SELECT date, game_id, suggested_player_count, player_count_rating, player_count_votes,
  total_votes_by_player_count, total_votes, perc_by_player_count, perc_total_votes,
  rank_by_player_count, player_count_recommendation
FROM acc
QUALIFY row_number() OVER (PARTITION BY date, game_id, suggested_player_count, player_count_rating ORDER BY staged_at DESC) = 1
"""

RECOMMENDATION_HISTORY_SQL = f"""
SELECT DISTINCT date, game_id, suggested_player_count, player_count_recommendation
FROM ({POLL_VOTE_LOADS_SQL}) WHERE player_count_recommendation IS NOT NULL
"""

PERIOD_TRENDS_SQL = f"""
WITH items AS ({ITEM_HISTORY_SQL}), links AS ({BRIDGE_HISTORY_SQL}),
spans AS (
  SELECT date, 'day' AS period, date AS period_start FROM items UNION
  SELECT date, 'week', CAST(date_trunc('week', date) AS DATE) FROM items UNION
  SELECT date, 'month', CAST(date_trunc('month', date) AS DATE) FROM items UNION
  SELECT date, 'all', (SELECT min(date) FROM items) FROM items),
figures AS (
  SELECT period, period_start, type, count(DISTINCT date) AS snapshot_days, count(DISTINCT game_id) AS items,
    avg(avg_rating) AS mean_rating, min(game_rank) AS best_rank
  FROM items JOIN spans USING (date) GROUP BY GROUPING SETS ((period, period_start, type), (period, period_start))),
credits AS (
  SELECT period, period_start, type, count(DISTINCT link_id) AS designers
  FROM items JOIN links USING (date, game_id) JOIN spans USING (date)
  WHERE kind = 'designer' GROUP BY GROUPING SETS ((period, period_start, type), (period, period_start)))
SELECT f.period, f.period_start, f.type, snapshot_days, items, coalesce(designers, 0) AS designers, mean_rating, best_rank
FROM figures f LEFT JOIN credits c
  ON f.period = c.period AND f.period_start = c.period_start AND f.type IS NOT DISTINCT FROM c.type
"""
