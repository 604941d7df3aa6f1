"""Analyses over the snapshot, bridge and poll histories, and over the daily poll models.

An analysis of the histories runs on a catalogue folder, or through its ``of`` on stored history
tables, of which it reads only the columns and dates it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoframe.functions.dates import calendar_days
from ludoframe.plans import daily
from ludoframe.plans.history import BRIDGE_HISTORY_SQL, ITEM_COLUMNS, ITEM_HISTORY_SQL, POLL_VOTE_HISTORY_SQL, Histories, over_histories
from ludoframe.preset import CROWDFUNDING_PREFIX, LINK_KINDS, OPEN_ENDED_SUFFIX, POLL_QUORUM


def membership_flag(rows: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 when ``key`` is among ``members``' keys, else 0; never adds or drops rows.

    The member keys are made distinct first (map-side), so the left join cannot multiply rows.
    """
    keys = members.select(key).distinct().withColumn(flag, F.lit(1).cast("long"))
    return rows.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(0).cast("long")))


# ---- registered analyses ----------------------------------------------------------------------


@over_histories
def latest_item_snapshot(h: Histories) -> DataFrame:
    """Item history rows at the most recent snapshot date."""
    return h.items.where(F.col("date") == F.lit(h.last_date))


@over_histories
def crowdfunding_cohort(h: Histories, prefix: str = CROWDFUNDING_PREFIX) -> DataFrame:
    """Latest snapshot with a flag for items ever credited with a crowdfunding family."""
    columns = ["date", "year_published", "game_id", "avg_complexity_rating", "avg_rating", "type"]
    crowdfunded = h.links("family").where(F.col("label").startswith(prefix))
    flagged = membership_flag(latest_item_snapshot.of(h).select(columns), crowdfunded, "game_id", "crowdfunding_flag")
    return flagged.select(*columns, "crowdfunding_flag")


@over_histories
def crowdfunding_comparison(h: Histories) -> DataFrame:
    """Crowdfunded items against the rest on the latest date: counts and mean ratings by type."""
    cohort = crowdfunding_cohort.of(h)
    return cohort.groupBy("crowdfunding_flag", "type").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("avg_rating").alias("rated_items"),
        F.avg("avg_rating").alias("mean_rating"),
        F.avg("avg_complexity_rating").alias("mean_complexity"),
    )


@over_histories
def mechanic_popularity(h: Histories) -> DataFrame:
    """Per date and mechanic: items using it and their mean rating.

    Both histories are keyed so that a (date, mechanic, item) occurs once after the join,
    which makes plain counts and means equal to their per-distinct-item forms.
    """
    mech = h.links("mechanic").select("date", "game_id", F.col("link_id").alias("mechanic_id"))
    joined = mech.join(h.items.select("date", "game_id", "avg_rating"), ["date", "game_id"])
    return joined.groupBy("date", "mechanic_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("avg_rating").alias("rated_items"),
        F.avg("avg_rating").alias("mean_rating"),
    )


@over_histories
def weekly_calendar_rollup(h: Histories) -> DataFrame:
    """Snapshot coverage per calendar week; dates outside the calendar form one NULL week.

    The calendar has one row per day of a fixed range, so it is broadcast.
    """
    cal = calendar_days(h.items.sparkSession).select("date", "year", "week_of_year")
    joined = h.items.select("date", "game_id").join(F.broadcast(cal), "date", "left")
    return joined.groupBy("year", "week_of_year").agg(
        F.count_distinct("date").alias("snapshot_days"),
        F.count_distinct("game_id").alias("items"),
        F.count(F.lit(1)).alias("row_count"),
    )


@over_histories
def designer_portfolio(h: Histories) -> DataFrame:
    """Per designer on the latest date: items, mean ratings and best rank."""
    last = F.lit(h.last_date)
    items = h.items.where(F.col("date") == last).select("game_id", "avg_rating", "geek_rating", "game_rank")
    designers = h.links("designer").where(F.col("date") == last)
    joined = designers.select(F.col("link_id").alias("designer_id"), "label", "game_id").join(items, "game_id")
    # one row per (designer, item) after the keyed join, so plain means are per-item means
    per_item = joined.groupBy("designer_id", "game_id").agg(
        F.min("label").alias("label"),
        F.first("avg_rating").alias("avg_rating"),
        F.first("geek_rating").alias("geek_rating"),
        F.first("game_rank").alias("game_rank"),
    )
    return per_item.groupBy("designer_id").agg(
        F.min("label").alias("designer"),
        F.count(F.lit(1)).alias("items"),
        F.avg("avg_rating").alias("mean_rating"),
        F.avg("geek_rating").alias("mean_geek_rating"),
        F.min("game_rank").alias("best_rank"),
    )


@over_histories
def publisher_catalogue_growth(h: Histories) -> DataFrame:
    """Items credited per publisher on the first and last snapshot dates, and the change."""
    first, last = F.lit(h.first_date), F.lit(h.last_date)
    pubs = h.links("publisher").where((F.col("date") == first) | (F.col("date") == last))
    counts = pubs.groupBy(F.col("link_id").alias("publisher_id")).agg(
        F.count_distinct(F.when(F.col("date") == first, F.col("game_id"))).alias("items_first"),
        F.count_distinct(F.when(F.col("date") == last, F.col("game_id"))).alias("items_last"),
    )
    return counts.withColumn("change", F.col("items_last") - F.col("items_first"))


@over_histories
def rank_movers(h: Histories, top: int = 20) -> DataFrame:
    """The items whose overall rank improved most between the first and last snapshot dates."""
    first, last = F.lit(h.first_date), F.lit(h.last_date)
    ranked = h.items.where(F.col("game_rank").isNotNull())
    a = ranked.where(F.col("date") == first).select("game_id", F.col("game_rank").alias("first_rank"))
    b = ranked.where(F.col("date") == last).select("game_id", F.col("game_rank").alias("last_rank"))
    gains = a.join(b, "game_id").withColumn("rank_gain", F.col("first_rank") - F.col("last_rank"))
    # top-k: per-partition top `top`, then one merge of at most partitions x `top` rows
    best = gains.orderBy(F.col("rank_gain").desc(), F.col("game_id").asc()).limit(top)
    pos = F.row_number().over(Window.orderBy(F.col("rank_gain").desc(), F.col("game_id").asc())).cast("long")
    return best.select(pos.alias("position"), "game_id", "first_rank", "last_rank", "rank_gain")


@over_histories
def new_items(h: Histories) -> DataFrame:
    """Items first seen after the first snapshot date, with that day's name and type."""
    first_all = F.lit(h.first_date)
    per_item = h.items.groupBy("game_id").agg(
        F.min("date").alias("first_date"), F.min_by(F.struct("name", "type"), F.col("date")).alias("_r")
    )
    return per_item.where(F.col("first_date") > first_all).select(
        "game_id", "first_date", F.col("_r.name").alias("name"), F.col("_r.type").alias("type")
    )


@over_histories
def vanished_items(h: Histories) -> DataFrame:
    """Items absent from the latest snapshot, with their last date and that day's name."""
    last_all = F.lit(h.last_date)
    per_item = h.items.groupBy("game_id").agg(
        F.max("date").alias("last_date"), F.max_by(F.col("name"), F.col("date")).alias("name")
    )
    return per_item.where(F.col("last_date") < last_all).select("game_id", "last_date", "name")


@over_histories
def label_renames(h: Histories) -> DataFrame:
    """Link ids that carried more than one label, with the date span of each label.

    Spans are aggregated per (kind, id, label) first; the window then sees one row per label.
    """
    spans = h.bridges.groupBy("kind", "link_id", "label").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    labels = F.count(F.lit(1)).over(Window.partitionBy("kind", "link_id"))
    return spans.withColumn("_labels", labels).where(F.col("_labels") > 1).drop("_labels")


@over_histories
def rank_change_log(h: Histories) -> DataFrame:
    """Each item and date whose overall rank differs (NULL-safe) from the item's previous date."""
    w = Window.partitionBy("game_id").orderBy("date")
    prev = h.items.select(
        "game_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("game_rank").over(w).alias("prev_rank"),
        F.col("game_rank").alias("rank"),
    )
    return prev.where(F.col("prev_date").isNotNull() & ~F.col("rank").eqNullSafe(F.col("prev_rank")))


@over_histories
def daily_rating_totals(h: Histories) -> DataFrame:
    """Per date and type: items, total ratings and ratings added since the type's previous date."""
    totals = h.items.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("items"), F.sum("num_ratings").cast("long").alias("total_ratings")
    )
    prev = F.lag("total_ratings").over(Window.partitionBy("type").orderBy("date"))
    return totals.withColumn("new_ratings", (F.col("total_ratings") - prev).cast("long"))


@over_histories
def expansion_share_by_year(h: Histories) -> DataFrame:
    """Per publication year on the latest snapshot: base games, expansions and expansion share."""
    latest = latest_item_snapshot.of(h)
    counts = latest.groupBy("year_published").agg(
        F.count_if(F.col("type") == F.lit("boardgame")).cast("long").alias("boardgames"),
        F.count_if(F.col("type") == F.lit("expansion")).cast("long").alias("expansions"),
    )
    both = F.col("boardgames") + F.col("expansions")
    return counts.withColumn(
        "expansion_share", F.when(both > 0, F.col("expansions").cast("double") / both)
    )


@over_histories
def calendar_coverage(h: Histories) -> DataFrame:
    """Every day of the calendar with its date parts and the number of items in that day's snapshot.

    A missed snapshot shows as 0. The counts are one row per snapshot date.
    """
    items = h.items.groupBy("date").agg(F.count(F.lit(1)).alias("items"))
    return calendar_days(h.items.sparkSession).join(items, "date", "left").withColumn("items", F.coalesce("items", F.lit(0)).cast("long"))


@over_histories
def item_profiles(h: Histories) -> DataFrame:
    """One wide row per item of the latest snapshot: its figures, its links of each kind and its best player counts.

    Lists are ordered (links by id, player counts by length, then text) and empty rather than NULL.
    """
    last = F.col("date") == F.lit(h.last_date)
    plural = {kind: f"{kind[:-1]}ies" if kind.endswith("y") else f"{kind}s" for kind in LINK_KINDS}

    def labels(kind: str) -> F.Column:
        links = F.collect_list(F.when(F.col("kind") == kind, F.struct("link_id", "label")))
        return F.transform(F.array_sort(links), lambda link: link["label"]).alias(plural[kind])

    links = h.bridges.where(last).groupBy("game_id").agg(*map(labels, LINK_KINDS))
    count = F.col("suggested_player_count")
    counts = F.array_sort(F.collect_set(F.struct(F.length(count).alias("length"), count.alias("text"))))
    best = h.votes.where(last & (F.col("player_count_recommendation") == "Best")).groupBy("game_id").agg(
        F.transform(counts, lambda c: c["text"]).alias("best_player_counts")
    )
    lists = [*(plural[k] for k in ("category", "mechanic", "family", "designer", "artist", "publisher")), "best_player_counts"]
    return latest_item_snapshot.of(h).join(links, "game_id", "left").join(best, "game_id", "left").select(
        "date", "game_id", "name", "type", "year_published", "avg_rating", "geek_rating", "game_rank", "avg_complexity",
        *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists),
    )


@over_histories
def item_validity_history(h: Histories) -> DataFrame:
    """The item history as validity periods: one row per unbroken stretch of equal snapshots of an item.

    A snapshot date without the item ends its stretch; a day without any snapshot does not. The
    snapshot dates, one row each, are numbered and broadcast; all else works within one item's rows.
    """
    dates = h.items.select("date").distinct().withColumn("_n", F.row_number().over(Window.orderBy("date")))
    values = [c for c in h.items.columns if c not in ("date", "game_id")]
    by_date = Window.partitionBy("game_id").orderBy("date")
    row = F.struct("_n", *values)
    before = F.lag(row).over(by_date)
    same = (before["_n"] == F.col("_n") - 1) & reduce(lambda a, b: a & b, [before[c].eqNullSafe(F.col(c)) for c in values])
    marked = h.items.join(F.broadcast(dates), "date").withColumn("_opens", ~F.coalesce(same, F.lit(False)))
    edges = marked.withColumn("_closes", F.coalesce(F.lead("_opens").over(by_date), F.lit(True))).where("_opens OR _closes")
    ends = edges.withColumn("valid_to", F.when(F.col("_closes"), F.col("date")).otherwise(F.lead("date").over(by_date)))
    return ends.where("_opens").select("game_id", F.col("date").alias("valid_from"), "valid_to", *values)


@over_histories
def rating_turning_points(h: Histories, least: int = 3) -> DataFrame:
    """Per item, the date on which its average rating shifted most clearly to another level.

    Each date from which at least ``least`` ratings remain on either side splits the item's series in two; the
    best split leaves the least squared error around the means of its sides, and the earliest of equal ones
    counts. ``strength`` is the share of the whole series' squared error that it explains. Items with fewer
    than twice ``least`` ratings, or with equal ones only, have none. An item has one row per snapshot date.
    """
    item, by_date = Window.partitionBy("game_id"), Window.partitionBy("game_id").orderBy("date")
    rated = h.items.select("game_id", "date", "avg_rating").where("avg_rating IS NOT NULL AND NOT isnan(avg_rating)")
    n, mean = F.count(F.lit(1)).over(item), F.avg("avg_rating").over(item)
    varied = F.max("avg_rating").over(item) > F.min("avg_rating").over(item)
    series = rated.select("*", n.alias("n"), mean.alias("mean"), varied.alias("varied")).where((F.col("n") >= 2 * least) & F.col("varied"))
    # Around the mean, what one side lies above the other lies below, so one running sum tells both.
    gap = F.col("avg_rating") - F.col("mean")
    sides = series.select("*", (F.row_number().over(by_date) - 1).alias("before"), (F.sum(gap).over(by_date) - gap).alias("above"), F.sum(gap * gap).over(item).alias("total"))
    splits = sides.where(F.col("before").between(least, F.col("n") - least))
    explained = F.col("above") ** 2 * (1 / F.col("before") + 1 / (F.col("n") - F.col("before")))
    splits = splits.withColumn("explained", explained).withColumn("most", F.max("explained").over(item))
    best = splits.where(F.col("most") - F.col("explained") < 1e-9 * F.col("total")).groupBy("game_id").agg(F.min_by(F.struct("date", "mean", "above", "before", "n", "explained", "total"), "date").alias("s"))
    return best.select(
        "game_id",
        "s.date",
        (F.col("s.mean") + F.col("s.above") / F.col("s.before")).alias("mean_before"),
        (F.col("s.mean") - F.col("s.above") / (F.col("s.n") - F.col("s.before"))).alias("mean_after"),
        F.round(F.col("s.explained") / F.col("s.total"), 4).alias("strength"),
    )


def best_player_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """On the latest poll date: items recommended at each player count, per recommendation."""
    recs = daily.poll_recommendations(spark, root)
    latest = recs.where(F.col("date") == recs.select(F.max("date")).scalar())
    return latest.groupBy("suggested_player_count", "player_count_recommendation").agg(
        F.count_distinct("game_id").alias("items")
    )


def poll_quorum_coverage(spark: SparkSession, root: str, quorum: int = POLL_QUORUM) -> DataFrame:
    """Per date: polled items, items with a recommendation, player-count groups and those at quorum.

    Aggregated in two steps (group, then item) so each level counts plain rows instead of
    several distinct aggregates over the whole day.
    """
    votes = daily.poll_votes(spark, root)
    groups = votes.groupBy("date", "game_id", "suggested_player_count").agg(
        F.max(F.col("player_count_recommendation").isNotNull().cast("int")).alias("has_rec"),
        F.max(
            (
                ~F.endswith(F.col("suggested_player_count"), F.lit(OPEN_ENDED_SUFFIX))
                & (F.col("total_votes_by_player_count") >= F.lit(quorum))
            ).cast("int")
        ).alias("at_quorum"),
    )
    items = groups.groupBy("date", "game_id").agg(
        F.max("has_rec").alias("has_rec"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("at_quorum").alias("at_quorum"),
    )
    return items.groupBy("date").agg(
        F.count(F.lit(1)).alias("items_polled"),
        F.sum("has_rec").cast("long").alias("items_recommended"),
        F.sum("groups").cast("long").alias("player_count_groups"),
        F.sum("at_quorum").cast("long").alias("groups_at_quorum"),
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

_H = f"WITH ih AS ({ITEM_HISTORY_SQL}), bh AS ({BRIDGE_HISTORY_SQL})"

LATEST_ITEM_SNAPSHOT_SQL = f"""{_H}
SELECT {ITEM_COLUMNS} FROM ih WHERE date = (SELECT max(date) FROM ih)
"""

CROWDFUNDING_COHORT_SQL = f"""{_H}
SELECT date, year_published, game_id, avg_complexity_rating, avg_rating, type,
  CAST(CASE WHEN game_id IN (SELECT game_id FROM bh WHERE kind = 'family' AND starts_with(label, 'Crowdfunding'))
       THEN 1 ELSE 0 END AS BIGINT) AS crowdfunding_flag
FROM ih WHERE date = (SELECT max(date) FROM ih)
"""

CROWDFUNDING_COMPARISON_SQL = f"""
SELECT crowdfunding_flag, type, count(*) AS items, count(avg_rating) AS rated_items,
  avg(avg_rating) AS mean_rating, avg(avg_complexity_rating) AS mean_complexity
FROM ({CROWDFUNDING_COHORT_SQL}) GROUP BY crowdfunding_flag, type
"""

MECHANIC_POPULARITY_SQL = f"""{_H}
SELECT b.date, b.link_id AS mechanic_id, count(DISTINCT b.game_id) AS items,
  count(DISTINCT CASE WHEN i.avg_rating IS NOT NULL THEN b.game_id END) AS rated_items,
  avg(i.avg_rating) AS mean_rating
FROM bh b JOIN ih i ON b.date = i.date AND b.game_id = i.game_id
WHERE b.kind = 'mechanic' GROUP BY b.date, b.link_id
"""

WEEKLY_CALENDAR_ROLLUP_SQL = f"""{_H},
cal AS (SELECT CAST(d AS DATE) AS date, CAST(year(d) AS BIGINT) AS year,
               CAST(strftime(d, '%W') AS BIGINT) AS week_of_year
        FROM range(DATE '2024-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT c.year, c.week_of_year, count(DISTINCT i.date) AS snapshot_days,
  count(DISTINCT i.game_id) AS items, count(*) AS row_count
FROM ih i LEFT JOIN cal c ON i.date = c.date GROUP BY c.year, c.week_of_year
"""

DESIGNER_PORTFOLIO_SQL = f"""{_H},
l AS (SELECT max(date) AS d FROM ih),
j AS (SELECT b.link_id AS designer_id, b.label, i.game_id, i.avg_rating, i.geek_rating, i.game_rank
      FROM bh b JOIN ih i ON b.game_id = i.game_id AND b.date = i.date
      WHERE b.kind = 'designer' AND b.date = (SELECT d FROM l)),
per_item AS (SELECT designer_id, game_id, min(label) AS label, any_value(avg_rating) AS avg_rating,
                    any_value(geek_rating) AS geek_rating, any_value(game_rank) AS game_rank
             FROM j GROUP BY designer_id, game_id)
SELECT designer_id, min(label) AS designer, count(*) AS items, avg(avg_rating) AS mean_rating,
  avg(geek_rating) AS mean_geek_rating, min(game_rank) AS best_rank
FROM per_item GROUP BY designer_id
"""

PUBLISHER_CATALOGUE_GROWTH_SQL = f"""{_H},
b AS (SELECT min(date) AS f, max(date) AS l FROM ih)
SELECT link_id AS publisher_id,
  count(DISTINCT CASE WHEN date = (SELECT f FROM b) THEN game_id END) AS items_first,
  count(DISTINCT CASE WHEN date = (SELECT l FROM b) THEN game_id END) AS items_last,
  count(DISTINCT CASE WHEN date = (SELECT l FROM b) THEN game_id END)
   - count(DISTINCT CASE WHEN date = (SELECT f FROM b) THEN game_id END) AS change
FROM bh WHERE kind = 'publisher' AND (date = (SELECT f FROM b) OR date = (SELECT l FROM b))
GROUP BY link_id
"""

RANK_MOVERS_SQL = f"""{_H},
b AS (SELECT min(date) AS f, max(date) AS l FROM ih),
g AS (SELECT x.game_id, x.game_rank AS first_rank, y.game_rank AS last_rank,
             x.game_rank - y.game_rank AS rank_gain
      FROM ih x JOIN ih y ON x.game_id = y.game_id
      WHERE x.date = (SELECT f FROM b) AND y.date = (SELECT l FROM b)
        AND x.game_rank IS NOT NULL AND y.game_rank IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rank_gain DESC, game_id) AS BIGINT) AS position,
  game_id, first_rank, last_rank, rank_gain
FROM g ORDER BY rank_gain DESC, game_id LIMIT 20
"""

NEW_ITEMS_SQL = f"""{_H}
SELECT game_id, date AS first_date, name, type FROM ih
QUALIFY date = min(date) OVER (PARTITION BY game_id) AND date > (SELECT min(date) FROM ih)
"""

VANISHED_ITEMS_SQL = f"""{_H}
SELECT game_id, date AS last_date, name FROM ih
QUALIFY date = max(date) OVER (PARTITION BY game_id) AND date < (SELECT max(date) FROM ih)
"""

LABEL_RENAMES_SQL = f"""{_H}
SELECT kind, link_id, label, min(date) AS first_date, max(date) AS last_date
FROM bh GROUP BY kind, link_id, label
QUALIFY count(*) OVER (PARTITION BY kind, link_id) > 1
"""

RANK_CHANGE_LOG_SQL = f"""{_H},
p AS (SELECT game_id, date, lag(date) OVER w AS prev_date, lag(game_rank) OVER w AS prev_rank, game_rank AS rank
      FROM ih WINDOW w AS (PARTITION BY game_id ORDER BY date))
SELECT game_id, date, prev_date, prev_rank, rank FROM p
WHERE prev_date IS NOT NULL AND rank IS DISTINCT FROM prev_rank
"""

DAILY_RATING_TOTALS_SQL = f"""{_H},
t AS (SELECT date, type, count(*) AS items, CAST(sum(num_ratings) AS BIGINT) AS total_ratings FROM ih GROUP BY date, type)
SELECT date, type, items, total_ratings,
  total_ratings - lag(total_ratings) OVER (PARTITION BY type ORDER BY date) AS new_ratings
FROM t
"""

EXPANSION_SHARE_BY_YEAR_SQL = f"""
SELECT year_published,
  count(*) FILTER (WHERE type = 'boardgame') AS boardgames,
  count(*) FILTER (WHERE type = 'expansion') AS expansions,
  CASE WHEN count(*) FILTER (WHERE type IN ('boardgame', 'expansion')) > 0
       THEN CAST(count(*) FILTER (WHERE type = 'expansion') AS DOUBLE)
            / count(*) FILTER (WHERE type IN ('boardgame', 'expansion')) END AS expansion_share
FROM ({LATEST_ITEM_SNAPSHOT_SQL}) GROUP BY year_published
"""

BEST_PLAYER_COUNT_DISTRIBUTION_SQL = f"""
WITH r AS ({daily.POLL_RECOMMENDATIONS_SQL})
SELECT suggested_player_count, player_count_recommendation, count(DISTINCT game_id) AS items
FROM r WHERE date = (SELECT max(date) FROM r)
GROUP BY suggested_player_count, player_count_recommendation
"""

POLL_QUORUM_COVERAGE_SQL = f"""
WITH v AS ({daily.POLL_VOTES_SQL})
SELECT date, count(DISTINCT game_id) AS items_polled,
  count(DISTINCT CASE WHEN player_count_recommendation IS NOT NULL THEN game_id END) AS items_recommended,
  count(DISTINCT (game_id, suggested_player_count)) AS player_count_groups,
  count(DISTINCT CASE WHEN NOT suffix(suggested_player_count, '+') AND total_votes_by_player_count >= 5
                      THEN (game_id, suggested_player_count) END) AS groups_at_quorum
FROM v GROUP BY date
"""

_VALUES = ITEM_COLUMNS.replace("date, game_id, ", "")

ITEM_VALIDITY_HISTORY_SQL = f"""{_H},
d AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM ih)),
r AS (SELECT ih.*, n - row_number() OVER (PARTITION BY game_id, {_VALUES} ORDER BY date) AS stretch FROM ih JOIN d USING (date))
SELECT game_id, min(date) AS valid_from, max(date) AS valid_to, {_VALUES} FROM r GROUP BY game_id, {_VALUES}, stretch
"""


def _labels_sql(kind: str) -> str:
    return f"""coalesce((SELECT list(label ORDER BY link_id) FROM bh WHERE kind = '{kind}' AND bh.date = i.date AND bh.game_id = i.game_id), [])"""


ITEM_PROFILES_SQL = f"""{_H}, vh AS ({POLL_VOTE_HISTORY_SQL}),
best AS (SELECT DISTINCT date, game_id, suggested_player_count AS c FROM vh WHERE player_count_recommendation = 'Best')
SELECT date, game_id, name, type, year_published, avg_rating, geek_rating, game_rank, avg_complexity,
  {_labels_sql("category")} AS categories, {_labels_sql("mechanic")} AS mechanics, {_labels_sql("family")} AS families,
  {_labels_sql("designer")} AS designers, {_labels_sql("artist")} AS artists, {_labels_sql("publisher")} AS publishers,
  coalesce((SELECT list(c ORDER BY length(c), c) FROM best b WHERE b.date = i.date AND b.game_id = i.game_id), []) AS best_player_counts
FROM ih i WHERE date = (SELECT max(date) FROM ih)
"""

#: Every split's error from the values themselves.
RATING_TURNING_POINTS_SQL = f"""{_H},
r AS (SELECT game_id, date, avg_rating AS x FROM ih WHERE avg_rating IS NOT NULL AND NOT isnan(avg_rating)),
t AS (SELECT game_id, count(*) * var_pop(x) AS total FROM r GROUP BY game_id HAVING count(*) >= 6 AND max(x) > min(x)),
s AS (SELECT a.game_id, a.date, avg(b.x) FILTER (b.date < a.date) AS mean_before, avg(b.x) FILTER (b.date >= a.date) AS mean_after,
             count(*) FILTER (b.date < a.date) * var_pop(b.x) FILTER (b.date < a.date)
             + count(*) FILTER (b.date >= a.date) * var_pop(b.x) FILTER (b.date >= a.date) AS error
      FROM r a JOIN r b ON a.game_id = b.game_id GROUP BY a.game_id, a.date
      HAVING count(*) FILTER (b.date < a.date) >= 3 AND count(*) FILTER (b.date >= a.date) >= 3),
k AS (SELECT s.*, total FROM s JOIN t USING (game_id) QUALIFY error - min(error) OVER (PARTITION BY game_id) < 1e-9 * total)
SELECT game_id, date, mean_before, mean_after, round(1 - error / total, 4) AS strength
FROM k QUALIFY date = min(date) OVER (PARTITION BY game_id)
"""
