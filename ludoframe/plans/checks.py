"""Declared checks of the daily models, as reports and as the gate before the history load.

Models are computed from each date's current stage load. Every report is keyed by date so one
run can check many days; row-level rules of a model share one scan and one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.operators.bridges import bridges_long
from ludoframe.operators.polls import poll_recommendations, poll_votes
from ludoframe.operators.quality import count_if_columns, one_label_per_id, union_all
from ludoframe.operators.snapshot import item_snapshot
from ludoframe.plans import daily
from ludoframe.preset import COMPLEXITY_LABELS, COMPLEXITY_RANGE, ITEM_TYPES, LINK_KINDS, POLL_OPTIONS, RATING_RANGE
from ludoframe.session import WorkTables, by_key
from ludoframe.sources.stage import by_item, current_rows

ITEM_MODEL = "item_snapshot"
VOTES_MODEL = "poll_votes"
RECS_MODEL = "poll_recommendations"

ITEM_NOT_NULL = (
    "date", "game_id", "type", "name", "url", "num_ratings", "num_comments", "num_complexity_ratings",
    "num_own", "num_wishlist", "num_for_trade", "num_want_in_trade",
)
VOTES_NOT_NULL = ("date", "game_id", "player_count_rating", "player_count_votes")
ITEM_NOT_NEGATIVE = (
    "min_players", "max_players", "play_time", "min_play_time", "max_play_time", "num_ratings",
    "standard_deviation_rating", "num_comments", "num_complexity_ratings", "num_own", "num_wishlist",
    "num_for_trade", "num_want_in_trade", "game_rank",
)
VOTES_NOT_NEGATIVE = (
    "player_count_votes", "total_votes_by_player_count", "total_votes", "perc_by_player_count",
    "perc_total_votes", "rank_by_player_count",
)
ACCEPTED_VALUES = (
    (ITEM_MODEL, "type", ITEM_TYPES),
    (ITEM_MODEL, "avg_complexity", COMPLEXITY_LABELS),
    (VOTES_MODEL, "player_count_rating", POLL_OPTIONS),
    (VOTES_MODEL, "player_count_recommendation", POLL_OPTIONS),
)
ACCEPTED_RANGES = (
    ("avg_rating", RATING_RANGE),
    ("geek_rating", RATING_RANGE),
    ("avg_complexity_rating", COMPLEXITY_RANGE),
)


@dataclass
class DailyModels:
    """The daily models of a set of dates; bridges of all kinds share one frame."""

    items: DataFrame
    bridges: DataFrame  # kind, date, game_id, link_id, label
    votes: DataFrame
    recommendations: DataFrame

    @classmethod
    def from_stage(cls, item_stage: DataFrame, poll_stage: DataFrame) -> "DailyModels":
        """Models of each date's current load."""
        items_cur, polls_cur = current_rows(item_stage), current_rows(poll_stage)
        votes = poll_votes(polls_cur)
        return cls(item_snapshot(items_cur), bridges_long(items_cur), votes, poll_recommendations(votes))

    def tables(self) -> dict[str, DataFrame]:
        """The models by name, each bridge with the columns of its kind."""
        links = {
            f"{k}_bridge": self.bridges.where(F.col("kind") == k).select("date", "game_id", F.col("link_id").alias(f"{k}_id"), F.col("label").alias(k)) for k in LINK_KINDS
        }
        return {ITEM_MODEL: self.items, **links, VOTES_MODEL: self.votes, RECS_MODEL: self.recommendations}

    def stored(self, spark: SparkSession) -> "DailyModels":
        """The same models, each written once, for checks that read them many times.

        Recommendations are rows of the votes, so they are read from these.
        """
        work = WorkTables(spark, "daily-models")
        items, bridges, votes = (work.write(df, name) for df, name in ((self.items, "items"), (self.bridges, "bridges"), (self.votes, "votes")))
        return DailyModels(items, bridges, votes, poll_recommendations(votes))

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "DailyModels":
        return cls.from_stage(catalog.item_stage(spark, root), catalog.poll_stage(spark, root))


def _bridge_model() -> F.Column:
    return F.concat(F.col("kind"), F.lit("_bridge"))


def _bridge_id_column() -> F.Column:
    return F.concat(F.col("kind"), F.lit("_id"))


def _tagged(df: DataFrame, model: str | F.Column, column: str | F.Column) -> DataFrame:
    m = F.lit(model) if isinstance(model, str) else model
    c = F.lit(column) if isinstance(column, str) else column
    return df.select(m.alias("model"), c.alias("column_name"), "date", "failures")


# ---- reports --------------------------------------------------------------------------------


def not_null_report(m: DailyModels) -> DataFrame:
    item = count_if_columns(m.items, ["date"], {c: F.col(c).isNull() for c in ITEM_NOT_NULL})
    votes = count_if_columns(m.votes, ["date"], {c: F.col(c).isNull() for c in VOTES_NOT_NULL})
    bridge = count_if_columns(
        m.bridges, ["kind", "date"], {"date": F.col("date").isNull(), "game_id": F.col("game_id").isNull(), "link_id": F.col("link_id").isNull()}
    )
    bridge_col = F.when(F.col("name") == "link_id", _bridge_id_column()).otherwise(F.col("name"))
    return union_all(
        [
            _tagged(item, ITEM_MODEL, F.col("name")),
            _tagged(bridge, _bridge_model(), bridge_col),
            _tagged(votes, VOTES_MODEL, F.col("name")),
        ]
    )


def unique_id_report(m: DailyModels) -> DataFrame:
    return (
        m.items.where(F.col("game_id").isNotNull())
        .groupBy("date", "game_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def unique_rank_report(m: DailyModels) -> DataFrame:
    return (
        m.items.where(F.col("game_rank").isNotNull())
        .groupBy("date", "game_rank")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def model_key_report(m: DailyModels) -> DataFrame:
    """Key values held by more than one row, per model; NULLs group together."""

    def dupes(df: DataFrame, model, rest: list[str]) -> DataFrame:
        model_col = F.lit(model) if isinstance(model, str) else model
        keys = by_key(df.select(model_col.alias("model"), "date", "game_id", *rest), "date", "game_id")
        grouped = keys.groupBy("model", "date", "game_id", *rest).agg(F.count(F.lit(1)).alias("row_count"))
        key_rest = F.concat_ws("|", *[F.col(c).cast("string") for c in rest])
        return grouped.where(F.col("row_count") > 1).select("model", "date", "game_id", key_rest.alias("key_rest"), "row_count")

    return union_all(
        [
            dupes(m.bridges, _bridge_model(), ["link_id"]),
            dupes(m.votes, VOTES_MODEL, ["suggested_player_count", "player_count_rating"]),
            dupes(m.recommendations, RECS_MODEL, ["suggested_player_count", "player_count_recommendation"]),
        ]
    )


def not_negative_report(m: DailyModels) -> DataFrame:
    item = count_if_columns(m.items, ["date"], {c: F.col(c) < 0 for c in ITEM_NOT_NEGATIVE})
    votes = count_if_columns(m.votes, ["date"], {c: F.col(c) < 0 for c in VOTES_NOT_NEGATIVE})
    return union_all([_tagged(item, ITEM_MODEL, F.col("name")), _tagged(votes, VOTES_MODEL, F.col("name"))])


def accepted_values_report(m: DailyModels) -> DataFrame:
    frames = []
    for model, column, values in ACCEPTED_VALUES:
        df = m.items if model == ITEM_MODEL else m.votes
        bad = df.where(~F.col(column).isin(list(values)))
        frames.append(
            bad.groupBy("date", F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "date", "value", "row_count")
        )
    return union_all(frames)


def accepted_range_report(m: DailyModels) -> DataFrame:
    tests = {c: ~F.col(c).between(lo, hi) for c, (lo, hi) in ACCEPTED_RANGES}
    out = count_if_columns(m.items, ["date"], tests)
    return out.select(F.col("name").alias("column_name"), "date", "failures")


def orphan_report(m: DailyModels) -> DataFrame:
    """Bridge and poll rows whose item has no snapshot row on the same date."""
    children = union_all(
        [
            m.bridges.select(_bridge_model().alias("model"), "date", "game_id"),
            m.votes.select(F.lit(VOTES_MODEL).alias("model"), "date", "game_id"),
        ]
    )
    parents = by_item(m.items.select("date", "game_id")).distinct()
    orphans = children.where(F.col("game_id").isNotNull()).join(parents, ["date", "game_id"], "left_anti")
    return orphans.groupBy("model", "date", "game_id").agg(F.count(F.lit(1)).alias("row_count"))


def label_consistency_report(m: DailyModels) -> DataFrame:
    out = one_label_per_id(m.bridges, "link_id", "label", within=["kind", "date"])
    return out.select(_bridge_model().alias("model"), "date", "link_id", "label_count")


# ---- failing items ----------------------------------------------------------------------------


def _failing_rows(df: DataFrame, model: str, tests: dict[str, F.Column]) -> DataFrame:
    """One row per row and test that fails, with the test's name; a NULL outcome is no failure."""
    names = F.array(*(F.when(test, F.lit(f"{model} {name}")) for name, test in tests.items()))
    return df.select("date", "game_id", F.explode(F.array_compact(names)).alias("failed_check"))


def failing_items(m: DailyModels) -> DataFrame:
    """Every item that fails a declared check on a date: ``date``, ``game_id`` and ``failed_check``.

    An item fails by a row of its own or as part of a failing group: items that share a rank, and
    items that carry a link id with two labels on that date.
    """
    accepted = {(model, c): ~F.col(c).isin(list(values)) for model, c, values in ACCEPTED_VALUES}
    item_tests = {f"{c} is null": F.col(c).isNull() for c in ITEM_NOT_NULL} | {f"{c} is negative": F.col(c) < 0 for c in ITEM_NOT_NEGATIVE}
    item_tests |= {f"{c} is out of range": ~F.col(c).between(lo, hi) for c, (lo, hi) in ACCEPTED_RANGES}
    item_tests |= {f"{c} is not accepted": test for (model, c), test in accepted.items() if model == ITEM_MODEL}
    vote_tests = {f"{c} is null": F.col(c).isNull() for c in VOTES_NOT_NULL} | {f"{c} is negative": F.col(c) < 0 for c in VOTES_NOT_NEGATIVE}
    vote_tests |= {f"{c} is not accepted": test for (model, c), test in accepted.items() if model == VOTES_MODEL}

    def named(df: DataFrame, check: F.Column) -> DataFrame:
        return df.select("date", "game_id", check.alias("failed_check"))

    labels = label_consistency_report(m).select("model", "date", "link_id")
    carriers = m.bridges.withColumn("model", _bridge_model()).join(labels, ["model", "date", "link_id"])
    ranks = m.items.join(unique_rank_report(m).select("date", "game_rank"), ["date", "game_rank"])
    parts = [
        _failing_rows(m.items, ITEM_MODEL, item_tests),
        _failing_rows(m.votes, VOTES_MODEL, vote_tests),
        _failing_rows(m.bridges, "bridge", {"link id is null": F.col("link_id").isNull()}),
        named(unique_id_report(m), F.lit(f"{ITEM_MODEL} game_id is repeated")),
        named(ranks, F.lit(f"{ITEM_MODEL} game_rank is shared")),
        named(model_key_report(m), F.concat("model", F.lit(" key is repeated"))),
        named(orphan_report(m), F.concat("model", F.lit(" has no item"))),
        named(carriers, F.concat("model", F.lit(" id has two labels"))),
    ]
    return union_all(parts).distinct()


# ---- the suite ------------------------------------------------------------------------------


def row_rule_failures(m: DailyModels) -> DataFrame:
    """Failures of the rules that judge a row by itself, each model being read once."""
    items = {("not_null", c): F.col(c).isNull() for c in ITEM_NOT_NULL} | {("not_negative", c): F.col(c) < 0 for c in ITEM_NOT_NEGATIVE}
    items |= {("accepted_range", c): ~F.col(c).between(lo, hi) for c, (lo, hi) in ACCEPTED_RANGES}
    links = {("not_null", c): F.col(c).isNull() for c in ("date", "game_id", "link_id")}
    votes = {("not_null", c): F.col(c).isNull() for c in VOTES_NOT_NULL} | {("not_negative", c): F.col(c) < 0 for c in VOTES_NOT_NEGATIVE}

    def counted(df: DataFrame, group: list[str], tests: dict[tuple[str, str], F.Column], model: F.Column) -> DataFrame:
        named = count_if_columns(df, group, {" ".join(name): test for name, test in tests.items()})
        rule, column = (F.split_part("name", F.lit(" "), F.lit(i)) for i in (1, 2))
        if "kind" in group:
            column = F.when(column == "link_id", _bridge_id_column()).otherwise(column)
        return named.select(model.alias("model"), rule.alias("rule"), column.alias("column_name"), "date", "failures")

    return union_all(
        [
            counted(m.items, ["date"], items, F.lit(ITEM_MODEL)),
            counted(m.bridges, ["kind", "date"], links, _bridge_model()),
            counted(m.votes, ["date"], votes, F.lit(VOTES_MODEL)),
        ]
    )


def value_failures(m: DailyModels) -> DataFrame:
    """How many values of a column are not accepted, each value counting once a date."""
    frames = []
    for name, df in ((ITEM_MODEL, m.items), (VOTES_MODEL, m.votes)):
        refused = [
            F.when(~F.col(c).isin(list(values)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
            for model, c, values in ACCEPTED_VALUES
            if model == name
        ]
        found = df.select(F.lit(name).alias("model"), "date", F.inline(F.array_compact(F.array(*refused)))).distinct()
        frames.append(found.groupBy("model", "column_name", "date").agg(F.count(F.lit(1)).alias("failures")))
    return union_all(frames).select("model", F.lit("accepted_values").alias("rule"), "column_name", "date", "failures")


def suite_failures(m: DailyModels) -> DataFrame:
    """Every failing declared check as ``(model, rule, column_name, date, failures)``."""
    uid = unique_id_report(m).groupBy("date").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(ITEM_MODEL).alias("model"), F.lit("unique").alias("rule"), F.lit("game_id").alias("column_name"), "date", "failures"
    )
    urk = unique_rank_report(m).groupBy("date").agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(ITEM_MODEL).alias("model"), F.lit("unique").alias("rule"), F.lit("game_rank").alias("column_name"), "date", "failures"
    )
    item_keys = m.items.groupBy("date", "game_id").count().where("count > 1").select(F.lit(ITEM_MODEL).alias("model"), "date")
    keys = model_key_report(m).select("model", "date").unionByName(item_keys).groupBy("model", "date").agg(F.count(F.lit(1)).alias("failures")).select(
        "model", F.lit("unique_combination_of_columns").alias("rule"), F.lit("key").alias("column_name"), "date", "failures"
    )
    rel = orphan_report(m).groupBy("model", "date").agg(F.sum("row_count").alias("failures")).select(
        "model", F.lit("relationships").alias("rule"), F.lit("game_id").alias("column_name"), "date", "failures"
    )
    lab = label_consistency_report(m).groupBy("model", "date").agg(F.count(F.lit(1)).alias("failures")).select(
        "model", F.lit("unique_id_pair").alias("rule"), F.lit("label").alias("column_name"), "date", "failures"
    )
    return union_all([row_rule_failures(m), value_failures(m), uid, urk, keys, rel, lab]).withColumn("failures", F.col("failures").cast("long"))


def declared_checks() -> list[tuple[str, str, str]]:
    """``(model, rule, column_name)`` of every declared daily check."""
    out = [(ITEM_MODEL, "not_null", c) for c in ITEM_NOT_NULL]
    out += [(f"{k}_bridge", "not_null", c) for k in LINK_KINDS for c in ("date", "game_id", f"{k}_id")]
    out += [(VOTES_MODEL, "not_null", c) for c in VOTES_NOT_NULL]
    out += [(ITEM_MODEL, "unique", "game_id"), (ITEM_MODEL, "unique", "game_rank")]
    out += [(model, "unique_combination_of_columns", "key") for model in (ITEM_MODEL, *(f"{k}_bridge" for k in LINK_KINDS))]
    out += [(VOTES_MODEL, "unique_combination_of_columns", "key"), (RECS_MODEL, "unique_combination_of_columns", "key")]
    out += [(ITEM_MODEL, "not_negative", c) for c in ITEM_NOT_NEGATIVE]
    out += [(VOTES_MODEL, "not_negative", c) for c in VOTES_NOT_NEGATIVE]
    out += [(model, "accepted_values", c) for model, c, _ in ACCEPTED_VALUES]
    out += [(ITEM_MODEL, "accepted_range", c) for c, _ in ACCEPTED_RANGES]
    out += [(f"{k}_bridge", "relationships", "game_id") for k in LINK_KINDS] + [(VOTES_MODEL, "relationships", "game_id")]
    out += [(f"{k}_bridge", "unique_id_pair", "label") for k in LINK_KINDS]
    return out


def suite_report(spark: SparkSession, m: DailyModels) -> DataFrame:
    """One row per declared check: failures over all dates, failing dates, and pass/fail.

    The declared-check list is metadata of about eighty rows, so it is broadcast.
    """
    fails = suite_failures(m).groupBy("model", "rule", "column_name").agg(
        F.sum("failures").cast("long").alias("failures"), F.count(F.lit(1)).alias("failing_dates")
    )
    declared = spark.createDataFrame(declared_checks(), "model string, rule string, column_name string")
    out = declared.join(F.broadcast(fails), ["model", "rule", "column_name"], "full")
    return out.select(
        "model",
        "rule",
        "column_name",
        F.coalesce("failures", F.lit(0).cast("long")).alias("failures"),
        F.coalesce("failing_dates", F.lit(0).cast("long")).alias("failing_dates"),
        (F.coalesce("failures", F.lit(0)) == 0).alias("passed"),
    )


class CheckFailed(RuntimeError):
    """Raised by the gate when a declared check fails; nothing is loaded after it."""


def gate(failures: DataFrame, limit: int = 20) -> None:
    """Raise when any check failed. Only up to ``limit`` failing checks reach the driver."""
    bad = failures.where(F.col("failures") > 0).limit(limit).collect()
    if bad:
        detail = ", ".join(f"{r['model']}.{r['column_name']} {r['rule']}: {r['failures']}" for r in bad)
        raise CheckFailed(f"daily checks failed: {detail}")


# ---- registered reports ---------------------------------------------------------------------


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts per model, column and date for the declared not-null columns."""
    return not_null_report(DailyModels.read(spark, root))


def unique_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Items held by more than one snapshot row of a date."""
    return unique_id_report(DailyModels.read(spark, root))


def unique_rank_check(spark: SparkSession, root: str) -> DataFrame:
    """Overall ranks held by more than one snapshot row of a date."""
    return unique_rank_report(DailyModels.read(spark, root))


def model_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys of the bridges, poll votes and recommendations."""
    return model_key_report(DailyModels.read(spark, root))


def not_negative_check(spark: SparkSession, root: str) -> DataFrame:
    """Negative counts, times, ratings and votes per model, column and date."""
    return not_negative_report(DailyModels.read(spark, root))


def accepted_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted sets, per model, column, date and value."""
    return accepted_values_report(DailyModels.read(spark, root))


def accepted_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and complexity outside their ranges, per column and date."""
    return accepted_range_report(DailyModels.read(spark, root))


def orphan_link_check(spark: SparkSession, root: str) -> DataFrame:
    """Bridge and poll rows without a snapshot row for their item and date."""
    return orphan_report(DailyModels.read(spark, root))


def label_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Link ids with more than one label on one date."""
    return label_consistency_report(DailyModels.read(spark, root))


def check_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared daily check with its failures; a failing row would stop the history load."""
    return suite_report(spark, DailyModels.read(spark, root).stored(spark))


# ---------------------------------------------------------------------------------------------
# DuckDB statements.

_ITEMS = f"({daily.ITEM_SNAPSHOT_SQL})"
_VOTES = f"({daily.POLL_VOTES_SQL})"
_RECS = f"({daily.POLL_RECOMMENDATIONS_SQL})"


def _bridges_sql() -> str:
    parts = [
        f"SELECT '{k}' AS kind, date, game_id, {k}_id AS link_id, {k} AS label FROM ({daily.bridge_sql(k)})"
        for k in LINK_KINDS
    ]
    return "(" + " UNION ALL ".join(parts) + ")"


_BRIDGES = _bridges_sql()


def _count_nulls_sql(model: str, source: str, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{c}' AS column_name, date, count(*) AS failures FROM {source} WHERE {c} IS NULL GROUP BY date"
        for c in cols
    )


NOT_NULL_CHECK_SQL = " UNION ALL ".join(
    [
        _count_nulls_sql(ITEM_MODEL, _ITEMS, ITEM_NOT_NULL),
        _count_nulls_sql(VOTES_MODEL, _VOTES, VOTES_NOT_NULL),
    ]
    + [
        f"SELECT kind || '_bridge' AS model, CASE c WHEN 'link_id' THEN kind || '_id' ELSE c END AS column_name, date, count(*) AS failures "
        f"FROM (SELECT kind, date, 'date' AS c FROM {_BRIDGES} WHERE date IS NULL "
        f"UNION ALL SELECT kind, date, 'game_id' FROM {_BRIDGES} WHERE game_id IS NULL "
        f"UNION ALL SELECT kind, date, 'link_id' FROM {_BRIDGES} WHERE link_id IS NULL) GROUP BY ALL"
    ]
)

UNIQUE_ID_CHECK_SQL = f"""
SELECT date, game_id, count(*) AS row_count FROM {_ITEMS} WHERE game_id IS NOT NULL
GROUP BY date, game_id HAVING count(*) > 1
"""

UNIQUE_RANK_CHECK_SQL = f"""
SELECT date, game_rank, count(*) AS row_count FROM {_ITEMS} WHERE game_rank IS NOT NULL
GROUP BY date, game_rank HAVING count(*) > 1
"""

MODEL_KEY_CHECK_SQL = f"""
SELECT kind || '_bridge' AS model, date, game_id, CAST(link_id AS VARCHAR) AS key_rest, count(*) AS row_count
FROM {_BRIDGES} GROUP BY kind, date, game_id, link_id HAVING count(*) > 1
UNION ALL
SELECT 'poll_votes', date, game_id, concat_ws('|', suggested_player_count, player_count_rating), count(*)
FROM {_VOTES} GROUP BY date, game_id, suggested_player_count, player_count_rating HAVING count(*) > 1
UNION ALL
SELECT 'poll_recommendations', date, game_id, concat_ws('|', suggested_player_count, player_count_recommendation), count(*)
FROM {_RECS} GROUP BY date, game_id, suggested_player_count, player_count_recommendation HAVING count(*) > 1
"""

NOT_NEGATIVE_CHECK_SQL = " UNION ALL ".join(
    [
        f"SELECT '{ITEM_MODEL}' AS model, '{c}' AS column_name, date, count(*) AS failures FROM {_ITEMS} WHERE {c} < 0 GROUP BY date"
        for c in ITEM_NOT_NEGATIVE
    ]
    + [
        f"SELECT '{VOTES_MODEL}' AS model, '{c}' AS column_name, date, count(*) AS failures FROM {_VOTES} WHERE {c} < 0 GROUP BY date"
        for c in VOTES_NOT_NEGATIVE
    ]
)

ACCEPTED_VALUES_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{col}' AS column_name, date, {col} AS value, count(*) AS row_count "
    f"FROM {_ITEMS if model == ITEM_MODEL else _VOTES} "
    f"WHERE {col} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY date, {col}"
    for model, col, values in ACCEPTED_VALUES
)

ACCEPTED_RANGE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, date, count(*) AS failures FROM {_ITEMS} WHERE NOT ({c} BETWEEN {lo} AND {hi}) GROUP BY date"
    for c, (lo, hi) in ACCEPTED_RANGES
)

ORPHAN_LINK_CHECK_SQL = f"""
WITH c AS (
  SELECT kind || '_bridge' AS model, date, game_id FROM {_BRIDGES}
  UNION ALL SELECT 'poll_votes', date, game_id FROM {_VOTES}),
p AS (SELECT DISTINCT date, game_id FROM {_ITEMS})
SELECT model, date, game_id, count(*) AS row_count
FROM c WHERE game_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM p WHERE p.date = c.date AND p.game_id = c.game_id)
GROUP BY model, date, game_id
"""

LABEL_CONSISTENCY_CHECK_SQL = f"""
SELECT kind || '_bridge' AS model, date, link_id, count(*) AS label_count
FROM (SELECT DISTINCT kind, date, link_id, label FROM {_BRIDGES})
GROUP BY kind, date, link_id HAVING count(*) > 1
"""
