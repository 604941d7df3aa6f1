"""Data rules that the caller brings over the daily models, beside the declared checks.

A rule picks the violating rows of one model. All conditions on a model are counted in one aggregation
by date; a rule that has to look at other rows too comes as a function of the model.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.operators.quality import union_all
from ludoframe.plans import daily
from ludoframe.plans.checks import CheckFailed, DailyModels


@dataclass(frozen=True)
class Rule:
    """``violating`` is a condition, as a Column or SQL text, or a function from the model to its violating rows.

    Such a function keeps the column ``date``. A condition that is NULL for a row is no violation.
    """

    name: str
    model: str
    violating: Column | str | Callable[[DataFrame], DataFrame]

    def rows(self, model: DataFrame) -> DataFrame:
        """The rows of ``model`` that violate the rule, repeats included."""
        return self.violating(model) if self.is_function else model.where(self.condition())

    @property
    def is_function(self) -> bool:
        return callable(self.violating) and not isinstance(self.violating, Column)

    def condition(self) -> Column:
        return F.expr(self.violating) if isinstance(self.violating, str) else self.violating


def shared_urls(items: DataFrame) -> DataFrame:
    """Snapshot rows whose URL another item has on the same date."""
    owners = items.select("date", "url", "game_id").distinct().groupBy("date", "url").count().where("count > 1 AND url IS NOT NULL")
    return items.join(owners, ["date", "url"], "left_semi")


def catalogue_rules() -> list[Rule]:
    """Rules on the catalogue that no declared check covers."""
    return [
        Rule("players_order", "item_snapshot", "min_players > max_players"),
        Rule("play_time_order", "item_snapshot", "min_play_time > max_play_time"),
        Rule("future_year", "item_snapshot", "year_published > year(date)"),
        Rule("shared_url", "item_snapshot", shared_urls),
        Rule("family_separator", "family_bridge", F.contains(F.col("family"), F.lit("|"))),
        Rule("player_count_format", "poll_votes", ~F.col("suggested_player_count").rlike(r"\A[0-9]+[+]?\z")),
    ]


def rule_report(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``rule``, ``model``, ``date``, ``row_count`` and ``failures`` for each rule and date on which its model has rows.

    A model is read once for all conditions on it, and once more for each rule that is a function.
    """
    reports = []
    for model in dict.fromkeys(rule.model for rule in rules):
        own = [rule for rule in rules if rule.model == model]
        conditions = {f"_{i}": rule for i, rule in enumerate(own) if not rule.is_function}
        counts = models[model].groupBy("date").agg(F.count(F.lit(1)).alias("row_count"), *(F.count_if(rule.condition()).alias(c) for c, rule in conditions.items()))
        counted = [F.struct(F.lit(rule.name).alias("rule"), F.col(c).alias("failures")) for c, rule in conditions.items()]
        if counted:
            reports.append(counts.select("date", "row_count", F.inline(F.array(*counted))).select("rule", F.lit(model).alias("model"), "date", "row_count", "failures"))
        for rule in own:
            if rule.is_function:
                broken = rule.rows(models[model]).groupBy(F.col("date").alias("_date")).agg(F.count(F.lit(1)).alias("_failures"))
                found = counts.join(broken, F.col("date").eqNullSafe(F.col("_date")), "left")
                reports.append(found.select(F.lit(rule.name).alias("rule"), F.lit(model).alias("model"), "date", "row_count", F.coalesce("_failures", F.lit(0)).cast("long").alias("failures")))
    return union_all(reports)


def require(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> None:
    """Raise ``CheckFailed`` when a rule has violating rows. One row per rule reaches the Spark driver."""
    if rules:
        failed = rule_report(models, rules).groupBy("rule").agg(F.sum("failures").alias("failures")).where("failures > 0").collect()
        if failed:
            raise CheckFailed("rules broken: " + ", ".join(f"{r['rule']} by {r['failures']} rows" for r in sorted(failed)))


def caller_rule_report(spark: SparkSession, root: str, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Failures of ``rules``, by default those on the catalogue, by rule and date."""
    models = DailyModels.read(spark, root).tables()
    return rule_report(models, catalogue_rules() if rules is None else rules)


# ---------------------------------------------------------------------------------------------
# DuckDB statement.


def _rule_sql(name: str, model: str, source: str, violating: str) -> str:
    return f"SELECT '{name}' AS rule, '{model}' AS model, date, count(*) AS row_count, count(*) FILTER (WHERE {violating}) AS failures FROM {source} GROUP BY date"


CALLER_RULE_REPORT_SQL = f"""
WITH items AS ({daily.ITEM_SNAPSHOT_SQL}), families AS ({daily.FAMILY_BRIDGE_SQL}), votes AS ({daily.POLL_VOTES_SQL}),
urls AS (SELECT i.*, (SELECT count(DISTINCT o.game_id) FROM items o WHERE o.date = i.date AND o.url = i.url) AS owners FROM items i)
""" + " UNION ALL ".join(
    [
        _rule_sql("players_order", "item_snapshot", "items", "min_players > max_players"),
        _rule_sql("play_time_order", "item_snapshot", "items", "min_play_time > max_play_time"),
        _rule_sql("future_year", "item_snapshot", "items", "year_published > year(date)"),
        _rule_sql("shared_url", "item_snapshot", "urls", "owners > 1"),
        _rule_sql("family_separator", "family_bridge", "families", "contains(family, '|')"),
        _rule_sql("player_count_format", "poll_votes", "votes", "NOT regexp_full_match(suggested_player_count, '[0-9]+[+]?')"),
    ]
)
