import pytest
from pyspark.sql import functions as F

from ludoframe.plans.checks import CheckFailed, DailyModels
from ludoframe.plans.rules import CALLER_RULE_REPORT_SQL, Rule, caller_rule_report, catalogue_rules, require
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_catalogue_rules_equal_their_statement(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(caller_rule_report(spark, root), root, CALLER_RULE_REPORT_SQL)


def test_rules_of_the_caller_do_not_touch_each_other(spark, sf0001):
    own = Rule("loved", "item_snapshot", F.col("avg_rating") > 8)
    repeats = Rule("repeats", "poll_recommendations", lambda df: df.groupBy("date", "game_id").count().where("count > 3"))
    both = caller_rule_report(spark, sf0001, [repeats, *catalogue_rules(), own])
    before = rows_of(caller_rule_report(spark, sf0001))
    assert sorted(map(str, rows_of(both.where(~F.col("rule").isin("loved", "repeats"))))) == sorted(map(str, before))
    models = DailyModels.read(spark, sf0001).tables()
    for rule in (own, repeats):
        assert both.where(F.col("rule") == rule.name).agg(F.sum("failures")).first()[0] == rule.rows(models[rule.model]).count()


def test_a_broken_rule_stops_what_follows(spark, sf0001):
    models = DailyModels.read(spark, sf0001).tables()
    require(models, [Rule("never", "item_snapshot", "game_id IS NULL AND game_id IS NOT NULL")])
    with pytest.raises(CheckFailed, match="named"):
        require(models, [Rule("named", "item_snapshot", "name IS NOT NULL")])
