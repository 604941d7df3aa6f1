import pytest

from ludoframe.plans import analysis, history
from tests.compare import assert_same

CASES = [
    (history.item_history, history.ITEM_HISTORY_SQL),
    (history.bridge_history, history.BRIDGE_HISTORY_SQL),
    (history.poll_vote_history, history.POLL_VOTE_HISTORY_SQL),
    (history.recommendation_history, history.RECOMMENDATION_HISTORY_SQL),
    (analysis.latest_item_snapshot, analysis.LATEST_ITEM_SNAPSHOT_SQL),
    (analysis.crowdfunding_cohort, analysis.CROWDFUNDING_COHORT_SQL),
    (analysis.crowdfunding_comparison, analysis.CROWDFUNDING_COMPARISON_SQL),
    (analysis.mechanic_popularity, analysis.MECHANIC_POPULARITY_SQL),
    (analysis.weekly_calendar_rollup, analysis.WEEKLY_CALENDAR_ROLLUP_SQL),
    (analysis.designer_portfolio, analysis.DESIGNER_PORTFOLIO_SQL),
    (analysis.publisher_catalogue_growth, analysis.PUBLISHER_CATALOGUE_GROWTH_SQL),
    (analysis.rank_movers, analysis.RANK_MOVERS_SQL),
    (analysis.new_items, analysis.NEW_ITEMS_SQL),
    (analysis.vanished_items, analysis.VANISHED_ITEMS_SQL),
    (analysis.label_renames, analysis.LABEL_RENAMES_SQL),
    (analysis.rank_change_log, analysis.RANK_CHANGE_LOG_SQL),
    (analysis.daily_rating_totals, analysis.DAILY_RATING_TOTALS_SQL),
    (analysis.expansion_share_by_year, analysis.EXPANSION_SHARE_BY_YEAR_SQL),
    (analysis.item_profiles, analysis.ITEM_PROFILES_SQL),
    (analysis.item_validity_history, analysis.ITEM_VALIDITY_HISTORY_SQL),
    (analysis.best_player_count_distribution, analysis.BEST_PLAYER_COUNT_DISTRIBUTION_SQL),
    (analysis.poll_quorum_coverage, analysis.POLL_QUORUM_COVERAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_query_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)
