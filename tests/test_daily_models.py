import pytest

from ludoframe.jobs import stage_tables
from ludoframe.plans import daily
from tests.compare import assert_same

CASES = [
    (stage_tables.current_item_stage, daily.CURRENT_ITEM_STAGE_SQL),
    (stage_tables.current_poll_stage, daily.CURRENT_POLL_STAGE_SQL),
    (daily.item_snapshot, daily.ITEM_SNAPSHOT_SQL),
    (daily.category_bridge, daily.CATEGORY_BRIDGE_SQL),
    (daily.mechanic_bridge, daily.MECHANIC_BRIDGE_SQL),
    (daily.family_bridge, daily.FAMILY_BRIDGE_SQL),
    (daily.artist_bridge, daily.ARTIST_BRIDGE_SQL),
    (daily.publisher_bridge, daily.PUBLISHER_BRIDGE_SQL),
    (daily.designer_bridge, daily.DESIGNER_BRIDGE_SQL),
    (daily.poll_votes, daily.POLL_VOTES_SQL),
    (daily.poll_recommendations, daily.POLL_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_model_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)
