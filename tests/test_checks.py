import pytest

from ludoframe.plans import checks
from tests.compare import assert_same

CASES = [
    (checks.not_null_check, checks.NOT_NULL_CHECK_SQL),
    (checks.unique_id_check, checks.UNIQUE_ID_CHECK_SQL),
    (checks.unique_rank_check, checks.UNIQUE_RANK_CHECK_SQL),
    (checks.model_key_check, checks.MODEL_KEY_CHECK_SQL),
    (checks.not_negative_check, checks.NOT_NEGATIVE_CHECK_SQL),
    (checks.accepted_values_check, checks.ACCEPTED_VALUES_CHECK_SQL),
    (checks.accepted_range_check, checks.ACCEPTED_RANGE_CHECK_SQL),
    (checks.orphan_link_check, checks.ORPHAN_LINK_CHECK_SQL),
    (checks.label_consistency_check, checks.LABEL_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)


def test_suite_covers_every_declared_check(spark, sf001):
    report = checks.check_suite_report(spark, sf001)
    rows = report.collect()
    assert len(rows) == len(checks.declared_checks())
    failing = {(r.model, r.rule, r.column_name) for r in rows if not r.passed}
    # the stage repeats items within a load, so the unique-id check must fail somewhere
    assert ("item_snapshot", "unique", "game_id") in failing
    with pytest.raises(checks.CheckFailed):
        checks.gate(checks.suite_failures(checks.DailyModels.read(spark, sf001)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_suite_counts_what_the_single_reports_count(spark, request, folder):
    m = checks.DailyModels.read(spark, request.getfixturevalue(folder)).stored(spark)
    values = checks.accepted_values_report(m).groupBy("model", "column_name", "date").count()
    singles = {
        "not_null": checks.not_null_report(m).select("model", "column_name", "date", "failures"),
        "not_negative": checks.not_negative_report(m).select("model", "column_name", "date", "failures"),
        "accepted_range": checks.accepted_range_report(m).selectExpr("'item_snapshot'", "column_name", "date", "failures"),
        "accepted_values": values,
    }
    rows = checks.suite_failures(m).collect()
    for rule, single in singles.items():
        assert {tuple(r)[:1] + tuple(r)[2:] for r in rows if r.rule == rule} == {tuple(r) for r in single.collect()}
