import pytest
from pyspark.sql import types as T

from ludoframe.plans import audits
from ludoframe.schemas import ITEM_STAGE
from tests.compare import assert_same

CASES = [
    (audits.late_stage_loads, audits.LATE_STAGE_LOADS_SQL),
    (audits.stage_load_audit, audits.STAGE_LOAD_AUDIT_SQL),
    (audits.history_key_check, audits.HISTORY_KEY_CHECK_SQL),
    (audits.poll_winner_changes, audits.POLL_WINNER_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)


def test_late_loads_ignore_session_zone(spark, sf001):
    before = sorted(audits.late_stage_loads(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = sorted(audits.late_stage_loads(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_schema_drift_finds_each_kind_of_difference():
    fields = [f for f in ITEM_STAGE.fields if f.name != "url"]
    fields = [T.StructField(f.name, T.StringType()) if f.name == "num_own" else f for f in fields]
    fields.append(T.StructField("extra_col", T.LongType()))
    diffs = sorted(audits.schema_differences(T.StructType(fields)))
    assert diffs == [
        ("extra_col", "extra", None, "bigint"),
        ("num_own", "type", "bigint", "string"),
        ("url", "missing", "string", None),
    ]


def test_schema_drift_is_empty_on_the_stage(spark, sf001):
    assert audits.schema_drift_report(spark, sf001).count() == 0


def test_repeated_key_of_a_stored_history_is_reported(spark):
    # made-up rows: item 2 is stored twice for one date
    items = spark.createDataFrame([("2024-03-01", 1), ("2024-03-01", 2), ("2024-03-01", 2)], "date string, game_id long")
    report = audits.key_counts("items", items, ["date", "game_id"]).collect()
    assert [tuple(r) for r in report] == [("items", 3, 2, 1)]
