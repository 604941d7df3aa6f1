from pyspark.sql import functions as F

from ludoframe.jobs import dictionary as D
from ludoframe.plans import daily
from ludoframe.session import scratch_path
from tests.compare import duck


def test_counts_equal_those_of_each_column(spark, odd):
    found = {(r.model, r.column_name): tuple(r)[4:7] for r in D.data_dictionary(spark, odd).collect()}
    assert len({model for model, _ in found}) == 10
    assert found["calendar_days", "date"] == (731, 0, 731)
    for model, sql in (("item_snapshot", daily.ITEM_SNAPSHOT_SQL), ("poll_votes", daily.POLL_VOTES_SQL), ("artist_bridge", daily.ARTIST_BRIDGE_SQL)):
        columns = duck(odd, f"SELECT * FROM ({sql}) LIMIT 0")[0]
        counts = ", ".join(f'count(*) - count("{c}"), count(DISTINCT "{c}")' for c in columns)
        rows, *pairs = duck(odd, f"SELECT count(*), {counts} FROM ({sql})")[1][0]
        assert {c: found[model, c] for c in columns} == {c: (rows, *pairs[2 * i : 2 * i + 2]) for i, c in enumerate(columns)}


def test_a_new_run_replaces_the_document_and_empty_models_keep_their_entries(spark, sf0001):
    path, snapshot = scratch_path(spark, "t-dictionary"), daily.item_snapshot(spark, sf0001)
    D.renew_dictionary({"item_snapshot": snapshot}, path)
    found = D.renew_dictionary({"item_snapshot": snapshot.where(F.lit(False))}, path).orderBy("position").collect()
    assert [r.column_name for r in found] == snapshot.columns
    assert {tuple(r)[4:7] for r in found} == {(0, 0, 0)} and all(r.description for r in found)
    lines = [r.value for r in spark.read.text(f"{path}/document").collect()]
    assert lines[0].startswith("| Model") and len(lines) == len(found) + 2
    assert lines[3].startswith("| item_snapshot | game_id | long | 0 | 0 | 0 |")
