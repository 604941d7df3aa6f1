"""Classifiers by held-out accuracy, and neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludoframe.llm.boosting import fit_boosted_trees
from ludoframe.llm.nearest_vectors import nearest_vectors
from ludoframe.llm.quality import document_quality


@pytest.mark.parametrize("job, label, recall, precision", [(document_quality, "quality", 0.9, 0.9)])
def test_held_out_documents_of_either_label_are_told_apart(spark, sf001, job, label, recall, precision):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = job(spark, sf001).where("held_out").join(labels, "doc_id")
    right, found, there = held.agg(F.sum(F.col("predicted") * F.col(label)), F.sum("predicted"), F.sum(label)).first()
    assert right >= recall * there > 0 and right >= precision * found


def test_trees_learn_an_interaction_and_agree_with_their_sql(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    rows = spark.createDataFrame([tuple(map(float, r)) for r in x[:20]], "a double, b double, c double")
    small = fit_boosted_trees(x[:2000], y[:2000], trees=5)
    got = [r[0] for r in rows.select(F.expr(small.sql(["a", "b", "c"]))).collect()]
    assert np.allclose(got, small.log_odds(x[:20]), atol=1e-6)


def test_neighbours_match_brute_force_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)) + 6 * rng.normal(size=(5, 16))[np.arange(1500) % 5]
    x[10:20] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2100, [0.0] * 16), (2200, [float("nan")] * 16), (2300, [None] * 16), (2400, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 100))
    hits = 0
    for q in range(0, 1500, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(1500), far)) if i != q][:10]
        own = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(far[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 150 and [r.vec_id for r in found if r.query_id == 0] == list(range(10, 20))
    few = frame.where("vec_id < 4")
    assert nearest_vectors(few, F.col("vec_id") == 0).count() == 3 and nearest_vectors(few.where("false"), F.lit(True)).count() == 0


def test_queries_in_small_clusters_get_all_their_neighbours(spark):
    rng = np.random.default_rng(3)
    x = 0.1 * rng.normal(size=(2000, 16)) + 20 * rng.normal(size=(2, 16))[np.arange(2000) % 2]
    x[:3] += 1e5  # three vectors far from the rest
    x[3] -= 1e5  # and one alone
    x[6] = x[4] + 0.001
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(4, x[4].tolist())] * 12
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") < 8).collect()
    for q in range(8):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11)) and len({r.vec_id for r in own} - {q}) == 10
        assert all(r.score == pytest.approx(np.linalg.norm(x[r.vec_id] - x[q])) for r in own)
        if q < 3:
            assert {r.vec_id for r in own[:2]} == {0, 1, 2} - {q}
