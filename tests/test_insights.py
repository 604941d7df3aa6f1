import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ludoframe.plans import history, insights


def test_distinct_link_estimates_hold_their_bounds(spark, sf001):
    got = {(r.date, r.kind): r.approx_links for r in insights.approx_distinct_links(spark, sf001).collect()}
    exact = history.bridge_history(spark, sf001).groupBy("date", "kind").agg(F.count_distinct("link_id").alias("n"))
    for r in exact.collect():
        est = got[(r.date, r.kind)]
        if r.n < 100:
            assert est == r.n
        else:
            assert abs(est - r.n) <= 0.05 * r.n


def test_rating_quantiles_are_values_at_the_right_rank(spark, sf001):
    groups = defaultdict(list)
    for r in history.item_history(spark, sf001).where("avg_rating IS NOT NULL").select("date", "type", "avg_rating").collect():
        groups[(r.date, r.type)].append(r.avg_rating)
    got = insights.approx_rating_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.date, r.type)])
        n = len(vals)
        for value, p in ((r.median_rating, 0.5), (r.p90_rating, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_publishers_match_exact_shares(spark, sf001):
    pubs = history.bridge_history(spark, sf001).where("kind = 'publisher'").collect()
    items, per = defaultdict(set), defaultdict(set)
    for r in pubs:
        items[r.date].add(r.game_id)
        per[(r.date, r.link_id)].add(r.game_id)
    want = {k: len(v) for k, v in per.items() if len(v) >= 0.01 * len(items[k[0]])}
    got = {(r.date, r.publisher_id): r.est_items for r in insights.approx_top_publishers(spark, sf001).collect()}
    assert got == want


def test_components_match_union_find(spark):
    # made-up credits: designers 1-2-3 chained through items, 4 alone, 5-6 share one item
    rows = [(1, 10), (2, 10), (2, 11), (3, 11), (4, 12), (5, 13), (6, 13), (6, 13)]
    df = spark.createDataFrame(rows, "designer_id long, game_id long")
    got = {r.designer_id: r.component_id for r in insights.group_components(df, "designer_id", "game_id").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_designer_components_on_the_latest_date(spark, sf001):
    hist = history.bridge_history(spark, sf001).where("kind = 'designer'")
    last = history.item_history(spark, sf001).agg(F.max("date")).first()[0]
    rows = hist.where(F.col("date") == last).select("link_id", "game_id").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_item = defaultdict(list)
    for r in rows:
        by_item[r.game_id].append(r.link_id)
        find(r.link_id)
    for ds in by_item.values():
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for d in parent:
        members[find(d)].append(d)
    want = {d: min(m) for m in members.values() for d in m}
    got = {r.designer_id: r.component_id for r in insights.designer_collaboration_components(spark, sf001).collect()}
    assert got == want


def test_cooccurrence_rank_solves_the_walk_exactly(spark, sf001):
    import numpy as np

    hist = history.bridge_history(spark, sf001).where("kind = 'mechanic'")
    last = history.item_history(spark, sf001).agg(F.max("date")).first()[0]
    rows = hist.where(F.col("date") == last).select("link_id", "game_id").distinct().collect()
    by_item = defaultdict(set)
    for r in rows:
        by_item[r.game_id].add(r.link_id)
    ids = sorted({r.link_id for r in rows})
    pos = {m: i for i, m in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for ms in by_item.values():
        for a in ms:
            for b in ms:
                if a != b:
                    w[pos[a], pos[b]] += 1
    big_w = w.sum(axis=1)
    p = np.zeros((n, n))
    for b in range(n):
        p[b] = w[b] / big_w[b] if big_w[b] > 0 else 1.0 / n
    # s = 0.15/N + 0.85 P^T s, solved directly
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = {r.mechanic_id: r.score for r in insights.mechanic_cooccurrence_rank(spark, sf001).collect()}
    assert len(got) == n
    for m, i in pos.items():
        assert abs(got[m] - exact[i]) <= 1e-6 * exact[i]
    assert abs(sum(got.values()) - 1.0) < 1e-9
