"""Approximate summaries, link graphs and a complexity model over the histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.operators.components import connected_components
from ludoframe.plans.history import Histories, over_histories
from ludoframe.session import checkpoint_root


# ---- approximate summaries --------------------------------------------------------------------


@over_histories
def approx_distinct_links(h: Histories, lg_k: int = 14) -> DataFrame:
    """Estimated distinct link ids per date and kind from mergeable HLL sketches.

    A sketch of ``2**lg_k`` buckets has a relative standard error near ``1.04 / 2**(lg_k/2)``
    (0.8 % at 14); small sets stay in the sketch's exact list mode. Partial sketches are built
    map-side and merged, so no link id list is shuffled.
    """
    sketches = h.bridges.groupBy("date", "kind").agg(F.hll_sketch_agg("link_id", lg_k).alias("_sk"))
    return sketches.select("date", "kind", F.hll_sketch_estimate("_sk").alias("approx_links"))


@over_histories
def approx_rating_quantiles(h: Histories, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of average rating per date and type.

    ``percentile_approx`` returns a value of the group whose rank error is at most ``n/accuracy``.
    """
    q = F.percentile_approx("avg_rating", [0.5, 0.9], accuracy)
    out = h.items.where(F.col("avg_rating").isNotNull()).groupBy("date", "type").agg(q.alias("_q"))
    return out.select("date", "type", F.col("_q")[0].alias("median_rating"), F.col("_q")[1].alias("p90_rating"))


@over_histories
def approx_top_publishers(h: Histories, share: float = 0.01) -> DataFrame:
    """Publishers credited on at least ``share`` of a date's items, with their item counts.

    Counts are exact: one aggregation of (date, publisher) rows with map-side partial counts;
    the per-date item totals are one row per date and broadcast.
    """
    pubs = h.links("publisher")
    totals = pubs.groupBy("date").agg(F.count_distinct("game_id").alias("_n"))
    counts = pubs.groupBy("date", F.col("link_id").alias("publisher_id")).agg(F.count_distinct("game_id").alias("est_items"))
    heavy = counts.join(F.broadcast(totals), "date").where(F.col("est_items") >= F.lit(share) * F.col("_n"))
    return heavy.select("date", "publisher_id", "est_items")


# ---- link graphs ------------------------------------------------------------------------------


def group_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes linked through shared groups, labelled by their smallest node.

    A group links each of its nodes to its smallest one, so the links are as many as the
    memberships and node pairs are never built. A node alone in its groups is its own component.
    """
    smallest = memberships.groupBy(group).agg(F.min(node).alias("_first"))
    found = connected_components(memberships.join(smallest, group), node, "_first")
    nodes = memberships.select(node).distinct()
    return nodes.join(found, F.col(node) == F.col("node"), "left").select(node, F.coalesce("component", node).alias("component_id"))


@over_histories
def designer_collaboration_components(h: Histories) -> DataFrame:
    """Clusters of designers connected through co-credited items on the latest date."""
    last = F.lit(h.last_date)
    credits = h.links("designer").where(F.col("date") == last)
    return group_components(credits.select(F.col("link_id").alias("designer_id"), "game_id"), "designer_id", "game_id")


# ---- complexity model -------------------------------------------------------------------------

NUMERIC_FEATURES = (
    "year_published", "min_players", "max_players", "play_time", "min_play_time", "max_play_time",
    "num_ratings", "avg_rating", "standard_deviation_rating", "geek_rating", "num_comments",
    "num_own", "num_wishlist", "num_for_trade", "num_want_in_trade", "game_rank",
)


def complexity_features(item_hist: DataFrame, bridge_hist: DataFrame, date) -> DataFrame:
    """One row per item of ``date``: its numeric columns, type, and category and mechanic ids as terms."""
    items = item_hist.where(F.col("date") == date)
    links = (
        bridge_hist.where((F.col("date") == date) & F.col("kind").isin("category", "mechanic"))
        .groupBy("game_id")
        .agg(F.collect_set(F.concat_ws(":", "kind", F.col("link_id").cast("string"))).alias("terms"))
    )
    feats = items.join(links, "game_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array().cast("array<string>"))
    )
    cols = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in NUMERIC_FEATURES]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC_FEATURES]
    return feats.select(
        "game_id",
        "num_complexity_ratings",
        "avg_complexity_rating",
        *cols,
        *missing,
        (F.col("type") == "expansion").cast("double").alias("is_expansion"),
        "terms",
    )


def complexity_model(min_votes: int = 3, seed: int = 7):
    """A pipeline: hashed link terms and numeric columns into a gradient-boosted regressor."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import HashingTF, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    numeric = list(NUMERIC_FEATURES) + [f"{c}_missing" for c in NUMERIC_FEATURES] + ["is_expansion"]
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="link_vec", numFeatures=1 << 12),
            VectorAssembler(inputCols=numeric + ["link_vec"], outputCol="features", handleInvalid="keep"),
            GBTRegressor(labelCol="avg_complexity_rating", featuresCol="features", maxIter=40, maxDepth=5, seed=seed),
        ]
    )


def labelled(features: DataFrame, min_votes: int = 3) -> DataFrame:
    return features.where((F.col("num_complexity_ratings") >= min_votes) & F.col("avg_complexity_rating").isNotNull())


@over_histories
def complexity_prediction(h: Histories, min_votes: int = 3) -> DataFrame:
    """Predicted complexity in [1, 5] for every item on the latest date.

    Trained on that date's items with at least ``min_votes`` complexity votes; MLlib trains the
    trees from distributed histograms, so no item data is collected.
    """
    last = h.last_date
    checkpoint_root(h.items.sparkSession)
    feats = complexity_features(h.items, h.bridges, last).checkpoint(eager=True)
    model = complexity_model(min_votes).fit(labelled(feats, min_votes))
    scored = model.transform(feats)
    return scored.select("game_id", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0)).alias("predicted_complexity"))


def cooccurrence_rank(
    memberships: DataFrame, node: str, group: str, damping: float = 0.85, tol: float = 1e-8
) -> DataFrame:
    """Stationary scores of a random walk on the weighted co-occurrence graph of nodes.

    ``w(a, b)`` is the number of groups holding both nodes. The walk follows edges in proportion
    to weight, jumps uniformly with probability ``1 - damping``, and jumps uniformly from nodes
    without edges. Node pairs are never built: with ``x(b) = s(b)/W(b)`` and ``T(g)`` the sum of
    ``x`` over a group's nodes, the weighted inflow of ``a`` is the sum of ``T(g)`` over its
    groups minus ``x(a)`` once per group. Each round is two joins and two aggregations over the
    node-group rows. The score table (one row per node) is checkpointed every round, and the
    loop stops once ``damping / (1 - damping)`` times the last change, a bound on the remaining
    error, is below ``tol`` times the smallest possible score, or once double precision lets the
    change shrink no further.
    """
    spark = memberships.sparkSession
    checkpoint_root(spark)
    m = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct().persist()
    sizes = m.groupBy("g").agg(F.count(F.lit(1)).alias("k"))
    nodes = m.join(sizes, "g").groupBy("n").agg(
        F.sum(F.col("k") - 1).cast("double").alias("W"), F.count(F.lit(1)).cast("double").alias("c")
    ).checkpoint(eager=True)
    n_nodes = nodes.count()
    if n_nodes == 0:
        m.unpersist()
        return nodes.select(F.col("n").alias(node), F.lit(0.0).alias("score"))
    floor = (1 - damping) / n_nodes
    scores = nodes.select("n", "W", "c", F.lit(1.0 / n_nodes).alias("s")).checkpoint(eager=True)
    change = float("inf")
    while True:
        dangling = scores.where(F.col("W") == 0).agg(F.coalesce(F.sum("s"), F.lit(0.0))).first()[0]
        x = scores.select("n", "W", "c", "s", F.when(F.col("W") > 0, F.col("s") / F.col("W")).otherwise(F.lit(0.0)).alias("x"))
        totals = m.join(x.select("n", "x"), "n").groupBy("g").agg(F.sum("x").alias("T"))
        inflow = m.join(totals, "g").groupBy("n").agg(F.sum("T").alias("tsum"))
        new = x.join(inflow, "n", "left").select(
            "n",
            "W",
            "c",
            F.col("s").alias("_old"),
            (
                F.lit(floor)
                + F.lit(damping) * (F.coalesce("tsum", F.lit(0.0)) - F.col("c") * F.col("x") + F.lit(dangling / n_nodes))
            ).alias("s"),
        ).checkpoint(eager=True)
        before, change = change, new.agg(F.sum(F.abs(F.col("s") - F.col("_old")))).first()[0]
        scores = new.drop("_old")
        if damping / (1 - damping) * change <= tol * floor or (change >= before and change < 1e-12):
            break
    m.unpersist()
    return scores.select(F.col("n").alias(node), F.col("s").alias("score"))


@over_histories
def mechanic_cooccurrence_rank(h: Histories) -> DataFrame:
    """Centrality of each mechanic in the graph of mechanics used together on the latest date."""
    last = F.lit(h.last_date)
    mech = h.links("mechanic").where(F.col("date") == last)
    return cooccurrence_rank(mech.select(F.col("link_id").alias("mechanic_id"), "game_id"), "mechanic_id", "game_id")
