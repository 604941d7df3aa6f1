"""Player-count polls: vote rows with totals, integer shares, rank and the winning option."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludoframe.functions.columns import ends_with, round_half_away
from ludoframe.functions.lists import unpacked
from ludoframe.preset import NA_TOKEN, OPEN_ENDED_SUFFIX, POLL_QUORUM, SEP
from ludoframe.sources.stage import by_item


def vote_rows(poll_stage: DataFrame, keep: Sequence[str] = (), sep: str = SEP, na_token: str = NA_TOKEN) -> DataFrame:
    """Distinct ``(keep..., date, game_id, suggested_player_count, player_count_rating, player_count_votes)``.

    Options and votes are paired by position up to the shorter list; pairs with an empty-list
    token on either side are dropped before the vote is read as an integer.
    """
    packed = poll_stage.select(*keep, F.to_date("date").alias("date"), "game_id", "suggested_player_count", "player_count_rating", "player_count_votes")
    pairs = unpacked(by_item(packed), "player_count_rating", "player_count_votes", ("rating", "votes"), sep)
    rows = pairs.where((F.col("rating") != F.lit(na_token)) & (F.col("votes") != F.lit(na_token)))
    return rows.select(
        *[F.col(k) for k in keep],
        "date",
        "game_id",
        "suggested_player_count",
        F.col("rating").alias("player_count_rating"),
        F.nullif(F.col("votes"), F.lit(na_token)).cast("long").alias("player_count_votes"),
    ).distinct()


def poll_votes(
    poll_stage: DataFrame,
    keep: Sequence[str] = (),
    quorum: int = POLL_QUORUM,
    open_suffix: str = OPEN_ENDED_SUFFIX,
    sep: str = SEP,
) -> DataFrame:
    """Vote rows with group totals, shares, rank within player count and the recommendation.

    ``keep`` columns (such as the load time) are carried along and also partition every window,
    so several loads can be scored side by side without mixing.

    The rows move once, to the task of their date and item, which also holds all rows of their windows. After the
    dedupe a window holds only one item's poll. The totals cover whole windows in the order
    of the rank, so that one sort serves all three.
    """
    votes = vote_rows(poll_stage, keep, sep)
    item = [*keep, "date", "game_id"]
    group = [*item, "suggested_player_count"]
    v = F.col("player_count_votes")
    ranked = Window.partitionBy(*group).orderBy(v.desc())
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    of_item = Window.partitionBy(*item).orderBy("suggested_player_count", v.desc()).rowsBetween(*whole)
    scored = (
        votes.withColumn("rank_by_player_count", F.rank().over(ranked).cast("long"))
        .withColumn("total_votes_by_player_count", F.sum(v).over(ranked.rowsBetween(*whole)).cast("long"))
        .withColumn("total_votes", F.sum(v).over(of_item).cast("long"))
    )
    share = lambda total: F.when(v != F.lit(0), round_half_away(F.lit(100) * v / F.col(total)))
    rec = (
        F.when(ends_with("suggested_player_count", open_suffix), F.lit(None).cast("string"))
        .when(F.col("total_votes_by_player_count") < F.lit(quorum), F.lit(None).cast("string"))
        .when(F.col("rank_by_player_count") == F.lit(1), F.col("player_count_rating"))
        .otherwise(F.lit(None).cast("string"))
    )
    return scored.select(
        *[F.col(k) for k in keep],
        "date",
        "game_id",
        "suggested_player_count",
        "player_count_rating",
        "player_count_votes",
        "total_votes_by_player_count",
        "total_votes",
        share("total_votes_by_player_count").alias("perc_by_player_count"),
        share("total_votes").alias("perc_total_votes"),
        "rank_by_player_count",
        rec.alias("player_count_recommendation"),
    )


def poll_recommendations(votes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The winning rows of the poll votes; ties give several rows per item and player count."""
    return votes.where(F.col("player_count_recommendation").isNotNull()).select(
        *[F.col(k) for k in keep], "date", "game_id", "suggested_player_count", "player_count_recommendation"
    )
