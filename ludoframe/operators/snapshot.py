"""The item snapshot: one typed, cleaned row per staged item row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.functions.columns import band, recode, sentinel_to_long, zero_as_null

# Stage columns whose stored 0 means "unknown".
ZERO_AS_NULL = (
    "year_published",
    "min_players",
    "max_players",
    "play_time",
    "min_play_time",
    "max_play_time",
    "avg_rating",
    "standard_deviation_rating",
    "avg_complexity_rating",
)


def snapshot_columns(keep: Sequence[str] = ()) -> list:
    """Column expressions turning item stage columns into snapshot columns.

    ``keep`` names extra stage columns (such as the load time) carried through in front.
    """
    z = {c: zero_as_null(c).alias(c) for c in ZERO_AS_NULL}
    return [F.col(k) for k in keep] + [
        F.to_date("date").alias("date"),
        F.col("game_id"),
        recode("type").alias("type"),
        F.col("name"),
        F.col("url"),
        z["year_published"],
        z["min_players"],
        z["max_players"],
        z["play_time"],
        z["min_play_time"],
        z["max_play_time"],
        F.col("num_ratings"),
        z["avg_rating"],
        z["standard_deviation_rating"],
        zero_as_null("bayesian_avg_rating").alias("geek_rating"),
        F.col("num_comments"),
        F.col("num_complexity_ratings"),
        z["avg_complexity_rating"],
        band("avg_complexity_rating").alias("avg_complexity"),
        F.col("num_own"),
        F.col("num_wishlist"),
        F.col("num_for_trade"),
        F.col("num_want_in_trade"),
        sentinel_to_long("game_rank").alias("game_rank"),
    ]


def item_snapshot(stage: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Recoded type, zero read as missing, complexity band and numeric rank; a projection, no shuffle."""
    return stage.select(*snapshot_columns(keep))
