"""Declared schemas of the stage tables and the daily models."""

from __future__ import annotations

from pyspark.sql import types as T

from ludoframe.preset import LINK_KINDS

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()

# Typed scalar columns of the item stage, in order, after date and before the packed lists.
ITEM_SCALARS: tuple[tuple[str, T.DataType], ...] = (
    ("game_id", _L),
    ("type", _S),
    ("name", _S),
    ("url", _S),
    ("year_published", _L),
    ("min_players", _L),
    ("max_players", _L),
    ("play_time", _L),
    ("min_play_time", _L),
    ("max_play_time", _L),
    ("num_ratings", _L),
    ("avg_rating", _D),
    ("standard_deviation_rating", _D),
    ("bayesian_avg_rating", _D),
    ("num_comments", _L),
    ("num_complexity_ratings", _L),
    ("avg_complexity_rating", _D),
    ("num_own", _L),
    ("num_wishlist", _L),
    ("num_for_trade", _L),
    ("num_want_in_trade", _L),
    ("game_rank", _S),
)


def packed_list_columns() -> list[str]:
    """Names of the twelve packed list columns: ids then labels, per link kind."""
    cols = []
    for kind in LINK_KINDS:
        cols += [f"boardgame_{kind}_id", f"boardgame_{kind}"]
    return cols


ITEM_STAGE_DATA = T.StructType(
    [T.StructField("date", T.TimestampNTZType())]
    + [T.StructField(n, t) for n, t in ITEM_SCALARS]
    + [T.StructField(c, _S) for c in packed_list_columns()]
)
"""Item stage as produced by ingestion: 35 columns, no load time."""

ITEM_STAGE = T.StructType(ITEM_STAGE_DATA.fields + [T.StructField("staged_at", T.TimestampType())])
"""Item stage as stored: the ingested columns plus the time the load was written."""

POLL_STAGE_DATA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("game_id", _L),
        T.StructField("suggested_player_count", _S),
        T.StructField("player_count_rating", _S),
        T.StructField("player_count_votes", _S),
    ]
)
POLL_STAGE = T.StructType(POLL_STAGE_DATA.fields + [T.StructField("staged_at", T.TimestampType())])

ITEM_SNAPSHOT = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("game_id", _L),
        T.StructField("type", _S),
        T.StructField("name", _S),
        T.StructField("url", _S),
        T.StructField("year_published", _L),
        T.StructField("min_players", _L),
        T.StructField("max_players", _L),
        T.StructField("play_time", _L),
        T.StructField("min_play_time", _L),
        T.StructField("max_play_time", _L),
        T.StructField("num_ratings", _L),
        T.StructField("avg_rating", _D),
        T.StructField("standard_deviation_rating", _D),
        T.StructField("geek_rating", _D),
        T.StructField("num_comments", _L),
        T.StructField("num_complexity_ratings", _L),
        T.StructField("avg_complexity_rating", _D),
        T.StructField("avg_complexity", _S),
        T.StructField("num_own", _L),
        T.StructField("num_wishlist", _L),
        T.StructField("num_for_trade", _L),
        T.StructField("num_want_in_trade", _L),
        T.StructField("game_rank", _L),
    ]
)

POLL_VOTES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("game_id", _L),
        T.StructField("suggested_player_count", _S),
        T.StructField("player_count_rating", _S),
        T.StructField("player_count_votes", _L),
        T.StructField("total_votes_by_player_count", _L),
        T.StructField("total_votes", _L),
        T.StructField("perc_by_player_count", _L),
        T.StructField("perc_total_votes", _L),
        T.StructField("rank_by_player_count", _L),
        T.StructField("player_count_recommendation", _S),
    ]
)

POLL_RECOMMENDATIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("game_id", _L),
        T.StructField("suggested_player_count", _S),
        T.StructField("player_count_recommendation", _S),
    ]
)


BRIDGE_HISTORY = T.StructType(
    [
        T.StructField("kind", _S),
        T.StructField("date", T.DateType()),
        T.StructField("game_id", _L),
        T.StructField("link_id", _L),
        T.StructField("label", _S),
    ]
)

XML_BATCHES = T.StructType(
    [
        T.StructField("batch_id", _L),
        T.StructField("run_date", T.DateType()),
        T.StructField("path", _S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", _S),
    ]
)

DUMP_ARCHIVES = T.StructType(
    [
        T.StructField("archive_id", _L),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("file_name", _S),
        T.StructField("content", T.BinaryType()),
    ]
)

DUMP_PAGES = T.StructType(
    [
        T.StructField("page_id", _L),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("url", _S),
        T.StructField("status", _L),
        T.StructField("html", _S),
    ]
)


def same_columns(a: T.StructType, b: T.StructType) -> bool:
    """True when both schemas hold the same column names and types, ignoring order and nullability."""
    return {f.name: f.dataType for f in a.fields} == {f.name: f.dataType for f in b.fields}
