"""Activity logs beside the catalogue: what was known of an item on the day of each entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.functions.dates import local_day
from ludoframe.operators.as_of import state_at
from ludoframe.preset import BUSINESS_TZ

STATE = ("name", "avg_rating", "game_rank", "num_own")


def with_item_state(log: DataFrame, item_history: DataFrame, item_col: str = "game_id", instant_col: str | None = None, tz: str = BUSINESS_TZ) -> DataFrame:
    """``log``, such as plays or sales, with ``state_date`` and ``STATE`` of each entry's item from its last snapshot up to that day.

    The log has a ``day``, or an instant in ``instant_col`` from which the catalogue's calendar day follows.
    """
    if instant_col:
        log = log.withColumn("day", local_day(instant_col, tz))
    states = item_history.select(F.col("game_id").alias(item_col), "date", *STATE)
    return state_at(log, states, item_col, "day", "date", STATE)
