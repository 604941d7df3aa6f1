"""Stage tables: reading them and choosing the load that stands for each date.

A *load* is the set of stage rows sharing ``(date, staged_at)``. A reload of a date replaces
the date whole, so the rows that count for a date are those of its greatest ``staged_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.session import by_key


def latest_load_per_date(stage: DataFrame, date_col: str = "date", load_col: str = "staged_at") -> DataFrame:
    """``(date, staged_at)`` of the load that currently stands for each date."""
    return stage.groupBy(date_col).agg(F.max(load_col).alias(load_col))


def current_rows(stage: DataFrame, date_col: str = "date", load_col: str = "staged_at") -> DataFrame:
    """Rows of each date's latest load, all columns unchanged, repeats kept.

    The per-date maxima hold one row per date, so broadcasting them is bounded by the number
    of days and the large stage side is never shuffled; a window over ``date`` would instead put a
    whole day into one task.
    """
    latest = latest_load_per_date(stage, date_col, load_col)
    return stage.join(F.broadcast(latest), [date_col, load_col], "left_semi").select(*stage.columns)


#: Packed rows in a task, on average. Each becomes some ten to thirty rows when its lists are unpacked.
PACKED_ROWS = 50_000


def by_item(stage: DataFrame) -> DataFrame:
    """The same rows, with all of an item's rows of a date in one task.

    What follows by date and item then needs no further shuffle, so lists are best moved while they are packed. The
    tasks grow in number with the stage, not in size.
    """
    return by_key(stage, "date", "game_id", most=PACKED_ROWS)
