"""The state that something had at the time of an event: an as-of join by key and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_at(log: DataFrame, states: DataFrame, key: str, day: str, state_day: str, columns: Sequence[str], day_as: str = "state_date") -> DataFrame:
    """``log`` with the ``columns`` of the last row in ``states`` of the same ``key`` that is not after ``day``.

    ``day_as`` names the column for that row's day. Entries without such a row, key or day get NULLs; every
    entry stays, once. ``states`` has one row per key and day.

    Only distinct keys and days of the log are ordered together with the states, so what a key has to hold
    in one task is bounded by the days and not by its entries, and no ranges are joined.
    """
    state = F.struct(F.col(state_day).alias(day_as), *columns)
    known = states.select(F.col(key).alias("_key"), F.col(state_day).alias("_day"), state.alias("_state"))
    asked = log.select(F.col(key).alias("_key"), F.col(day).alias("_day")).dropna().distinct()
    marks = asked.withColumn("_state", F.lit(None).cast(known.schema["_state"].dataType)).unionByName(known)
    # Without a frame by rows, a day's own state counts for the questions of that day, whatever their order.
    last = F.last("_state", ignorenulls=True).over(Window.partitionBy("_key").orderBy("_day"))
    found = marks.select("_key", "_day", last.alias("_found"), F.col("_state").isNull().alias("_asked")).where("_asked")
    same = (log[key] == F.col("_key")) & (log[day] == F.col("_day"))
    return log.join(found, same, "left").select(*(log[c] for c in log.columns), *(F.col(f"_found.{c}").alias(c) for c in (day_as, *columns)))
