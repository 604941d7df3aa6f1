"""Versions of keyed rows: which state of a row was on record from when to when."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FROM, TO = "recorded_from", "recorded_to"


def row_versions(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per unbroken run of equal states of a key, with ``recorded_from`` and ``recorded_to``.

    ``states`` holds rows as they arrived, the time in ``recorded_from``. A state equal to the one before it
    begins no version (NULL equals NULL, NaN equals NaN); the last version of a key has no end. Versions given as
    states come out as they were, so later states can be added to stored versions. A window holds one key's states.
    """
    of_key = Window.partitionBy(*key).orderBy(FROM)
    row = F.struct(*[c for c in states.columns if c not in key and c != FROM])
    begun = states.withColumn("_before", F.lag(row).over(of_key)).where(~F.col("_before").eqNullSafe(row)).drop("_before")
    return begun.withColumn(TO, F.lead(FROM).over(of_key))


def as_recorded(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The rows as they stood on record at an instant."""
    instant = F.lit(at)
    standing = (F.col(FROM) <= instant) & (F.col(TO).isNull() | (F.col(TO) > instant))
    return versions.where(standing).drop(FROM, TO)
