"""Packed list columns: two parallel delimited strings standing for one list of (id, label)."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoframe.preset import NA_TOKEN, SEP


def split_packed(col: Column | str, sep: str = SEP) -> Column:
    """Split a packed string on the literal separator (``split`` takes a regex, so it is escaped)."""
    return F.split(F.col(col) if isinstance(col, str) else col, re.escape(sep), -1)


def pack_list(arr: Column | str, sep: str = SEP, empty: str = NA_TOKEN) -> Column:
    """Join a list with the separator; an empty or missing list becomes the empty-list token."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, F.array_join(arr, sep)).otherwise(F.lit(empty))


def unpacked(df: DataFrame, left: str, right: str, names: tuple[str, str], sep: str = SEP) -> DataFrame:
    """``df`` with one row per pair of two packed columns, cut to the shorter list, in place of these columns.

    The pairs that ``arrays_zip`` pads with NULL are dropped as rows, which is compiled code; a filter inside the array is not.
    """
    pairs = F.inline(F.arrays_zip(split_packed(left, sep), split_packed(right, sep))).alias(*names)
    return df.select(*[c for c in df.columns if c not in (left, right)], pairs).dropna(subset=list(names))
