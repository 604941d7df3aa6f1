"""Scalar column rules of the daily models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludoframe.preset import (
    COMPLEXITY_BANDS,
    COMPLEXITY_TOP,
    EXPANSION_STAGE_TYPE,
    EXPANSION_TYPE,
    NOT_RANKED,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def recode(col: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Replace listed values, pass others through unchanged."""
    mapping = mapping or {EXPANSION_STAGE_TYPE: EXPANSION_TYPE}
    col = _c(col)
    out = None
    for src, dst in mapping.items():
        out = (F.when(col == F.lit(src), F.lit(dst)) if out is None else out.when(col == F.lit(src), F.lit(dst)))
    return out.otherwise(col) if out is not None else col


def zero_as_null(col: Column | str) -> Column:
    """Read a stored 0 as a missing value; negatives and other values pass."""
    return F.nullif(_c(col), F.lit(0))


def band(col: Column | str, bands=COMPLEXITY_BANDS, top=COMPLEXITY_TOP) -> Column:
    """First matching band: 0 → NULL, below each edge its label, up to ``top`` inclusive its label, else NULL."""
    col = _c(col)
    out = F.when(col == F.lit(0), F.lit(None).cast("string"))
    for edge, label in bands:
        out = out.when(col < F.lit(edge), F.lit(label))
    return out.when(col <= F.lit(top[0]), F.lit(top[1])).otherwise(F.lit(None).cast("string"))


def sentinel_to_long(col: Column | str, sentinel: str = NOT_RANKED) -> Column:
    """NULL for the exact sentinel text, otherwise the text read strictly as an integer."""
    return F.nullif(_c(col), F.lit(sentinel)).cast("long")


def denied(col: Column | str, values: Iterable[str]) -> Column:
    """True when the value is one of ``values`` (exact, case-sensitive)."""
    return _c(col).isin(list(values))


def ends_with(col: Column | str, suffix: str) -> Column:
    return F.endswith(_c(col), F.lit(suffix))


def round_half_away(x: Column) -> Column:
    """Round to an integer, half away from zero, as a long."""
    return F.round(x, 0).cast("long")
