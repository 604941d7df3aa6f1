"""History tables that keep every state a row ever had."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.operators.merge import without_refused
from ludoframe.operators.versions import FROM, TO, row_versions
from ludoframe.storage.tables import HistoryTable


class LoadOutOfOrder(RuntimeError):
    """A load older than one already recorded for its date; the versions between them are unknown."""


class VersionTable(HistoryTable):
    """A history whose rows carry the time from which, and until which, they were on record.

    Loads are refused, merged, published and logged as in ``HistoryTable``. A load adds versions where its rows
    differ from those that stand, and closes these. Loads of one date must be recorded in their order.
    """

    def _guard_schema(self, data: DataFrame) -> None:
        super()._guard_schema(data.select("*", *(F.lit(None).cast("timestamp").alias(c) for c in (FROM, TO))))

    def _stage(self, rows: DataFrame, judged: DataFrame, merged_loads: Counter, data_cols: list[str], drop: Sequence[str], staging: str) -> None:
        self._require_order(judged)
        accepted = without_refused(rows, judged, self.load_cols)
        states = accepted.select(*data_cols, F.col(self.order_col).alias(FROM))
        if self.exists():
            states = self._stored_rows(merged_loads).drop(TO).unionByName(states)
        self._write_checked(row_versions(states, self.key), [*self.key, FROM], staging)

    def _require_order(self, judged: DataFrame) -> None:
        """Both sides hold one row per load."""
        done = self.applied_loads()
        if done is None:
            return
        newest = done.groupBy(*self.partition_cols).agg(F.max(self.order_col).alias("_newest"))
        late = judged.join(newest, self.partition_cols).where(F.col(self.order_col) < F.col("_newest")).first()
        if late:
            raise LoadOutOfOrder(f"{self.path}: {late.asDict()}")

    def withdraw(self, *args, **options) -> None:
        raise NotImplementedError("what was on record stays on record")
