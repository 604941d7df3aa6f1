"""Date-partitioned Parquet tables with whole-partition replacement and restartable merges.

Writes go through Spark only. Replacing a partition uses dynamic partition overwrite, so dates
a write does not touch are never rewritten. A partition that must become empty is overwritten
with an empty frame at its own path, because dynamic overwrite with no rows leaves old files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoframe.operators.merge import judged_loads, latest_per_key, null_key, without_refused
from ludoframe.schemas import same_columns
from ludoframe.session import by_key, file_system, path_exists


#: Rows in a task that brings keys together, on average.
KEYS = 1_000_000


class SchemaMismatch(RuntimeError):
    """A write whose columns differ from the stored table's."""


class KeyViolation(RuntimeError):
    """A merge result holding a NULL or repeated key; it is never published."""


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging copies only)."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _partition_literal(value) -> str:
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()[:10]
    return str(value)


class PartitionedTable:
    """A Parquet table partitioned by one column.

    With ``declared``, rows are read back with exactly these columns and types. A timestamp
    partition column is stored by its day, because folder names hold dates and not times.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_col: str = "date", columns: Sequence[str] | None = None, declared: T.StructType | None = None
    ):
        self.spark, self.path, self.partition_col = spark, path.rstrip("/"), partition_col
        self.columns = list(columns) if columns else None
        self.declared = declared

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_SUCCESS") or bool(
            [d for d in list_dirs(self.spark, self.path) if d.startswith(f"{self.partition_col}=")]
        )

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        if self.declared:
            return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.declared))
        return df.select(*self.columns) if self.columns else df

    def schema(self) -> T.StructType | None:
        return self.spark.read.parquet(self.path).schema if self.exists() else None

    def replace_partitions(self, df: DataFrame, values: Sequence | None = None) -> None:
        """Make each partition in ``values`` (default: those present in ``df``) hold exactly ``df``'s rows.

        Partitions in ``values`` without rows in ``df`` are emptied, so an empty reload leaves
        its date empty instead of keeping the previous load.
        """
        part = self.partition_col
        if isinstance(df.schema[part].dataType, (T.TimestampType, T.TimestampNTZType)):
            df = df.withColumn(part, F.to_date(part))
        grouped = df.hint("rebalance", part)
        grouped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path)
        if values is None:
            return
        # compare as partition path text: a partition column read back is typed by inference
        present = {_partition_literal(r[0]) for r in df.select(part).distinct().collect()}
        empty = [v for v in values if _partition_literal(v) not in present]
        data_schema = T.StructType([f for f in df.schema.fields if f.name != part])
        for v in empty:
            target = f"{self.path}/{part}={_partition_literal(v)}"
            self.spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(target)


class HistoryTable(PartitionedTable):
    """A keyed history, partitioned by date (or by more columns), that ordered loads are merged into.

    The key holds every partition column. Layout under ``path``: the data partitions, ``_loads``
    (log of applied loads), ``_rows/<txn>`` (the rows of the loads being merged), ``_staging/<txn>``
    (the merged copy of the touched partitions), ``_pending/<txn>`` (the load ids a merge is about
    to publish), ``_withdrawn`` (log of withdrawn loads) and ``_emptied/<txn>`` (partitions these leave empty). A merge is published only after its staging copy is complete and key-checked, and
    recorded in the log only after publishing; a restart republishes a checked staging copy whose
    loads are not yet logged, so an interrupted merge never leaves a half-written date behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        load_cols: Sequence[str],
        order_col: str,
        columns: Sequence[str] | None = None,
        partition_cols: Sequence[str] = ("date",),
        hook: Callable[[str], None] | None = None,
    ):
        super().__init__(spark, path, partition_cols[0], columns)
        self.partition_cols = list(partition_cols)
        self.key, self.load_cols, self.order_col = list(key), list(load_cols), order_col
        self.hook = hook or (lambda step: None)

    # -- load log ---------------------------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.path}/_loads"

    def applied_loads(self) -> DataFrame | None:
        """Load ids already merged (one row per load), or None before the first merge."""
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path).select(*self.load_cols).distinct()

    def pending(self, loads: DataFrame) -> DataFrame:
        """Rows of loads not yet applied. The log has one row per load, so it is broadcast."""
        done = self.applied_loads()
        if done is None:
            return loads
        return loads.join(F.broadcast(done), self.load_cols, "left_anti").select(*loads.columns)

    def _record(self, txn: str, load_ids: DataFrame) -> None:
        load_ids.withColumn("txn", F.lit(txn)).write.mode("append").parquet(self.log_path)

    # -- merge --------------------------------------------------------------------------------

    def _guard_schema(self, data: DataFrame) -> None:
        stored = self.schema()
        if stored is not None and not same_columns(stored, data.schema):
            raise SchemaMismatch(f"{self.path}: stored {stored.simpleString()} but got {data.schema.simpleString()}")

    def _move_new(self, staging: str, place: str = "", depth: int = 1) -> bool:
        """Move partitions of the staging copy that the table does not have yet into it; tells whether others are left."""
        left = False
        for folder in list_dirs(self.spark, f"{staging}{place}"):
            fs, target = file_system(self.spark, f"{self.path}{place}/{folder}")
            if fs.exists(target):
                left |= depth == len(self.partition_cols) or self._move_new(staging, f"{place}/{folder}", depth + 1)
            elif not fs.rename(file_system(self.spark, f"{staging}{place}/{folder}")[1], target):
                raise OSError(f"{target}: could not be moved from the staging copy")
        return left

    def _publish(self, txn: str) -> None:
        """Replace the partitions of the staging copy, whose files are already grouped by partition.

        Only partitions that the table already has are written again; the files of new ones move.
        """
        if self._move_new(f"{self.path}/_staging/{txn}"):
            staged = self.spark.read.parquet(f"{self.path}/_staging/{txn}")
            staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_cols).parquet(self.path)
        if path_exists(self.spark, f"{self.path}/_emptied/{txn}"):
            self._empty_partitions(self.spark.read.parquet(f"{self.path}/_emptied/{txn}"))
        self.hook("after_publish")
        self._record(txn, self.spark.read.parquet(f"{self.path}/_pending/{txn}"))
        self.hook("after_record")

    def _empty_partitions(self, partitions: DataFrame) -> None:
        """Leave partitions without rows; ``partitions`` holds one row for each."""
        data = self.schema()
        columns = T.StructType([f for f in data.fields if f.name not in self.partition_cols])
        for row in partitions.select(*self.partition_cols).collect():
            folder = "/".join(f"{c}={_partition_literal(row[c])}" for c in self.partition_cols)
            self.spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def recover(self) -> int:
        """Republish checked staging copies whose loads are not logged; returns how many."""
        logged = set()
        if path_exists(self.spark, self.log_path):
            logged = {r[0] for r in self.spark.read.parquet(self.log_path).select("txn").distinct().collect()}
        cut = [t for t in list_dirs(self.spark, f"{self.path}/_pending") if t not in logged and path_exists(self.spark, f"{self.path}/_pending/{t}/_SUCCESS")]
        for txn in cut:
            self._publish(txn)
        return len(cut)

    def _judged_copy(self, loads: DataFrame, copy: str, stored: bool, unique: bool = False) -> tuple[DataFrame, DataFrame]:
        """The loads' distinct rows, written under ``copy`` unless they are ``stored``, and one row per load with ``refused``.

        Written rows tell whether they are ``_newest`` of their key, and ``_repeated``: of a key that their load holds
        twice. So neither the verdicts nor the latest rows need the keys to be brought together again.
        """
        if stored:
            keys = by_key(loads.select(*dict.fromkeys([*self.load_cols, *self.key])), *self.key, most=KEYS)
            rows, judged = loads, judged_loads(keys, self.key, self.load_cols)
        else:
            of_key = Window.partitionBy(*self.key).orderBy(F.col(self.order_col).desc())
            order = F.struct(self.order_col)
            before = F.lag(order).over(of_key)
            marked = (loads if unique else loads.distinct()).select("*", before.isNull().alias("_newest"), before.eqNullSafe(order).alias("_repeated"))
            marked.write.parquet(f"{copy}/rows")
            rows = self.spark.read.schema(marked.schema).parquet(f"{copy}/rows")
            judged = rows.groupBy(*self.load_cols).agg(F.bool_or(null_key(self.key) | F.col("_repeated")).alias("refused"))
        judged.coalesce(1).write.parquet(f"{copy}/loads")
        return rows, self.spark.read.parquet(f"{copy}/loads")

    def merge(self, loads: DataFrame, drop: Sequence[str] = (), stored: bool = False, unique: bool = False) -> dict:
        """Merge ``loads`` (rows tagged with load ids) into the history.

        Refused loads (a NULL key or two different rows for one key) change nothing. Returns
        the touched partitions and the refused load ids; raises before publishing when the schema
        differs from the stored one or the merged partitions would repeat a key.

        The loads are evaluated once, into a copy of their distinct rows. What follows reads that
        copy: keys only to judge the loads, whole rows once to write the merged partitions. ``unique`` says that
        ``loads`` repeats no row, ``stored`` that it also comes from stored tables already.
        """
        spark, parts = self.spark, self.partition_cols
        data_cols = [c for c in loads.columns if c not in drop]
        self._guard_schema(loads.select(*data_cols))
        txn = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        copy, staging = f"{self.path}/_rows/{txn}", f"{self.path}/_staging/{txn}"
        rows, judged = self._judged_copy(loads, copy, stored, unique)
        # control data: one row per load
        verdicts = judged.select(*self.load_cols, "refused", F.struct(*parts).alias("_part")).collect()
        refused = [tuple(r)[: len(self.load_cols)] for r in verdicts if r.refused]
        merged_loads = Counter(tuple(r["_part"]) for r in verdicts if not r.refused)
        touched = sorted(merged_loads)
        if touched:
            self._stage(rows, judged, merged_loads, data_cols, drop, staging)
            judged.select(*self.load_cols).write.parquet(f"{self.path}/_pending/{txn}")
            self.hook("before_publish")
            self._publish(txn)
            remove_own(spark, staging)
        elif verdicts:
            self._record(txn, judged.select(*self.load_cols))
        remove_own(spark, copy)
        return {"txn": txn, "touched": touched, "refused": refused}

    def _stage(self, rows: DataFrame, judged: DataFrame, merged_loads: Counter, data_cols: list[str], drop: Sequence[str], staging: str) -> None:
        """Write the touched partitions as they are after the merge, and check their keys."""
        winners = self._latest(rows, judged, merged_loads, data_cols, drop)
        if self.exists():
            kept = self._stored_rows(merged_loads).join(winners.select(*self.key), self.key, "left_anti")
            winners = kept.select(*data_cols).unionByName(winners)
        self._write_checked(winners, self.key, staging)

    def _latest(self, rows: DataFrame, judged: DataFrame, merged_loads: Counter, data_cols: list[str], drop: Sequence[str]) -> DataFrame:
        """For each key, the row of the latest load that holds it and is not refused."""
        parts = self.partition_cols
        accepted = without_refused(rows, judged, self.load_cols)
        settled = None
        if "_newest" in rows.columns:
            # Where every load is merged, the latest rows are those marked as newest.
            unsure = judged.groupBy(*parts).agg(F.bool_or(F.col("refused") | F.col(self.order_col).isNull()).alias("unsure"))
            sure = F.broadcast(unsure.where("NOT unsure").select(*parts))
            settled = accepted.where("_newest").select(*data_cols)
            if unsure.where("unsure").isEmpty():
                return settled
            settled = settled.join(sure, parts, "left_semi")
            accepted = accepted.join(sure, parts, "left_anti").drop("_newest", "_repeated")
        winners = accepted.select(*data_cols)
        if max(merged_loads.values(), default=0) > 1:
            # Only partitions that several loads hold need the latest row per key.
            several = F.broadcast(judged.where("NOT refused").groupBy(*parts).count().where("count > 1").select(*parts))
            latest = latest_per_key(by_key(accepted.join(several, parts, "left_semi"), *self.key, most=KEYS), self.key, self.order_col, drop)
            winners = accepted.join(several, parts, "left_anti").select(*data_cols).unionByName(latest.select(*data_cols))
        return winners if settled is None else settled.select(*data_cols).unionByName(winners.select(*data_cols))

    def _stored_rows(self, touched: Iterable[tuple]) -> DataFrame:
        """Stored rows of the touched partitions.

        May take in a partition that no load touches, which is then written as it was.
        """
        touched, old = list(touched), self.read()
        for i, part in enumerate(self.partition_cols):
            old = old.where(F.col(part).isin(sorted({t[i] for t in touched})))
        return old

    def _write_checked(self, rows: DataFrame, key: Sequence[str], staging: str) -> None:
        self.hook("before_staging")
        rows.hint("rebalance", *self.partition_cols).write.partitionBy(*self.partition_cols).parquet(staging)
        self.hook("after_staging")
        written = self.spark.read.schema(rows.schema).parquet(staging).select(*key)
        bad = by_key(written, *key, most=KEYS).groupBy(*key).count().where((F.col("count") > 1) | null_key(key)).first()
        if bad:
            raise KeyViolation(f"{self.path}: merge would hold key {tuple(bad)[:-1]} {bad['count']} times")

    def load(self, loads: DataFrame, drop: Sequence[str] = (), one_at_a_time: bool = False, stop_after: int | None = None, stored: bool = False, unique: bool = False) -> list[dict]:
        """Merge every load not yet applied, oldest first; resumable.

        By default all pending loads merge in one pass, which equals applying them one by one.
        ``one_at_a_time`` merges load after load (the list of load ids is collected: one row per
        load); ``stop_after`` stops after that many merges, as a planned interruption. ``stored`` and ``unique`` are as in ``merge``.
        """
        self.recover()
        todo = self.pending(loads)
        if not one_at_a_time:
            return [self.merge(todo, drop, stored, unique)]
        ids = todo.select(*dict.fromkeys([*self.load_cols, self.order_col])).distinct().orderBy(self.order_col).collect()
        results = []
        for i, row in enumerate(ids):
            if stop_after is not None and i >= stop_after:
                break
            cond = None
            for c in self.load_cols:
                term = F.col(c) == F.lit(row[c])
                cond = term if cond is None else cond & term
            results.append(self.merge(todo.where(cond), drop, stored, unique))
        return results

    def withdraw(self, loads: DataFrame, withdrawn: DataFrame, drop: Sequence[str] = (), stored: bool = False) -> list[Row]:
        """Leave the partitions of withdrawn loads as if these had never been merged.

        ``loads`` are the rows of all loads, from which these partitions are merged again; ``stored`` is as in ``merge``. ``withdrawn`` has one
        row per load, with some of the columns that identify loads. Withdrawn loads stay in the log, so they are
        not merged again. Returns for each partition ``rows_before``, ``removed`` keys, ``restored`` keys, whose
        rows differ now, and ``rows_after``.
        """
        self.recover()
        applied = self.applied_loads()
        if applied is None or not self.exists():
            return []
        spark, parts, log = self.spark, self.partition_cols, f"{self.path}/_withdrawn"
        gone = applied.join(F.broadcast(withdrawn), withdrawn.columns, "left_semi").select(*self.load_cols)
        # A load may have left no rows here; its partitions are counted all the same.
        shared = [c for c in withdrawn.columns if c in parts]
        partitions = [tuple(r) for r in applied.join(F.broadcast(withdrawn), shared, "left_semi").select(*parts).distinct().collect()]
        if not partitions:
            return []
        txn = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
        gone.write.mode("append").parquet(log)
        remaining = applied.join(spark.read.parquet(log), self.load_cols, "left_anti")
        touched = F.broadcast(spark.createDataFrame(partitions, T.StructType([applied.schema[c] for c in parts])))
        rows = loads.join(F.broadcast(remaining.join(touched, parts, "left_semi")), self.load_cols, "left_semi").select(*loads.columns)
        copy, staging = f"{self.path}/_rows/{txn}", f"{self.path}/_staging/{txn}"
        rows, judged = self._judged_copy(rows, copy, stored)
        merged_loads = Counter(tuple(r) for r in judged.where("NOT refused").select(*parts).collect())
        merged = self._latest(rows, judged, merged_loads, [c for c in loads.columns if c not in drop], drop)
        self._write_checked(merged, self.key, staging)

        before = self._stored_rows(partitions).join(touched, parts, "left_semi")
        values = F.struct(*[F.col(c) for c in merged.columns if c not in self.key] or [F.lit(0)])
        after = spark.read.schema(merged.schema).parquet(staging).select(*self.key, values.alias("_after"))
        compared = before.select(*self.key, values.alias("_before")).join(after, self.key, "left")
        left = F.col("_after").isNotNull()
        changes = compared.groupBy(*parts).agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(~left).alias("removed"),
            F.count_if(left & ~F.col("_before").eqNullSafe(F.col("_after"))).alias("restored"),
            F.count_if(left).alias("rows_after"),
        )
        found = changes.collect()  # one row per partition
        emptied = [tuple(r[c] for c in parts) for r in found if not r.rows_after]
        if emptied:
            spark.createDataFrame(emptied, T.StructType([applied.schema[c] for c in parts])).write.parquet(f"{self.path}/_emptied/{txn}")
        applied.join(touched, parts, "left_semi").select(*self.load_cols).write.parquet(f"{self.path}/_pending/{txn}")
        self.hook("before_publish")
        self._publish(txn)
        remove_own(spark, staging)
        remove_own(spark, copy)
        return found
