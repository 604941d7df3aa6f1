"""Catalogue trends per day, week, month and overall, kept up to date load by load.

Counts of distinct items and designers can't be added up over days, so each history date is kept as partial
results that can: bitmaps of the ids seen, rating sums and best ranks. A load changes the partial results of its own
dates only. Periods are then put together from partial results, whose size follows the range of ids and not
the number of history rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe import catalog
from ludoframe.jobs.history_load import load_bridge_histories, load_item_history
from ludoframe.session import WorkTables, path_exists, scratch_path
from ludoframe.storage.tables import HistoryTable, PartitionedTable

TRENDS = (
    "period string, period_start date, type string, snapshot_days long, items long, designers long, "
    "mean_rating double, best_rank long"
)


def partial_results(items: DataFrame, designers: DataFrame) -> DataFrame:
    """Per date, item type and kind of id (``day``, ``item`` or ``designer``): bitmaps of the ids, in buckets.

    Rows of items also carry the sum and number of ratings and the best rank.
    """
    seen = items.select("date", "type", F.lit("item").alias("counted"), F.col("game_id").alias("id"), "avg_rating", "game_rank")
    days = items.select("date", "type", F.lit("day").alias("counted"), F.unix_date("date").cast("long").alias("id")).distinct()
    credits = designers.select("date", "game_id", "link_id").join(items.select("date", "game_id", "type"), ["date", "game_id"])
    credits = credits.select("date", "type", F.lit("designer").alias("counted"), F.col("link_id").alias("id"))
    ids = seen.unionByName(days, allowMissingColumns=True).unionByName(credits, allowMissingColumns=True)
    return ids.groupBy("date", "type", "counted", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"),
        F.sum("avg_rating").alias("rating_sum"),
        F.count("avg_rating").alias("ratings"),
        F.min("game_rank").alias("best_rank"),
    )


def _periods(first: dt.date | None):
    """The four periods that hold a date, the last one being the whole history from ``first`` on."""
    starts = {
        "day": F.col("date"),
        "week": F.date_trunc("week", "date").cast("date"),
        "month": F.trunc("date", "month"),
        "all": F.lit(first).cast("date"),
    }
    return F.inline(F.array(*(F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in starts.items())))


def combine(parts: DataFrame, periods: DataFrame, first: dt.date | None) -> DataFrame:
    """Trends of ``periods`` from the partial results of their dates: one row per type, and one for all types.

    Items without a type count in the row for all types only.
    """
    by_period = parts.select("*", _periods(first)).join(F.broadcast(periods), ["period", "period_start"], "left_semi")
    by_type = by_period.withColumn("type", F.explode(F.array_distinct(F.array("type", F.lit(None).cast("string")))))
    period = ["period", "period_start", "type"]
    merged = by_type.groupBy(*period, "counted", "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("ratings").alias("ratings"),
        F.min("best_rank").alias("best_rank"),
    )

    def ids(counted: str):
        return F.sum(F.when(F.col("counted") == counted, F.col("n")).otherwise(0))

    return merged.groupBy(*period).agg(
        ids("day").alias("snapshot_days"),
        ids("item").alias("items"),
        ids("designer").alias("designers"),
        F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("mean_rating"),
        F.min("best_rank").alias("best_rank"),
    )


class TrendTables:
    """The stored trends and what they are put together from, under one folder.

    ``days`` holds partial results by date, ``trends`` the trends by period, and ``loads`` the loads counted so far.
    Loads are noted last, so a refresh that was cut short is done again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.log = spark, f"{path}/loads"
        self.days = PartitionedTable(spark, f"{path}/days")
        self.trends = PartitionedTable(spark, f"{path}/trends", "stored_as")

    def read(self) -> DataFrame:
        if not self.trends.exists():
            return self.spark.createDataFrame([], TRENDS)
        return self.trends.read().drop("stored_as")

    def _new_loads(self, histories: tuple[HistoryTable, ...]) -> DataFrame | None:
        """Loads merged into a history since the last refresh; one row per load and table."""
        new = None
        for table in histories:
            loads = table.applied_loads()
            if loads is not None:
                loads = loads.select(F.lit(table.path).alias("history"), "date", table.order_col).distinct()
                new = loads if new is None else new.unionByName(loads)
        if new is not None and path_exists(self.spark, self.log):
            new = new.join(self.spark.read.parquet(self.log), new.columns, "left_anti")
        return new

    def refresh(self, items: HistoryTable, bridges: HistoryTable) -> list[dt.date]:
        """Bring the trends up to the stored histories; returns the dates that were read from these.

        Every period that holds such a date is put together again.
        """
        new = self._new_loads((items, bridges))
        if new is None:
            return []
        work = WorkTables(self.spark, "trends")
        new = work.write(new, "loads")
        dates = sorted(r[0] for r in new.where("date IS NOT NULL").select("date").distinct().collect())
        if dates and items.exists():
            self._count_dates(work, items, bridges, dates)
        new.write.mode("append").parquet(self.log)
        work.drop(new)
        return dates

    def _count_dates(self, work: WorkTables, items: HistoryTable, bridges: HistoryTable, dates: list[dt.date]) -> None:
        touched = F.col("date").isin(dates)
        rows = items.read().where(touched)
        designers = self.spark.createDataFrame([], "date date, game_id long, link_id long")
        if bridges.exists():
            designers = bridges.read().where(touched & (F.col("kind") == "designer"))
        parts = work.write(partial_results(rows, designers), "days")
        self.days.replace_partitions(parts, dates)

        first = self.days.read().agg(F.min("date")).first()[0]
        periods = self.spark.createDataFrame([(d,) for d in dates], "date date").select(_periods(first)).distinct()
        # The whole history keeps its place when an earlier date moves its start.
        place = F.when(F.col("period") == "all", "all").otherwise(F.concat_ws("-", "period", "period_start")).alias("stored_as")
        trends = work.write(combine(self.days.read(), periods, first).select("*", place), "trends")
        self.trends.replace_partitions(trends, [r[0] for r in periods.select(place).collect()])
        work.drop(parts, trends)


def period_trends(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items and designers, mean rating and best rank per day, week, month and overall, and by item type."""
    base, stage = scratch_path(spark, "period-trends"), catalog.item_stage(spark, root)
    tables = TrendTables(spark, f"{base}/trends")
    tables.refresh(load_item_history(spark, stage, f"{base}/items"), load_bridge_histories(spark, stage, f"{base}/bridges", ["designer"]))
    return tables.read()
