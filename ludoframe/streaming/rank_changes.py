"""Announcements of rank changes as stage loads land, each made exactly once.

Two streams follow one another. The first judges each load as the history load does, which needs the whole load,
and files the ranks of sound ones. The second keeps the newest known rank of every item as keyed state and writes
the changes through a file sink, whose log and the stream's checkpoint make a restart neither lose nor repeat any.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ludoframe import catalog
from ludoframe.operators.merge import accepted_rows
from ludoframe.plans import history as H
from ludoframe.schemas import ITEM_STAGE
from ludoframe.session import file_system, scratch_path
from ludoframe.streaming.jobs import stream_files

# Days and load times travel as numbers of days and microseconds, which state and pandas hold exactly.
RANKS = "game_id long, day long, loaded long, rank long"
KNOWN = "day long, loaded long, rank long"
FOUND = "game_id long, day long, loaded long, prev_day long, prev_rank long, rank long"
CHANGES = "game_id long, date date, staged_at timestamp, prev_date date, prev_rank long, rank long"


def changes_of_item(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Compare an item's arriving ranks, one per load, with the newest known one.

    A row of an earlier day than the known one is passed over, and so is a row that was read before.
    """
    known = state.get if state.exists else None
    arrived = []
    for rows in batches:
        ranks = [None if pd.isna(r) else int(r) for r in rows["rank"]]
        arrived += zip(rows["loaded"].tolist(), rows["day"].tolist(), ranks)
    found = []
    for loaded, day, rank in sorted(arrived, key=lambda row: row[:2]):
        if known is not None:
            known_day, known_loaded, known_rank = known
            if day < known_day or (loaded, day) <= (known_loaded, known_day):
                continue
            if rank != known_rank:
                found.append((key[0], day, loaded, known_day, known_rank, rank))
        known = (day, loaded, rank)
    state.update(known)
    if found:
        columns = ["game_id", "day", "loaded", "prev_day", "prev_rank", "rank"]
        yield pd.DataFrame(found, columns=columns).astype({"prev_rank": "Int64", "rank": "Int64"})


def rank_change_stream(spark: SparkSession, stage_path: str, path: str) -> DataFrame:
    """Announce the rank changes of all loads that landed since the last run; returns every announcement so far.

    Each load must land whole, in load-time order. ``path`` keeps the announcements and the streams' progress.
    """
    ranks = f"{path}/ranks"
    fs, folder = file_system(spark, ranks)
    fs.mkdirs(folder)

    def file_ranks(batch: DataFrame, epoch: int) -> None:
        sound = accepted_rows(H.item_loads(batch), H.ITEM_KEY, ("date", H.LOAD))
        rows = sound.select("game_id", F.unix_date("date").cast("long").alias("day"), F.unix_micros(H.LOAD).alias("loaded"), F.col("game_rank").alias("rank"))
        rows.write.mode("overwrite").parquet(f"{ranks}/batch={epoch}")

    judged = stream_files(spark, stage_path, ITEM_STAGE).writeStream.foreachBatch(file_ranks)
    judged.option("checkpointLocation", f"{path}/_judged").trigger(availableNow=True).start().awaitTermination()

    arriving = spark.readStream.schema(RANKS).option("recursiveFileLookup", "true").parquet(ranks)
    found = arriving.groupBy("game_id").applyInPandasWithState(changes_of_item, FOUND, KNOWN, "append", GroupStateTimeout.NoTimeout)
    changes = found.select(
        "game_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        F.timestamp_micros("loaded").alias("staged_at"),
        F.date_from_unix_date(F.col("prev_day").cast("int")).alias("prev_date"),
        "prev_rank",
        "rank",
    )
    announced = changes.writeStream.format("parquet").option("path", f"{path}/changes")
    announced.option("checkpointLocation", f"{path}/_announced").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(CHANGES).parquet(f"{path}/changes")


def live_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an item's overall rank, as announced while the stage loads land."""
    return rank_change_stream(spark, catalog.table_path(spark, root, "item_stage"), scratch_path(spark, "rank-changes"))
