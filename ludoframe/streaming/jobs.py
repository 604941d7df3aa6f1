"""Continuous forms of the history load and of document ingestion.

Both use ``foreachBatch`` with writes keyed by the micro-batch id, so a batch replayed after a
restart overwrites its own output instead of adding to it, and the stream's checkpoint records
which input files were consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludoframe import catalog
from ludoframe.jobs.history_load import item_history_table
from ludoframe.jobs.ingest_job import StageStore
from ludoframe.plans import history as H
from ludoframe.plans.ingest import counted_documents, judged, lookup_rows
from ludoframe.schemas import ITEM_STAGE, XML_BATCHES
from ludoframe.session import file_system, path_exists, scratch_path


def stream_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A file stream over a table that is a folder of Parquet files or a single file."""
    reader = spark.readStream.schema(schema)
    fs, p = file_system(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def stage_upsert_stream(spark: SparkSession, stage_path: str, history_path: str, checkpoint: str, finished: bool = False):
    """Merge item stage loads into the history as they land; returns the history table.

    Arriving rows are kept in an inbox under the history (one folder per micro-batch). A load is
    merged once a row of a later load has arrived, since loads land in load-time order. The newest
    load waits for the next run, as more of its rows may come, unless the caller says that the input
    is ``finished``. The history's load log makes every merge happen
    once, whatever the replays.
    """
    table = item_history_table(spark, history_path)
    inbox = f"{history_path}/_inbox"
    stored = T.StructType([*ITEM_STAGE.fields, T.StructField("load", T.LongType())])

    def merge_complete(final: bool) -> None:
        if not path_exists(spark, inbox):
            return
        rows = spark.read.schema(stored).parquet(inbox)
        # One value per load, read from folder names; merged loads are not read again.
        arrived = {r[0] for r in rows.select("load").distinct().collect()}
        applied = table.applied_loads()
        merged = set() if applied is None else {r[0] for r in applied.select(F.unix_micros(H.LOAD)).collect()}
        due = sorted(arrived - merged - (set() if final else {max(arrived, default=None)}))
        if due:
            table.load(H.item_loads(rows.where(F.col("load").isin(due)).drop("load")), drop=[H.LOAD])

    def on_batch(batch: DataFrame, epoch: int) -> None:
        by_load = batch.withColumn("load", F.unix_micros("staged_at"))
        by_load.write.mode("overwrite").partitionBy("load").parquet(f"{inbox}/batch={epoch}")
        merge_complete(final=False)

    query = (
        stream_files(spark, stage_path, ITEM_STAGE)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if finished:
        merge_complete(final=True)
    return table


def document_ingest_stream(spark: SparkSession, batches_path: str, stage_root: str, checkpoint: str) -> StageStore:
    """Ingest documents as they are fetched, keeping the stage equal to a batch ingestion.

    Each micro-batch is parsed once and kept by batch id. The stage partitions of the run dates it
    touches are then replaced whole from what was kept of these dates. A later fetch of a path therefore
    replaces the earlier one's rows, under another run date too, and a date that any counted document
    fails holds no rows.
    """
    store = StageStore(spark, stage_root)
    parsed = f"{stage_root}/_parsed"

    def on_batch(batch: DataFrame, epoch: int) -> None:
        looked = lookup_rows(batch)
        looked.write.mode("overwrite").parquet(f"{parsed}/batch={epoch}")
        kept = spark.read.schema(looked.schema).parquet(parsed)
        fetched = kept.join(batch.select("path").distinct(), "path", "left_semi")
        dates = sorted(r[0] for r in fetched.select("run_date").distinct().collect())
        if dates:
            frames = judged(counted_documents(kept).where(F.col("run_date").isin(dates)))
            store.write_dates(frames, dates, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))

    query = (
        stream_files(spark, batches_path, XML_BATCHES)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def streaming_stage_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The item history built by the continuous stage upsert over the whole item stage."""
    base = scratch_path(spark, "stream-history")
    table = stage_upsert_stream(spark, catalog.table_path(spark, root, "item_stage"), f"{base}/history", f"{base}/_checkpoint", finished=True)
    return table.read()


def streaming_document_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The item stage kept by the continuous document ingestion over all fetched documents."""
    base = scratch_path(spark, "stream-stage")
    store = document_ingest_stream(spark, catalog.table_path(spark, root, "xml_batches"), f"{base}/stage", f"{base}/_checkpoint")
    return store.items.read().drop("staged_at")
