"""Access to the catalogue's tables under one root folder.

Each table is ``<root>/<name>.parquet`` (a file or a folder of files) or ``<root>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoframe.session import path_exists

TABLES = ("item_stage", "poll_stage", "xml_batches", "dump_archives", "dump_pages")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """The path of a table; one with the ending ``.parquet`` comes first, and is assumed on remote storage."""
    root = root.rstrip("/")
    named = f"{root}/{name}.parquet"
    if "://" in root or path_exists(spark, named) or not path_exists(spark, f"{root}/{name}"):
        return named
    return f"{root}/{name}"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the catalogue folder ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def item_stage(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "item_stage")


def poll_stage(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "poll_stage")


def xml_batches(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "xml_batches")


def dump_archives(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "dump_archives")


def dump_pages(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "dump_pages")
