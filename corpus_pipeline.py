"""Prepares a document corpus for training: five stages, each over all rows the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read
from ludoframe.llm.decontamination import remove_benchmark_text
from ludoframe.llm.mixing import mix_sources
from ludoframe.llm.near_duplicates import near_duplicate_groups
from ludoframe.llm.personal_data import redact, with_personal_spans
from ludoframe.llm.quality import fit_quality, score_quality
from ludoframe.llm.rows import unused_name, with_row_ids
from ludoframe.session import WorkTables


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the ``labels`` table, does not reject."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    score = unused_name(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by the smallest id; of equal rows one stays.

    Rows that share an id or have none are told apart by their content.
    """
    row = unused_name(docs, "row")
    numbered = with_row_ids(docs, row)
    groups = near_duplicate_groups(numbered, id_col=row)
    copies = groups.where(F.col("component_id") != F.col(row)).select(row).distinct()
    kept = numbered.join(copies, row, "left_anti")
    repeated = groups.groupBy(row).count().where("count > 1").select(row)
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.select(docs.columns)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table; ``n_chars`` follows the text."""
    cleaned = remove_benchmark_text(docs, read(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the text."""
    spans = unused_name(docs, "spans")
    redacted = with_personal_spans(docs, spans_col=spans).withColumn("text", redact(F.col("text"), F.col(spans))).drop(spans)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as many times as its source's target asks for, numbered by ``copy``."""
    row = unused_name(docs, "row")
    numbered = with_row_ids(docs, row)
    taken = mix_sources(numbered, id_col=row).where("copies > 0").select(row, F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_taken")).distinct()
    kept = [c for c in docs.columns if c != "copy"]
    return numbered.join(taken, row).select(*kept, F.explode("_taken").alias("copy"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark text", cut_benchmark_text),
    ("personal data", redact_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is a table in the shared folder."""
    work = WorkTables(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
