"""Document quality: boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ludoframe.catalog import read
from ludoframe.llm.boosting import BoostedTrees, fit_boosted_trees
from ludoframe.llm.labelled import SAMPLE_ROWS, fold, labelled_sample
from ludoframe.llm.words import SPACED, Words, text_blocks

_KINDS = {
    "upper": range(ord("A"), ord("Z") + 1),
    "lower": range(ord("a"), ord("z") + 1),
    "digit": range(ord("0"), ord("9") + 1),
    "stop": b".!?",
    "comma": b",;:",
    "bar": b"|",
    "other_sign": [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".!?,;:|"],
    "line": b"\n",
    "beyond_ascii": range(0xC0, 0x100),
}

STATISTICS = (
    "log_bytes", "log_words", "mean_word", *(f"share_{k}" for k in _KINDS),
    "distinct_words", "top_word", "repeats_last", "sign_words", "signed_ends", "capital_words", "words_per_line", "longest_word",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, over its whole length. An empty text is all zeros."""
    rows = [_block_statistics(data, offsets) for _, _, data, offsets in text_blocks(texts)]
    return np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)))


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = Words(data, offsets, SPACED)
    first, sizes = words.first, np.diff(offsets)
    n = np.diff(first)
    per_byte, per_word = np.maximum(sizes, 1), np.maximum(n, 1)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])

    kinds = {}
    for name, codes in _KINDS.items():
        table = np.zeros(256, bool)
        table[list(codes)] = True
        kinds[name] = table
    letters = kinds["upper"] | kinds["lower"] | kinds["digit"]
    letters[0x80:] = True
    starts, ends = words.starts, words.ends
    length = ends - starts
    repeats = np.r_[False, words.hashes[1:] == words.hashes[:-1]]
    repeats[first[:-1][n > 0]] = False
    distinct, top, longest = np.zeros(len(n)), np.zeros(len(n)), np.zeros(len(n))
    for i in np.flatnonzero(n):
        counts = np.unique(words.hashes[first[i] : first[i + 1]], return_counts=True)[1]
        distinct[i], top[i], longest[i] = len(counts), counts.max(), length[first[i] : first[i + 1]].max()
    tail = data[ends - 1]
    lines = total(kinds["line"][data], offsets)
    columns = [
        np.log1p(sizes), np.log1p(n), total(length, first) / per_word,
        *(total(table[data], offsets) / per_byte for table in kinds.values()),
        distinct / per_word, top / per_word, total(repeats, first) / per_word,
        total((length == 1) & ~letters[data[starts]], first) / per_word,
        total((kinds["other_sign"] | kinds["bar"])[tail] | (tail == ord("!")), first) / per_word,
        total(kinds["upper"][data[starts]], first) / per_word,
        n / (lines + 1), np.log1p(longest),
    ]
    return np.stack(columns, axis=1).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Fit the trees on up to ``rows`` labelled documents. Only their statistics reach the driver."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(1))
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * len(STATISTICS), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), values], ["id", "label", "x"])

    sample = labelled_sample(docs, labels, label, id_col, text_col, rows)
    found = sample.select(F.col("id").cast("string"), "text", "label").mapInArrow(describe, "id string, label int, x array<double>").toPandas().sort_values("id")
    x = np.stack(found["x"].to_list()) if len(found) else np.zeros((0, len(STATISTICS)))
    return fit_boosted_trees(x, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the odds, from 0 to 1, that a text is of good quality. No row moves.

    A NULL text is scored like an empty one. A column already named ``score_col`` is replaced.
    """
    kept = docs.drop(score_col)
    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType())])
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(text_statistics(batch.column(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], schema.names)

    return kept.mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from two of three parts of the labels.

    ``held_out`` marks documents of the third part; ``predicted`` is 1 from a score of one half on.
    """
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
