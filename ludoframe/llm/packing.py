"""Packing tokenised documents into training sequences of fixed length, shortest pack first."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read
from ludoframe.llm.rows import numbered
from ludoframe.session import WorkTables

#: Tokens of a training sequence, and the id that ends each document.
CAPACITY = 2048
END = 1

#: Name of the vocabulary's rank file in the tokenizer folder, and the pattern that splits text before pairs are merged.
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str):
    """The byte-level pair encoding of a rank file; strings of special tokens are ordinary text to it."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, end: int = END, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each document, followed by ``end``, in pieces of up to ``capacity`` ids.

    A piece has the document's ``id``, its ``start`` and ``length`` in the document, its ``ids`` as
    little-endian unsigned 32-bit numbers, and ``doc_tokens``. Only documents longer than a sequence are cut.
    NULL and empty texts are documents of ``end`` alone. ``ranks`` is the path of a rank file on every
    machine; by default it lies in the folder that TOKENIZER_DIR names there.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
        for batch in batches:
            owner, start, ids, total = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u4")
                for at in range(0, len(tokens), capacity):
                    owner.append(row)
                    start.append(at)
                    ids.append(tokens[at : at + capacity].tobytes())
                    total.append(len(tokens))
            lengths = [len(x) // 4 for x in ids]
            columns = [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens"])

    return rows.mapInArrow(cut, schema)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fit one sequence, each with the number of sequences that take it.

    Lengths are placed longest first, all of one length at a time. They join the patterns with the
    most room, which splits a pattern that has more sequences than there are pieces; what fits nowhere
    fills new sequences. The work depends on the number of different lengths, not of pieces.
    """
    room: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        left, free = histogram[length], capacity
        while left:
            while free >= length and not room[free]:
                free -= 1
            if free < length:
                most = capacity // length
                for count, times in ((left // most, most), (1, left % most)):
                    if count and times:
                        room[capacity - times * length].append((count, (length,) * times))
                break
            count, pattern = room[free].pop()
            taken = min(count, left)
            left -= taken
            if count > taken:
                room[free].append((count - taken, pattern))
            room[free - length].append((taken, (*pattern, length)))
    return [found for free in room for found in free]


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("id", "start")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each gets; both are gapless from 0.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` and the columns of ``order``, which ranks pieces
    of one length. Only the histogram of lengths reaches the Spark driver. It gives runs of ranks that go to
    runs of sequences, a table whose size follows from ``capacity`` alone, and every piece looks itself
    up in it. Equal input gives equal sequences; an empty table gives no rows.
    """
    work = WorkTables(pieces.sparkSession, "packing")
    ranked = numbered(work, pieces, ["length", *order], ["length"])
    histogram = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}

    begin, first_sequence, offset = [], [], []
    ranks, sequences = dict.fromkeys(histogram, 0), 0
    for count, pattern in shortest_pack_first(histogram, capacity):
        filled = 0
        for length in pattern:
            begin.append((length, ranks[length]))
            first_sequence.append(sequences - ranks[length])
            offset.append(filled)
            ranks[length] += count
            filled += length
        sequences += count
    run = sorted(range(len(begin)), key=begin.__getitem__)
    lengths, starts = np.array([begin[i] for i in run], np.int64).reshape(-1, 2).T
    shift, offsets = np.array(first_sequence, np.int64)[run], np.array(offset, np.int64)[run]
    # Runs of one length are neighbours, so its first run and the rank give a piece's own run.
    bounds = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.zeros(len(length), np.int64)
        for n in length.unique():
            own = slice(bounds[n], bounds[n + 1])
            mine = (length == n).to_numpy()
            at[mine] = bounds[n] + np.searchsorted(starts[own], rank[mine], "right") - 1
        return pd.DataFrame({"sequence_id": shift[at] + rank, "offset": offsets[at]})

    return ranked.withColumn("seat", seat("length", "place")).select(*pieces.columns, "seat.sequence_id", "seat.offset")


def sequences(packed: DataFrame, capacity: int = CAPACITY, fill: int = 0) -> DataFrame:
    """The training sequences of packed ``ids``: ``sequence_id``, ``ids`` padded with ``fill``, and ``lengths`` of the documents in it.

    Sequences are padded to ``capacity``; one that holds a power of two of ids needs no padding and stays as it is.
    """
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda whole, ids: F.concat(whole, ids))
    padding = F.lit(np.full(capacity, fill, "<u4").tobytes())
    held = F.aggregate("parts.length", F.lit(0).cast("long"), lambda whole, length: whole + length)
    size = F.when(F.bit_count(held) == 1, held).otherwise(capacity).cast("int")
    return parts.select("sequence_id", F.substring(F.concat(joined, padding), F.lit(1), 4 * size).alias("ids"), F.col("parts.length").alias("lengths"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(read(spark, root, "documents"))
    slim = WorkTables(spark, "pieces").write(pieces.select("id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack(slim).withColumnRenamed("id", "doc_id")
