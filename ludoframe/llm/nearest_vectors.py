"""Approximate nearest neighbours: inverted lists, scanned dimension by dimension with early abandoning.

Vectors are dealt into lists by their nearest centre. A query scans the lists nearest to it, and more
of them where they are short, so that it never runs out of candidates. There,
vectors are rotated at random, so that the first columns of a difference estimate its whole length:
after each block of columns a hypothesis test drops the candidates whose partial distance is already
too large for the ten nearest so far. Survivors are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ludoframe.catalog import read
from ludoframe.session import WorkTables

#: Vectors that the centres are fitted on, at most, and vectors per list aimed at.
SAMPLE_ROWS, PER_LIST, MOST_LISTS = 20_000, 500, 4_096

#: Share of the true neighbours that the scanned lists should hold, judged on this many sampled queries.
RECALL, TRIALS = 0.96, 300

#: Candidates that the lists scanned for a query hold for each neighbour wanted, at least.
ENOUGH = 20

#: Vectors and queries that one task scans at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000

#: Columns per block, and how many standard deviations a partial distance may be off.
COLUMNS, SLACK = 16, 2.1


def fit_centres(sample: np.ndarray, count: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centres of ``count`` lists by Lloyd's rounds; an empty list restarts at a sampled vector."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        near = nearest_lists(sample, centres, 1)[:, 0]
        sizes = np.bincount(near, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], sample[rng.choice(len(sample), count)])
    return centres


def nearest_lists(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    far = (centres**2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argsort(far, axis=1, kind="stable")[:, :count]


def lists_to_scan(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many nearest lists hold ``RECALL`` of the ``k`` nearest neighbours within the sample.

    The sample is thinner than the whole table, so its neighbours are farther away and lie in more
    lists: the number errs on the safe side. Clustered vectors need few lists, noise needs most.
    """
    trials = sample[:TRIALS]
    far = (sample**2).sum(axis=1) - 2 * trials @ sample.T
    far[np.arange(len(trials)), np.arange(len(trials))] = np.inf
    near = np.argsort(far, axis=1)[:, :k]
    order = nearest_lists(trials, centres, len(centres))
    place = np.argsort(order, axis=1)
    places = np.take_along_axis(place, nearest_lists(sample, centres, 1)[:, 0][near], axis=1)
    return int(np.quantile(places, RECALL, method="higher")) + 1


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def scan(query: np.ndarray, own: int, turned_query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turned: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the ``k`` nearest vectors of a block, nearest first, ties to the smaller id.

    The ``k``-th distance among the first vectors starts as the limit. With ``d`` of ``D`` columns
    seen, a candidate goes when its partial square, scaled to all columns, exceeds the limit's by more
    than chance explains. ``own`` is the query's id, which is no candidate. Where differences share a
    direction, chance explains little and the test may leave fewer than ``k``; then all are ranked.
    """
    columns = vectors.shape[1]
    left = candidates = np.flatnonzero(ids != own)
    head = ((vectors[left[: 8 * k]] - query) ** 2).sum(axis=1)
    limit = np.partition(head, k - 1)[k - 1] if len(head) >= k else np.inf
    partial, seen = np.zeros(len(left)), 0
    for block in turned:
        width = block.shape[1]
        partial = partial + ((block[left] - turned_query[seen : seen + width]) ** 2).sum(axis=1)
        seen += width
        slack = (1 + SLACK / np.sqrt(seen)) ** 2 if seen < columns else 1 + 1e-9
        kept = partial * (columns / seen) <= limit * slack + 1e-12
        left, partial = left[kept], partial[kept]
    if len(left) < k:
        left = candidates
    exact = np.sqrt(((vectors[left] - query) ** 2).sum(axis=1))
    order = np.lexsort((ids[left], exact))[:k]
    return ids[left][order], exact[order]


def _usable(batch_vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector has all dimensions, only finite components and not only zeros; and these vectors."""
    sizes = batch_vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dimensions)
    flat = batch_vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    vectors = flat.reshape(len(rows), dimensions)
    good = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
    return rows[good], vectors[good]


def _dealt(centres: np.ndarray, probed: int, held: np.ndarray | None = None, enough: int = 0):
    """Adds the ``probed`` nearest lists to each vector, and the next ones until they hold ``enough``.

    ``held`` is the number of candidates in each list.
    """

    def nearest(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all vectors one after another, and how many each vector has."""
        if held is None:
            order = nearest_lists(vectors, centres, probed)
            return order.ravel(), np.full(len(vectors), order.shape[1])
        order = nearest_lists(vectors, centres, len(centres))
        short = (np.cumsum(held[order], axis=1) < enough).sum(axis=1)
        counts = np.clip(short + 1, probed, len(centres))
        return order[np.arange(len(centres)) < counts[:, None]], counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _usable(batch.column(1), centres.shape[1])
            parts = [nearest(vectors[i : i + 1024]) for i in range(0, len(vectors), 1024)] or [(np.zeros(0, int), np.zeros(0, int))]
            lists, counts = (np.concatenate(x) for x in zip(*parts))
            offsets = pa.array(np.r_[0, np.cumsum(counts)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.ListArray.from_arrays(offsets, pa.array(lists))], ["id", "vector", "lists"])

    return run


def _scan_block(k: int, turn: np.ndarray):
    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            if block["id"].duplicated().any():  # a repeated row must not take the place of another neighbour
                block = block[~block.assign(vector=[np.asarray(v).tobytes() for v in block["vector"]]).duplicated(["id", "vector"])]
            ids, vectors = block["id"].to_numpy(np.int64), np.stack(block["vector"].to_list()).astype(float)
            turned = vectors @ turn
            turned = [np.ascontiguousarray(turned[:, i : i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
            for own, query in zip(queries["id"], queries["vector"]):
                query = np.asarray(query, float)
                near, far = scan(query, own, query @ turn, ids, vectors, turned, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": far}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``is_query`` picks the query rows among ``vectors``; candidates are all rows but the query's own.
    ``score`` is the Euclidean distance in double precision on the original vectors; ties go to the
    smaller id. Vectors that are NULL, zero, of another length than most, or hold NULL or non-finite
    components take no part, nor do rows without an id. Ids are whole numbers; of rows that repeat an
    id and a vector one counts.

    The centres are fitted on up to ``SAMPLE_ROWS`` vectors, chosen by a hash of the id; every vector
    is indexed. A query gets fewer than ``k`` rows only if there are fewer candidates. Long lists and
    many queries are dealt into blocks of bounded size.
    """
    spark = vectors.sparkSession
    work = WorkTables(spark, "nearest")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")).where("id IS NOT NULL AND size(vector) > 0")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not sizes:
        empty = spark.createDataFrame([], result)
        return empty.select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    dimensions, total = sizes[0]["size"], sizes[0]["count"]
    sampled = rows.where(F.size("vector") == dimensions).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    sample = _usable(sampled, dimensions)[1]
    lists = int(min(max(1, total // PER_LIST), MOST_LISTS, max(1, len(sample))))
    centres = fit_centres(sample, lists) if len(sample) else np.zeros((1, dimensions))
    probed = lists_to_scan(sample, centres, k) if lists > 1 else 1

    kind = vectors.schema[vector_col].dataType.simpleString()
    schema = f"id long, vector {kind}, lists array<long>"
    indexed = rows.select("id", "vector").mapInArrow(_dealt(centres, 1), schema).select("id", "vector", F.get("lists", F.lit(0)).alias("list"))
    indexed = work.write(indexed, "lists")
    held = np.zeros(len(centres), int)
    for row in indexed.groupBy("list").agg(F.count_distinct("id").alias("n")).collect():  # one row per list
        held[row["list"]] = row["n"]
    # One more than wanted, because a query's own row is no candidate.
    asked = rows.where("query").select("id", "vector").mapInArrow(_dealt(centres, probed, held, ENOUGH * k + 1), schema).select("id", "vector", F.explode("lists").alias("list"))
    asked = work.write(asked.dropDuplicates(["id", "list"]), "queries")

    blocks = indexed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    parts = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("parts"))
    shape = work.write(blocks.join(parts, "list"), "blocks")

    def dealt(table: DataFrame, own: str, other: str, own_key: str, other_key: str) -> DataFrame:
        """Each row goes to one block of its own kind and meets every block of the other."""
        table = table.join(F.broadcast(shape.toDF(*shape.columns)), "list").withColumn(own_key, F.pmod(F.xxhash64("id"), own).cast("int"))
        return table.withColumn(other_key, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    keys = ["list", "block", "part"]
    left = dealt(asked, "parts", "blocks", "part", "block").groupBy(*keys)
    right = dealt(indexed, "blocks", "parts", "block", "part").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(_scan_block(k, rotation(dimensions)), result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth row of ``embeddings``."""
    return nearest_vectors(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
