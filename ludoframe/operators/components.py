"""Connected components of an edge list, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoframe.session import WorkTables


def _link_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of the neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("m", "a").alias("m"))
    return both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(smallest, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node, labelled by the component's smallest node.

    Two star operations alternate until the edge list stays as it is; by then it links every node
    to the smallest of its component. The number of rounds grows with the logarithm of the longest
    path and the edge list never grows, so neither long chains nor large components need a limit
    on rounds. Each round is one table in the shared checkpoint folder.

    Edges with a NULL end, or from a node to itself, link nothing. Returns ``node`` and
    ``component``; a node without a link to another node has no row.
    """
    work = WorkTables(edges.sparkSession, "components")
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    now = work.write(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "edges")
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state, before = found, now
        now = work.write(_link_smaller_neighbours(_link_larger_neighbours(before)), "edges")
        work.drop(before)
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
