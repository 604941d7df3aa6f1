"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves. Each source has a tree of its own, and the tops of these trees are the leaves of
one more tree, so a source can be handed over and checked by itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.llm.rows import numbered
from ludoframe.operators.quality import union_all
from ludoframe.session import WorkTables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Neighbouring nodes that share a parent.
FAN = 16

#: Hex digits of a digest.
DIGITS = 64

#: Level at which the tree over all sources starts, above any level a source can reach.
TOP = 64

#: Runs of leaves that look for an upper node in the same copy of it; larger subtrees get several copies.
SHARE = 4096

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: The climb from every leaf to the root. The leaves of one run have all further siblings in common, so they
#: climb in one row: each folds its own digest, and the siblings are appended once.
CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT run, parent, copies, place, digest, IF(is_top, digest, NULL) AS subroot, '' AS siblings, leaves FROM {{runs}}
  UNION ALL
  SELECT c.run, n.parent, n.copies, n.place, n.digest, IF(n.is_top, n.digest, c.subroot),
         concat(c.siblings, overlay(n.children, '', c.place * {DIGITS} + 1, {DIGITS})),
         transform(c.leaves, x -> struct(x.id, x.leaf, sha2(overlay(n.children, x.folded, c.place * {DIGITS} + 1), 256) AS folded))
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node AND c.run % c.copies = n.copy
)
SELECT subroot, digest AS root, siblings, leaves FROM climb WHERE parent IS NULL
"""


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its number of UTF-8 bytes, a colon and its text, or ``-`` for NULL."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def _levels(work: WorkTables, nodes: DataFrame, level: int, largest: int) -> list[DataFrame]:
    """The levels above ``nodes``, up to one node per source; ``largest`` is the most that a source has."""
    levels = []
    while largest > 1:
        level, largest = level + 1, -(-largest // FAN)
        family = nodes.where("of > 1").groupBy("source", F.floor(F.col("place") / FAN).alias("place"))
        children = F.array_join(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"], "").alias("children")
        above = family.agg(children, F.ceil(F.max("of") / FAN).alias("of"), F.sum("runs").alias("runs"))
        nodes = work.write(above.withColumns({"digest": F.sha2("children", 256), "level": F.lit(level)}), f"level-{level}")
        levels.append(nodes)
    return levels


def build_tree(work: WorkTables, leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs of neighbouring leaves, and the nodes above them; both are linked to their parents.

    ``leaves`` has ``source``, ``id``, ``leaf`` and ``found``. A node has ``children``, their digests in one
    string, its own ``digest``, and its ``place`` among the children of ``parent``. There is a ``copy`` of it for every
    ``SHARE`` runs below it, because all runs meet at the root; ``copies`` counts those of the parent.
    """
    placed = numbered(work, leaves, ["source", "id", "leaf", "found"], ["source"])
    run = placed.groupBy("source", F.floor(F.col("place") / FAN).alias("place"))
    runs = run.agg(F.sort_array(F.collect_list(F.struct("place", "id", "leaf", "found"))).alias("leaves"), F.max("of").alias("size"))
    children = F.array_join("leaves.leaf", "")
    digest = F.when(F.col("size") > 1, F.sha2(children, 256)).otherwise(children)
    runs = work.write(runs.withColumns({"digest": digest, "of": F.ceil(F.col("size") / FAN), "runs": F.lit(1).cast("long"), "level": F.lit(1)}), "runs")
    inner = _levels(work, runs, 1, runs.agg(F.max("of")).first()[0] or 0)

    node = F.struct("source", "level", "place").alias("node")
    parent = F.when(F.col("of") > 1, F.struct("source", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / FAN).alias("place"))).alias("parent")
    place = (F.col("place") % FAN).alias("place")
    tops = union_all([level.where("of = 1").select("source", node, "digest", "runs") for level in (runs, *inner)])
    tops = numbered(work, tops, ["source"]).withColumns({"source": F.lit(None).cast("string"), "level": F.lit(TOP)})
    tops = work.write(tops, "tops")
    upper = _levels(work, tops, TOP, tops.agg(F.max("of")).first()[0] or 0)

    links = tops.select("node", parent.alias("top_parent"), place.alias("top_place"), F.lit(True).alias("is_top"))

    def linked(level: DataFrame, *columns: str) -> DataFrame:
        """Nodes of a source with their parents; the parent of its top is in the tree over all sources."""
        found = level.select(node, parent, place, *columns).join(links, "node", "left")
        return found.select(
            "node", F.coalesce("parent", "top_parent").alias("parent"), F.coalesce("top_place", "place").alias("place"), F.coalesce("is_top", F.lit(False)).alias("is_top"), *columns
        )

    columns = ("digest", "children", "runs")
    none = runs.where(F.lit(False)).withColumn("children", F.lit(""))
    nodes = union_all([linked(level, *columns) for level in (none, *inner)] + [level.select(node, parent, place, F.lit(False).alias("is_top"), *columns) for level in upper])
    own_copies = F.ceil(F.col("runs") / SHARE)
    copies = work.write(nodes.select(F.col("node").alias("parent"), own_copies.alias("copies")), "copies")
    counted = nodes.join(copies, "parent", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    nodes = work.write(counted.withColumn("copy", F.explode(F.sequence(F.lit(0), own_copies - 1))).drop("runs"), "nodes")

    first = linked(runs, "digest", "leaves", F.col("place").alias("run"))
    return first.join(copies, "parent", "left").withColumn("copies", F.coalesce("copies", F.lit(1))), nodes


def verify_rows(rows: DataFrame, found: Mapping[str, str], fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Check every row as it is found now against the manifest of the rows as they were recorded.

    ``found`` names, for fields that may have changed since, the column with today's value. Per row:
    its id, the recorded ``leaf``, ``subroot`` of its source and ``root``, ``proof_sha256`` over all
    siblings on the way up, ``folded_root`` as it follows from the value found, and ``verified``, whether that
    is the root. A changed row fails alone: its siblings come from the manifest.

    Leaves are ordered by id within a source, NULL first, then by digest; repeated rows are leaves of
    their own, and rows without a source form one. An empty table gives no rows. Other columns of ``rows``
    play no part. A step of the climb joins one row for each 16 leaves with the nodes above them.
    """
    spark: SparkSession = rows.sparkSession
    work = WorkTables(spark, "manifest")
    leaf, now = row_digest([F.col(c) for c in fields]), row_digest([F.col(found.get(c, c)) for c in fields])
    leaves = work.write(rows.select(F.col(source_col).alias("source"), F.col(id_col).alias("id"), leaf.alias("leaf"), now.alias("found")), "leaves")
    runs, nodes = build_tree(work, leaves)
    whole = F.array_join("leaves.leaf", "")
    folded = F.transform("leaves", lambda x, i: F.struct(x["id"].alias("id"), x["leaf"].alias("leaf"), F.when(F.col("digest") == x["leaf"], x["found"]).otherwise(F.sha2(F.overlay(whole, x["found"], i * DIGITS + 1), 256)).alias("folded")))

    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = work.write(spark.sql(CLIMB, runs=runs.withColumn("leaves", folded), nodes=nodes), "climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    each = climbed.select("subroot", "root", "siblings", whole.alias("run"), F.posexplode("leaves").alias("at", "x"))
    proof = F.concat(F.overlay("run", F.lit(""), F.col("at") * DIGITS + 1, F.lit(DIGITS)), F.col("siblings"))
    return each.select(
        F.col("x.id").alias(id_col), F.col("x.leaf").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), F.col("x.folded").alias("folded_root"), (F.col("x.folded") == F.col("root")).alias("verified")
    )
