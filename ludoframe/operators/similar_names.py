"""Names that are spelled the same or almost alike, found by an edit-distance join without comparing all pairs.

Two texts at most ``edits`` apart have a text in common that is left of each after deleting at most that many
characters. Every name is indexed under a hash of each such remainder, so near names meet under a key and
no others need to be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludoframe.session import WorkTables


def compared_form(name: Column) -> Column:
    """``name`` in lower case, with single spaces for white space and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _remainders(text: str, edits: int) -> str:
    """SQL for the distinct texts left of ``text`` after deleting up to ``edits`` characters."""
    left = f"array({text})"
    for _ in range(edits):
        shorter = "flatten(transform({0}, t -> IF(length(t) = 0, array(t), transform(sequence(1, length(t)), i -> overlay(t PLACING '' FROM i FOR 1)))))"
        left = f"array_distinct(concat({left}, {shorter.format(left)}))"
    return left


def similar_names(names: DataFrame, edits: int = 2, share: int = 5) -> DataFrame:
    """``a``, ``b`` and their ``edits`` for all pairs of different texts in ``name`` that are almost alike.

    That is when at most ``edits`` single characters have to be inserted, deleted or replaced, and no more
    than one for every ``share`` characters of the shorter text. ``a`` comes before ``b``. NULLs and repeated
    names play no part.
    """
    work = WorkTables(names.sparkSession, "names")
    known = names.select("name").dropna().distinct().withColumn("allowed", F.least(F.floor(F.length("name") / share), F.lit(edits)).cast("int"))
    # A pair's longer name can be allowed more than the shorter one, whose remainders are then all that counts.
    remainders = F.lit(None).cast("array<string>")
    for n in range(1, edits + 1):
        remainders = F.when(F.col("allowed") >= n, F.expr(_remainders("name", n))).otherwise(remainders)
    keys = known.where("allowed > 0").select("name", F.explode(remainders).alias("left"))
    keys = work.write(keys.select("name", F.xxhash64("left").alias("key")).distinct(), "keys")
    met = keys.alias("x").join(keys.alias("y"), "key").where("x.name < y.name").select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()
    near = F.levenshtein("a", "b", edits)
    found = met.withColumn("edits", near.cast("long")).where("edits >= 0")
    return found.where(F.col("edits") * share <= F.least(F.length("a"), F.length("b")))
