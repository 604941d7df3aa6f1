"""Mixing sources to target weights, by whole copies and Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoframe.catalog import read
from ludoframe.llm.rows import numbered
from ludoframe.session import WorkTables

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

#: Grades into which preferences are rounded, so that a source's documents share few different odds.
GRADES = 32

#: Words at which a document is half as welcome in the mix of all documents as a very long one.
HALF_LENGTH = 100

#: Steps into which the sampling order of a source is divided to find where its sample ends.
STEPS = 1 << 16


def source_targets(work: WorkTables, sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source``, ``source_size`` with the ``target`` that each source's weight buys.

    The targets share the total of all sizes by weight. None exceeds ``most`` times its source's
    size; what a full source leaves is shared again among the others, until no source is above. Each
    round is one sum over the sources, however many there are.
    """
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    placed = numbered(work, sources.withColumn("last", F.col("source").isNull()), ["last", "source"])
    ranked = placed.withColumns({"weight": F.get(cycle, F.col("place") % len(weights)), "limit": F.col("source_size") * F.lit(float(most))})
    ranked = work.write(ranked, "weighted")
    price, rising = 0.0, True
    while rising:
        full = F.col("limit") <= F.lit(price) * F.col("weight")
        spare = F.sum("source_size") - F.sum(F.when(full, F.col("limit")).otherwise(0.0))
        left, open_weight = ranked.agg(spare, F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        rising = bool(open_weight) and left / open_weight > price * (1 + 1e-12)
        price = left / open_weight if rising else price
    return ranked.select("source", "source_size", F.least("limit", F.lit(price) * F.col("weight")).alias("target"))


def graded_odds(grades: DataFrame, most: int) -> DataFrame:
    """``grades`` with the ``times`` that a document of each source and grade is wanted.

    Within a source that number is in proportion to the grade, up to ``most``, and meets the source's
    ``target``. A source has at most ``GRADES`` rows.
    """
    within = Window.partitionBy("source")
    order = within.orderBy(F.desc("grade"))
    full_above = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    price = (F.col("target") - full_above) / F.sum(F.col("words") * F.col("grade")).over(order.rowsBetween(0, Window.unboundedFollowing))
    priced = grades.withColumn("price", F.when(F.col("source_size") > 0, price))
    first_open = F.max_by("price", F.when(F.col("price") * F.col("grade") <= most, F.col("grade"))).over(within)
    times = F.when(F.col("source_size") > 0, F.least(F.lit(float(most)), first_open * F.col("grade"))).otherwise(0.0)
    return priced.withColumn("times", times).drop("price")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: int = 3, preference: Column | None = None, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Per document: id, ``size`` in words, ``source_size``, ``target`` and the ``copies`` the mix takes.

    ``weights`` go to the sources in the order of their names, NULL last, and repeat. ``preference``, from 0
    to 1, says how welcome a document is beside others of its source; without it all are equal. A
    document that is wanted 2.3 times gets two copies and is drawn once more with odds of 3 to 7. The
    draw ranks documents by the odds of a uniform hash of their id over the odds of their inclusion
    and takes the first ones until their words reach what is missing, so the sample has a fixed size,
    inclusion follows the odds, and reruns agree. No document gets more than ``most`` copies.

    The end of each sample is found from word sums per step of the order; only the documents of that
    one step are ranked one by one. Texts that are NULL or have no words have size 0. Rows with the
    same id are drawn together. An empty table gives an empty result.
    """
    work = WorkTables(docs.sparkSession, "mix")
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    liking = F.lit(1.0) if preference is None else F.coalesce(preference, F.lit(0.0))
    grade = F.greatest(F.ceil(F.least(liking, F.lit(1.0)) * GRADES), F.lit(1)).cast("int")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"), grade.alias("grade"))
    sized = work.write(sized, "sizes")
    grades = work.write(sized.groupBy("source", "grade").agg(F.sum("size").alias("words")), "grades")
    targets = source_targets(work, grades.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "planned")
    odds = graded_odds(grades.join(targets, F.col("source").eqNullSafe(F.col("planned"))).drop("planned"), most)
    odds = odds.withColumn("whole", F.floor("times")).withColumn("odds", F.col("times") - F.col("whole"))
    missing = F.col("target") - F.sum(F.col("whole") * F.col("words")).over(Window.partitionBy("source"))
    plan = odds.select(F.col("source").alias("planned"), F.col("grade").alias("planned_grade"), "source_size", "target", "whole", "odds", missing.alias("missing"))
    plan = work.write(plan, "plan")

    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    rank = uniform / (1 - uniform) / (F.col("odds") / (1 - F.col("odds")))
    ranked = sized.join(plan, F.col("source").eqNullSafe(F.col("planned")) & (F.col("grade") == F.col("planned_grade")))
    ranked = ranked.withColumn("rank", F.when(F.col("odds") > 0, rank)).withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * STEPS))

    steps = ranked.where("step IS NOT NULL").groupBy("planned", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    reached = F.sum("words").over(Window.partitionBy("planned").orderBy("step"))
    steps = steps.withColumn("before", reached - F.col("words")).where("before < missing AND before + words >= missing")
    ends = steps.groupBy(F.col("planned").alias("ending")).agg(F.min(F.struct("step", "before", "missing")).alias("end"))
    ends = work.write(ends, "ends")

    placed = ranked.join(ends, F.col("planned").eqNullSafe(F.col("ending")), "left")
    last = F.col("step").eqNullSafe(F.col("end.step"))
    order = Window.partitionBy("planned").orderBy("rank", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("end.before") + F.sum("size").over(order) - F.col("size") / 2
    drawn_last = placed.where(last & F.col("step").isNotNull()).withColumn("drawn", middle <= F.col("end.missing"))
    others = placed.where(~last | F.col("step").isNull())
    others = others.withColumn("drawn", F.coalesce(F.col("step") < F.coalesce("end.step", F.lit(STEPS)), F.lit(False)))
    taken = others.unionByName(drawn_last)
    copies = F.col("whole") + F.col("drawn").cast("long")
    return taken.select(F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all documents by ``SOURCE_WEIGHTS`` takes of each; ``taken`` counts repeated words.

    Longer documents are preferred, as ``HALF_LENGTH`` says, because scraps teach little.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    mixed = mix_sources(read(spark, root, "documents"), preference=words / (words + HALF_LENGTH))
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))
