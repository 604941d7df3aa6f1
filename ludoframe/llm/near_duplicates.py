"""Groups of near-duplicate documents: a Jaccard join of word n-gram sets, closed into components.

Two texts are linked when their sets of word shingles overlap by ``percent`` of their union. The
join works on the sets alone and never builds all pairs of a group:

1. One pass turns each text into its set's size, a 128-bit fingerprint and the 64 lowest shingle
   hashes. Texts with equal sets become one set, so copies cost nothing from here on.
2. A set stays in play only if enough of its lowest hashes occur in another set. The lowest hashes
   of two linked sets are a random sample of their union; the number required is so low that a
   linked set fails with odds below 2**-50, less than those of a clash of two 64-bit hashes. With ``exact``
   no set leaves by its lowest hashes, here or in step 4.
3. For the sets in play, shingles are ranked from rare to frequent. A set is indexed by its rare
   prefix shingles one by one, and by combinations of two or three for frequent classes, with the
   prefix extended by what a combination can miss. Linked sets share at least one index key.
4. Sets chained by shared keys form a family. Where few sets share a key, their sizes and lowest
   hashes first rule out pairs that cannot be linked, so that a common passage chains nothing.
5. Each family is searched for links breadth first, with exact set overlaps; sets already reached are
   not compared again. Large families are dealt out in blocks, and after the first round only sets
   outside the family's main component meet all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read
from ludoframe.llm.words import SPACED, Words, mixed, word_blocks
from ludoframe.operators.components import connected_components
from ludoframe.session import WorkTables

#: Lowest shingle hashes kept of each set.
SAMPLE = 64

#: Shingle classes by the number of sets in play that hold them: from how many sets on, and how many
#: shingles of the class an index key combines. All others are indexed one by one.
CLASSES = ((8, 2), (256, 3))

#: The most frequent shingles that get a class, which bounds what every task is sent (16 bytes each).
#: Others count as rare; the class decides only how a shingle is indexed, not what is found.
CLASSED = 1 << 20

#: Sets and shingles that one task compares at a time.
BLOCK_SETS, BLOCK_SHINGLES = 16_384, 4_000_000

#: Up to this many sets under one key, each pair is judged by itself before it joins a family.
SMALL_GROUP = 16


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle as a whole."""
    for _, words in word_blocks(texts, SPACED):
        runs, first = words.runs(width), words.first
        for i in range(len(first) - 1):
            n = first[i + 1] - first[i]
            if n >= width:
                yield np.unique(runs[first[i] : first[i + 1] - width + 1])
            else:
                yield _whole(words, first[i], n)


def _whole(words: Words, at: int, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    places = np.arange(1, n + 1, dtype=np.uint64)
    return mixed(np.array([(mixed(words.hashes[at : at + n] + places)).sum() + np.uint64(n)], np.uint64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _describe_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, seconds, lows = [], [], [], []
            for s in _shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                firsts.append(s.sum(dtype=np.uint64))
                seconds.append(mixed(s + np.uint64(1)).sum(dtype=np.uint64))
                lows.append(s[:SAMPLE].copy())
            columns = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sizes, firsts, seconds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, _lists(lows)], ["id", "n", "a", "b", "low"])

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                sets = list(_shingle_sets(batch.column(0).slice(start, 512), width))
                nodes = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), _lists(sets)], ["node", "shingles"])

    return run


def least_shared(percent: int) -> int:
    """How many of the ``SAMPLE`` lowest hashes linked sets share at least, but for odds of 2**-50."""
    t = percent / 100
    for k in range(SAMPLE, 0, -1):
        q = k / SAMPLE
        gap = q * math.log(q / t) + ((1 - q) * math.log((1 - q) / (1 - t)) if q < 1 else 0.0)
        if q < t and SAMPLE * gap >= 50 * math.log(2):
            return k + 1
    return 1


@cache
def _choices(m: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(m), k)))


def index_keys(shingles: np.ndarray, kinds: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a set is indexed; two linked sets have one in common.

    ``kinds`` holds each shingle's class: 0 is rare, ``i`` is ``CLASSES[i - 1]``. A frequent class is
    dealt into subgroups by hash, as many as a set's size band asks for, and combinations are built
    within a subgroup. Sharing no combination means sharing at most ``k - 1`` shingles of a subgroup,
    so these do not count towards the prefix, which goes on until more shingles count than a linked
    partner can lack. A set near the lower edge of its band is indexed in the band below too, where
    its smaller partners are.
    """
    n = len(shingles)
    lacking = n - -(-percent * n // 100)
    band = n.bit_length() - 1
    keys = []
    for b in (band, band - 1) if percent * n < 100 << band and band else (band,):
        k_of = np.array([1, *(k for _, k in CLASSES)]) if b >= 3 else np.ones(len(CLASSES) + 1, int)
        order = np.argsort(kinds, kind="stable")
        s, kind = shingles[order], kinds[order]
        groups = max(1, (1 << b) // 8)
        group = np.where(k_of[kind] > 1, kind * groups + (s >> np.uint64(7)).astype(np.int64) % groups, -1)
        by_group = np.argsort(group, kind="stable")
        heads = np.flatnonzero(np.r_[True, np.diff(group[by_group]) != 0])
        rank = np.empty(n, np.int64)
        rank[by_group] = np.arange(n) - np.repeat(heads, np.diff(np.r_[heads, n]))
        counted = np.cumsum((rank >= k_of[kind] - 1) | (group < 0))
        end = int(np.searchsorted(counted, lacking + 1)) + 1
        s, group, kind = s[:end], group[:end], kind[:end]
        keys.append(s[group < 0])
        for g in np.unique(group[group >= 0]):
            members = s[group == g]
            k = int(k_of[g // groups])
            if len(members) >= k:
                keys.append(mixed(members[_choices(len(members), k)].sum(axis=1, dtype=np.uint64) + np.uint64(b)))
    return np.unique(np.concatenate(keys))


def _index(classed, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kind_of = classed.value
        for batch in batches:
            keys = []
            for s in batch.column(1):
                s = np.asarray(s.values).view(np.uint64)
                kinds = np.zeros(len(s), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    kinds = np.where(known[at] == s, kind_of[at], 0)
                keys.append(index_keys(s, kinds, percent))
            for start in range(0, len(keys), 256):
                part = keys[start : start + 256]
                nodes = np.repeat(batch.column(0).slice(start, 256).to_numpy(), [len(k) for k in part])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part).view(np.int64)), pa.array(nodes)], ["key", "node"])

    return run


def linked_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set of its component, by exact overlaps, breadth first.

    Overlaps are counted over an index from each shingle to the sets that hold it, so a set costs as
    much as it shares with others. Sets already reached leave the index as it is rebuilt.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    bounds = np.r_[0, np.cumsum(sizes)]
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = owner[np.argsort(flat, kind="stable")]
    heads = np.r_[0, np.cumsum(held)]
    root = np.full(len(sets), -1)
    reached = 0
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        reached += 1
        frontier = [seed]
        while frontier:
            i = frontier.pop()
            own = flat[bounds[i] : bounds[i + 1]]
            count = heads[own + 1] - heads[own]
            at = np.arange(count.sum()) + np.repeat(heads[own] - np.cumsum(count) + count, count)
            near, shared = np.unique(by_shingle[at], return_counts=True) if len(at) < len(sets) else (np.arange(len(sets)), np.bincount(by_shingle[at], minlength=len(sets)))
            hit = near[(root[near] < 0) & (100 * shared >= percent * (sizes[i] + sizes[near] - shared))]
            root[hit] = seed
            reached += len(hit)
            frontier.extend(hit.tolist())
            if reached > 64 and len(hit) and (kept := root[by_shingle] < 0).mean() < 0.5:
                held = np.diff(np.r_[0, np.cumsum(kept)][heads])
                by_shingle, heads = by_shingle[kept], np.r_[0, np.cumsum(held)]
    return root


def _link_group(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        nodes = group["node"].to_numpy()
        root = linked_components([np.asarray(s, np.int64) for s in group["shingles"]], percent)
        return pd.DataFrame({"x": nodes, "y": nodes[root]})

    return run


def _link(members: DataFrame, percent: int) -> DataFrame:
    """Links found among the sets that share ``family`` and ``block``, one from each set to its component."""
    links = members.groupBy("family", "block").applyInPandas(_link_group(percent), "x long, y long")
    return links.where("x <> y")


def _family_links(sets: DataFrame, families: DataFrame, percent: int, work: WorkTables) -> DataFrame:
    members = sets.join(families.select("node", F.col("component").alias("family")), "node")
    members = work.write(members.withColumn("size", F.size("shingles")), "members")
    sizes = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    sizes = work.write(sizes, "sizes")
    dealt = members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    links = work.write(_link(dealt, percent), "links")
    if sizes.where("blocks > 1").isEmpty():
        return links

    # A few sets of each large family meet every block, which joins the blocks' main components.
    large = dealt.where("blocks > 1")
    guides = large.where(F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * 64) == 0)
    guides = guides.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = work.write(links.unionByName(_link(large.unionByName(guides), percent)), "guided")

    # Whatever is outside its family's main component now meets all blocks.
    found = large.join(connected_components(links, "x", "y"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    counted = found.groupBy("family", "component").count()
    main = counted.groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    loose = found.join(main, "family").where(F.col("component") != F.col("main")).select(large.columns)
    parts = loose.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    pair = F.col("block") * F.col("parts")
    loose = loose.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("node", F.lit(2)), "parts").cast("int"))
    loose = loose.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("block", pair + F.col("part"))
    rest = large.join(parts, "family").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("block", pair + F.col("part"))
    return links.unionByName(_link(loose.unionByName(rest), percent))


def _family_edges(keys: DataFrame, distinct: DataFrame, percent: int, exact: bool, work: WorkTables) -> DataFrame:
    """Edges that keep any two linked sets in one family: plausible pairs of small key groups, and stars of large ones."""
    groups = work.write(keys.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("held")).where("held > 1"), "groups")
    small = keys.join(groups.where(F.col("held") <= SMALL_GROUP), "key").groupBy("key").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    small = small.select("nodes").distinct().select("nodes", F.posexplode("nodes").alias("i", "x"))
    pairs = small.select("x", F.explode(F.slice("nodes", F.col("i") + 2, F.size("nodes"))).alias("y")).distinct()
    for side in ("x", "y"):
        pairs = pairs.join(distinct.select(F.col("a").alias(side), F.col("n").alias(f"n_{side}"), F.col("low").alias(f"low_{side}")), side)
    smaller, larger = F.least("n_x", "n_y"), F.greatest("n_x", "n_y")
    plausible = smaller * 100 >= larger * percent
    if not exact:
        plausible &= F.size(F.array_intersect("low_x", "low_y")) >= _needed(larger, percent)
    stars = keys.join(groups.where(F.col("held") > SMALL_GROUP), "key").select(F.col("node").alias("x"), F.col("leader").alias("y"))
    return pairs.where(plausible).select("x", "y").unionByName(stars.distinct())


def _needed(n: Column, percent: int) -> Column:
    """How many of its lowest hashes a set of ``n`` shingles shares at least with one it is linked to."""
    return F.when(n * 100 <= SAMPLE * percent, F.ceil(n * percent / 100)).otherwise(least_shared(percent))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75, exact: bool = False) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are runs without white space, with A-Z lower-cased. A text's set holds its distinct runs of
    ``width`` words; a text with fewer words is one shingle as a whole; a NULL text or one without
    words has an empty set and is linked with nothing. Two documents are linked when 100 times the
    shared shingles reach ``percent`` (51 to 99) times the union. ``component_id`` is the smallest
    document id that can be reached over links, the document itself included. ``exact`` indexes every set and
    takes much longer; without it a link is lost with odds below 2**-50.

    Ids are whole numbers. Repeated rows give repeated results. A row without an id gets its set size
    and a NULL component, and links nothing. Other columns of ``docs`` are not read.
    """
    if not 50 < percent < 100:
        raise ValueError("percent must be from 51 to 99")
    spark = docs.sparkSession
    work = WorkTables(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = work.write(texts.mapInArrow(_describe_sets(width), "id long, n long, a long, b long, low array<long>"), "documents")

    distinct = described.where("n > 0 AND id IS NOT NULL").groupBy("a", "b").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("low").alias("low"))
    distinct = work.write(distinct, "sets")
    in_play = distinct.where("n > 1")
    if not exact:
        lows = in_play.select("id", "n", F.explode("low").alias("shingle"))
        shared = work.write(lows.groupBy("shingle").count().where("count > 1").select("shingle"), "shared")
        in_play = lows.join(shared, "shingle", "left_semi").groupBy("id", "n").count().where(F.col("count") >= _needed(F.col("n"), percent))
    in_play = work.write(in_play.select("id"), "in-play")

    sets = texts.join(in_play.hint("shuffle_hash"), "id", "left_semi").select("text").mapInArrow(_full_sets(width), "node long, shingles array<long>")
    sets = work.write(sets, "full-sets")
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= CLASSES[0][0])
    top = counts.orderBy(F.desc("count"), "shingle").limit(CLASSED).toPandas().sort_values("shingle", key=lambda s: s.astype("int64").to_numpy().view(np.uint64))
    known = top["shingle"].to_numpy(np.int64).view(np.uint64)
    kinds = np.searchsorted([least for least, _ in CLASSES], top["count"].to_numpy(np.int64), "right")
    classed = spark.sparkContext.broadcast((known, kinds))

    keys = work.write(sets.mapInArrow(_index(classed, percent), "key long, node long"), "keys")
    families = connected_components(_family_edges(keys, distinct, percent, exact, work), "x", "y")
    links = _family_links(sets, families, percent, work)

    groups = connected_components(links, "x", "y")
    labelled = distinct.join(groups, F.col("a") == F.col("node"), "left").withColumn("component", F.coalesce("component", "a"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = work.write(labelled.join(smallest, "component").select("a", "b", "component_id"), "labels")
    linked = described.where("n > 0 AND id IS NOT NULL").select("id", "n", "a", "b").join(labels, ["a", "b"]).select("id", "n", "component_id")
    alone = described.where("NOT (n > 0 AND id IS NOT NULL)").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def document_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, three quarters in common."""
    return near_duplicate_groups(read(spark, root, "documents"))
