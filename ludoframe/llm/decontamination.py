"""Benchmark text in documents, found by a generalised suffix automaton of the benchmark items."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ludoframe.catalog import read
from ludoframe.llm.words import ALPHANUMERIC, Words, text_blocks, word_blocks

#: Benchmark characters that one automaton holds, which takes some 300 MB in every worker. Larger benchmarks are
#: dealt into several, which pass over the documents one after another.
AUTOMATON_CHARACTERS = 2_000_000

MATCH = "struct<n_words: bigint, hits: array<struct<start: bigint, end: bigint, words: bigint>>, items: array<string>>"


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A state stands for the word runs that end at the same places in the items; ``length`` is its
    longest run and ``link`` leads to the state of the longest shorter suffix that occurs elsewhere.
    A window is ``width`` consecutive words of an item, or a whole shorter item; ``windows`` maps a
    state and a run length to the items that have this window.
    """

    def __init__(self, items: Sequence[tuple[str, np.ndarray]], width: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[tuple[int, int], set[str]] = defaultdict(set)
        items = [(name, words.tolist()) for name, words in items if len(words)]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.sizes = sorted({min(width, len(words)) for _, words in items})
        for name, words in items:
            size, state = min(width, len(words)), 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= size:
                    self.windows[self.holding(state, size), size].add(name)

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached from ``state`` by ``word``, cut so that its longest run is that step."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Every occurrence of a window: first word, end word and its items."""
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            else:
                matched = 0
            for size in self.sizes:
                if size > matched:
                    break
                found = self.windows.get((self.holding(state, size), size))
                if found:
                    yield i - size, i, found


class BenchmarkMatcher:
    """An automaton with the short word runs of its items, which tell where in a text it need run."""

    def __init__(self, names: Sequence[str], texts: pa.Array, width: int):
        items, blocks = [], list(word_blocks(texts, ALPHANUMERIC))
        for at, w in blocks:
            items.extend((names[at + i], w.hashes[w.first[i] : w.first[i + 1]]) for i in range(len(w.first) - 1))
        self.automaton = ItemAutomaton([x for x in items if x[0] is not None], width)
        self.run = min([3, *self.automaton.sizes])
        inside = [w.runs(self.run)[_whole_runs(w, self.run)] for _, w in blocks]
        self.known = np.unique(np.concatenate(inside)) if inside else np.zeros(0, np.uint64)

    def stretches(self, words: Words) -> Iterator[tuple[int, int]]:
        """Word bounds of the stretches in which every short run occurs in an item; no window lies elsewhere."""
        if not len(self.known) or len(words.hashes) < self.run:
            return
        runs = words.runs(self.run)
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        flags = (self.known[at] == runs) & _whole_runs(words, self.run)
        # A stretch also ends where a new text begins: runs of a single word never leave their text.
        parted = np.zeros(len(flags) + 1, bool)
        parted[words.first[words.first <= len(flags)]] = True
        starts = flags & (parted[:-1] | ~np.r_[False, flags[:-1]])
        ends = flags & (parted[1:] | ~np.r_[flags[1:], False])
        for start, end in zip(np.flatnonzero(starts).tolist(), (np.flatnonzero(ends) + self.run).tolist()):
            if end - start >= self.automaton.sizes[0]:
                yield start, end


def _whole_runs(words: Words, size: int) -> np.ndarray:
    """Which runs of ``size`` words stay within one text."""
    n = max(0, len(words.hashes) - size + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + size <= ends


def _joined(hits: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(hits):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def match_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", into: str = "benchmark_match") -> DataFrame:
    """``docs`` with a struct of ``n_words``, ``hits`` and ``items`` in the column ``into``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased. A
    document word is hit when it lies in an occurrence of a window: ``width`` consecutive words of an
    item, or all words of a shorter one. ``hits`` are joined stretches of such words as character
    offsets, with their number of words; ``items`` are the ids of the items found, as sorted strings.

    NULL and empty texts have no words. Items without an id or without words match nothing. A column
    already named ``into`` is replaced. No row moves.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("text")).dropna()
    characters = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = 1 + characters // AUTOMATON_CHARACTERS
    found = docs.drop(into).withColumn(into, F.lit(None).cast(MATCH))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("name"), F.lit(parts)) == part).toPandas()
        matcher = BenchmarkMatcher(chosen["name"].tolist(), pa.array(chosen["text"], pa.string()), width)
        found = _pass_over(found, spark.sparkContext.broadcast(matcher), text_col, into)
    return found


def _pass_over(docs: DataFrame, shared, text_col: str, into: str) -> DataFrame:
    schema = StructType([StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    at, last = docs.columns.index(text_col), docs.columns.index(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = shared.value
        for batch in batches:
            earlier = batch.column(last)
            out = []
            for row, _, data, offsets in text_blocks(batch.column(at)):
                words = Words(data, offsets, ALPHANUMERIC)
                hits, items = defaultdict(list), defaultdict(set)
                for start, end in matcher.stretches(words):
                    text = int(np.searchsorted(words.first, start, "right")) - 1
                    for a, b, names in matcher.automaton.hits(words.hashes[start:end].tolist()):
                        hits[text].append((start + a, start + b))
                        items[text] |= names
                for i, n in enumerate(np.diff(words.first).tolist()):
                    before = earlier[row + i].as_py() or {"hits": [], "items": []}
                    spans = _spans(words, i, hits[i], before["hits"]) if i in hits else before["hits"]
                    out.append({"n_words": n, "hits": spans, "items": sorted({*before["items"], *items.get(i, ())})})
            column = pa.array(out, batch.schema.field(last).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:last], column, *batch.columns[last + 1 :]], schema.names)

    return docs.mapInArrow(run, schema)


def _spans(words: Words, text: int, hits: list[tuple[int, int]], before: list[dict]) -> list[dict]:
    """Joined hits of one text as character offsets, together with those of earlier passes."""
    low, high = words.offsets[text], words.offsets[text + 1]
    characters = np.r_[0, np.cumsum((words.data[low:high] & 0xC0) != 0x80)]
    first, last = words.first[text], words.first[text + 1]
    starts, ends = (characters[x[first:last] - low] for x in (words.starts, words.ends))
    hits = [(a - first, b - first) for a, b in hits]
    hits += [(int(np.searchsorted(starts, h["start"])), int(np.searchsorted(ends, h["end"])) + 1) for h in before]
    return [{"start": int(starts[a]), "end": int(ends[b - 1]), "words": int(b - a)} for a, b in _joined(hits)]


def n_hit(match: Column) -> Column:
    return F.aggregate(match["hits"], F.lit(0).cast("long"), lambda n, h: n + h["words"])


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, width: int = 10, most: float = 0.8, text_col: str = "text") -> DataFrame:
    """``docs`` without the benchmark text: hit stretches are cut out of the texts.

    A document with more than ``most`` of its words hit is left out as a whole. Texts without a hit
    stay as they are.
    """
    found = match_benchmark(docs, benchmark, width, text_col)
    match, text = F.col("benchmark_match"), F.col(text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(state: Column, h: Column) -> Column:
        piece = F.substr(text, (state["at"] + 1).cast("int"), (h["start"] - state["at"]).cast("int"))
        return F.struct(h["end"].alias("at"), F.array_append(state["kept"], piece).alias("kept"))

    rest = F.aggregate(match["hits"], start, step, lambda s: F.concat(F.array_join(s["kept"], ""), F.substr(text, (s["at"] + 1).cast("int"), F.length(text))))
    kept = found.where(n_hit(match) <= F.lit(most) * match["n_words"])
    return kept.withColumn(text_col, F.when(F.size(match["hits"]) > 0, rest).otherwise(text)).drop("benchmark_match")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is text of the ``benchmark`` table, in windows of ten words."""
    found = match_benchmark(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    match = F.col("benchmark_match")
    return found.select("doc_id", match["n_words"].alias("n_words"), n_hit(match).alias("n_hit"), match["items"].alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
