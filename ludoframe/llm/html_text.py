"""Main text of web pages: the contiguous stretch of markup and words with the highest score.

Each word and each tag has a weight, learnt from the pages that mark their article themselves; words
count for a stretch and tags against it. One linear scan finds the best stretch. Elements that are
never part of an article, such as menus and forms, are left out of it by name, role or class; they
neither end nor extend a stretch.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read

_NAME = re.compile(r"<(/?)([a-z][^\s/>]*)", re.IGNORECASE)
_END_OR_VALUE = re.compile(r"""=\s*+(["'])|>""")

#: Elements whose content is no markup.
RAW = set("script style template noscript textarea iframe svg title".split())
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in RAW}

#: Elements that get weights of their own; all others share one.
ELEMENTS = set(
    "a abbr address area article aside audio b base bdi bdo blockquote body br button canvas caption center cite code col colgroup data datalist dd del details dfn dialog div dl dt em embed "
    "fieldset figcaption figure font footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html i img input ins kbd label legend li link main map mark menu meta meter nav object ol optgroup "
    "option output p param picture pre progress q rp rt ruby s samp search section select small source span strike strong sub summary sup table tbody td tfoot th thead time tr track tt u ul var video wbr".split()
)

_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that run on inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements and words in class, id or role that mark what is no article text.
OUTSIDE = set("nav footer aside form button select dialog menu head".split())
OUTSIDE_MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer footer "
    "form menu modal nav navbar navigation newsletter notice popup promo promoted promotion related reply replies search share sharing sidebar social sponsor sponsored subscribe subscription widget".split()
)
ARTICLE = {"article", "main"}

#: Marks of readers' own texts, which may well be longer than the article.
READERS = {"comment", "comments", "reply", "replies"}


#: Elements that group blocks. The best stretch grows to the edges of the one that holds it.
GROUPS = {"article", "main", "section", "div", "td"}


def tags(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and the rest of every tag; comments and raw content have no name.

    A ``>`` in a quoted value ends no tag. On broken pages a quote without an end counts as an ordinary
    character, and once a tag finds no end that way, quotes are no longer heeded; so no part of a page is
    searched again and again.
    """
    at, size, heeded, unclosed = source.find("<"), len(source), True, set()
    while at >= 0:
        name, found = "", _NAME.match(source, at)
        if found:
            name, end = found[2].lower(), -1
            stop = _END_OR_VALUE.search(source, found.end()) if heeded else None
            while stop and stop[1]:
                close = -1 if stop[1] in unclosed else source.find(stop[1], stop.end())
                if close < 0:
                    unclosed.add(stop[1])
                stop = _END_OR_VALUE.search(source, max(close + 1, stop.end()))
            if stop:
                end = stop.end()
            else:
                heeded = False
                end = source.find(">", found.end()) + 1
            if not end:
                return
            rest = source[found.end() : end - 1]
            if name in RAW and not found[1]:
                raw_end = _RAW_END[name].search(source, end)
                yield at, raw_end.end() if raw_end else size, "", False, ""
                end = raw_end.end() if raw_end else size
            else:
                yield at, end, name, bool(found[1]), rest
        elif source.startswith("<!--", at):
            end = source.find("-->", at + 4) + 3
            end = end if end > 2 else size
            yield at, end, "", False, ""
        elif source[at + 1 : at + 2] in ("!", "?"):
            end = source.find(">", at) + 1
            if not end:
                return
            yield at, end, "", False, ""
        else:
            end = at + 1
        at = source.find("<", end)


class Open(NamedTuple):
    """An element that is open while a page is read, with what it passes on to all inside it."""

    name: str
    number: int
    block: int  # how many elements are open up to the innermost one that is not inline
    place: str
    linked: bool
    article: bool


class Page:
    """A page as blocks of text and the tags between them.

    ``tokens`` holds, in order, tag names with no words, and the kind of place, number of words and
    block of each piece of text. ``outside`` and ``article`` tell where each token stands. A block lists
    its pieces, each with the number of the element that it stands in.
    """

    def __init__(self, source: str):
        self.tokens: list[tuple[str, int, int]] = []
        self.article: list[bool] = []
        self.blocks: list[list[tuple[str, int]]] = [[]]
        self.stack = [Open("", 0, 0, "", False, False)]
        self.open: Counter = Counter()
        # Elements by number, the page itself first: parent, name, whether it is marked as no article
        # text, and whether that mark may be wrong because the element wraps the whole content.
        self.elements: list[tuple[int, str, bool, bool]] = [(0, "", False, False)]
        self.places: list[int] = []
        at = 0
        for start, end, name, closes, rest in tags(source):
            self._text(source[at:start])
            at = end
            if name:
                self._tag(name, closes, rest)
        self._text(source[at:])
        self.excluded = self._excluded()
        self.outside = [self.excluded[n] for n in self.places]

    def _excluded(self) -> list[bool]:
        """Which elements stand outside of any article.

        An element is excluded with all it holds. But a wrapper's mark is ignored when the wrapper holds
        more than two thirds of the page's words, and an article or main element that holds more words
        than all that is not excluded is not excluded with its wrappers. Words of links, and of elements
        that are never wrappers, do not count.
        """
        own = [0] * len(self.elements)
        for (kind, words, _), n in zip(self.tokens, self.places):
            if not kind.endswith("/a"):
                own[n] += words
        marked = [out for _, _, out, _ in self.elements]
        if not any(marked):
            return marked
        all_words, held = own.copy(), own
        for n in range(len(own) - 1, 0, -1):
            parent, _, _, wraps = self.elements[n]
            if wraps or not marked[n]:
                all_words[parent] += all_words[n]
        for n in range(len(own) - 1, 0, -1):
            parent, _, _, wraps = self.elements[n]
            if wraps and 3 * held[n] > 2 * all_words[0]:
                marked[n] = False
            if not marked[n]:
                held[parent] += held[n]
        articles = {n: held[n] for n, (_, name, _, _) in enumerate(self.elements) if name in ARTICLE}
        least = max(held[0] + 1, max(articles.values(), default=0) / 2)
        excluded = [False]
        for n in range(1, len(own)):
            excluded.append(articles.get(n, 0) < least and (marked[n] or excluded[self.elements[n][0]]))
        return excluded

    def _add(self, kind: str, words: int = 0) -> None:
        self.tokens.append((kind, words, len(self.blocks) - 1))
        self.places.append(self.stack[-1].number)
        self.article.append(self.stack[-1].article)

    def _text(self, raw: str) -> None:
        if raw:
            text, top = html.unescape(raw), self.stack[-1]
            self.blocks[-1].append((text, top.number))
            if words := len(text.split()):
                self._add(f"{top.place}/a" if top.linked else top.place, words)

    def _leave(self, depth: int) -> None:
        for element in self.stack[depth:]:
            self.open[element.name] -= 1
        del self.stack[depth:]

    def _tag(self, name: str, close: bool, rest: str) -> None:
        kind = name if name in ELEMENTS else "other"
        if name not in INLINE and self.blocks[-1]:
            self.blocks.append([])
        if name == "br":
            self.blocks[-1].append((" ", self.stack[-1].number))
        if close:
            self._add(f"/{kind}")
            if self.open[name]:
                depth = len(self.stack) - 1
                while self.stack[depth].name != name:
                    depth -= 1
                self._leave(depth)
            return
        if name not in INLINE:  # a new block ends an open paragraph
            block = self.stack[-1].block
            if self.stack[block].name == "p":
                self._leave(block)
        if name not in EMPTY and not rest.endswith("/"):
            top = self.stack[-1]
            marks = {w for groups in _MARKS.findall(rest) for w in re.split(r"[^a-z]+", "".join(groups).lower())}
            page_head = name == "header" and not top.article
            out = name not in ARTICLE | {"html", "body"} and (name in OUTSIDE or page_head or bool(marks & OUTSIDE_MARKS))
            wraps = out and name not in OUTSIDE - {"form"} and not page_head and not marks & READERS
            self.elements.append((top.number, name, out, wraps))
            inline = name in INLINE
            self.stack.append(
                Open(name, len(self.elements) - 1, top.block if inline else len(self.stack), top.place if inline else kind, top.linked or name == "a", top.article or name in ARTICLE)
            )
            self.open[name] += 1
        self._add(kind)

    def _group(self, stretch: range) -> tuple[int, int]:
        """The numbers of the elements in the group that holds all words of ``stretch`` outside of excluded elements.

        Inside an article that is the article, elsewhere the innermost group; a stretch that only the
        page as a whole holds gives none.
        """
        held = [self.places[i] for i in stretch if self.tokens[i][1] and not self.outside[i]]
        last = list(range(len(self.elements)))
        for n in range(len(last) - 1, 0, -1):
            parent = self.elements[n][0]
            last[parent] = max(last[parent], last[n])
        group, chosen = min(held), 0
        while group:
            if last[group] >= max(held) and self.elements[group][1] in GROUPS:
                chosen = chosen or group
                if self.elements[group][1] in ARTICLE:
                    chosen = group
                    break
            group = self.elements[group][0]
        return (chosen, last[chosen]) if chosen else (1, 0)

    def main_text(self, weights: dict[tuple[str, bool], float]) -> str:
        """The text of the best stretch, block by block, without what stands outside of any article.

        Tags outweigh words at the edges of a stretch, where headings, lists and tables may stand; so the
        stretch takes in the rest of the group that holds it.
        """
        best = total = 0.0
        first = 0
        stretch = range(0)
        for i, (kind, words, _) in enumerate(self.tokens):
            if kind.lstrip("/") in ARTICLE and not words:
                continue
            weight = weights.get((kind, words > 0), 0.5 if words else -0.5)
            total += 0 if self.outside[i] else weight * max(words, 1)
            if total <= 0:
                total, first = 0.0, i + 1
            elif total > best:
                best, stretch = total, range(first, i + 1)
        if not stretch:
            return ""
        low, high = self._group(stretch)
        kept = {t[2] for i, t in enumerate(self.tokens) if t[1] and not self.outside[i] and (i in stretch or low <= self.places[i] <= high)}
        texts = ("".join(text for text, n in self.blocks[b] if not self.excluded[n]) for b in sorted(kept))
        return "\n\n".join(" ".join(text.split()) for text in texts)


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[tuple[str, bool], float]:
    """Weights of words by place and of tags, from every page that marks its article itself.

    A weight is the log of how much likelier a token is inside such an article than outside. Words
    score at least 0.1 and tags at most -0.1. Only counts per kind reach the driver; there are a few for
    each of ``ELEMENTS``.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for frame in frames:
            for source in frame["html"]:
                page = Page(source)
                if any(page.article):
                    for (kind, words, _), inside in zip(page.tokens, page.article):
                        found[kind, words > 0, inside] += max(words, 1)
        yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["kind", "word", "inside", "n"])

    counts = pages.select(F.col(html_col).alias("html")).dropna().mapInPandas(count, "kind string, word boolean, inside boolean, n long")
    n = F.col("n")
    sides = counts.groupBy("kind", "word").agg(F.sum(F.when(F.col("inside"), n).otherwise(0)).alias("inside"), F.sum(F.when(F.col("inside"), 0).otherwise(n)).alias("outside"))
    rows = sides.collect()
    weights = {}
    for word in (True, False):
        inside, outside = (sum(r[side] for r in rows if r["word"] == word) + 1 for side in ("inside", "outside"))
        for r in rows:
            if r["word"] == word:
                odds = math.log((r["inside"] + 0.5) / inside / ((r["outside"] + 0.5) / outside))
                weights[r["kind"], word] = max(odds, 0.1) if word else min(odds, -0.1)
    return weights


def extract_main_text(pages: DataFrame, weights: dict[tuple[str, bool], float], html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of their HTML in the column ``into``.

    Blocks are separated by an empty line; inside a block white space is single and character
    references are decoded. NULL, empty pages and pages without words give an empty text. A column
    already named ``into`` is replaced. No row moves.
    """

    @F.pandas_udf("string")
    def main_text(sources: pd.Series) -> pd.Series:
        return sources.map(lambda source: Page(source).main_text(weights) if source else "")

    return pages.withColumn(into, main_text(html_col))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages`` and its length in characters."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, learn_weights(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
