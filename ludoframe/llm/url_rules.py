"""URL filtering against host and path rules, by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read

#: Rules of the pages job: host, path prefix, verdict.
PAGE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Hex digits of a digest that the join compares; the whole digest is confirmed after it.
SHORT = 8


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, the path from there to
    the next ``?`` or ``#``.
    """
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decided (or NULL) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the
    URL's path starts with the rule's. The longest fitting rule wins; of equally long ones that with
    the longer host; of two verdicts for one rule, ``block``. URLs without a fitting rule get
    ``default``. Rows repeat as given; columns of ``urls`` with these four names are replaced.

    Each distinct host and path is expanded into its host suffixes and path prefixes, of the lengths
    that rules have. These meet the rules on a short piece of their digests alone, so the join key stays
    small however long rule lists get. All rules with that piece come as one array, in which the full
    digest settles the match.
    """
    kept = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = url_host_path(F.col(url_col))
    split = urls.select(F.struct(*kept).alias("row"), host.alias("host"), path.alias("path"))
    known = rules.dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2(F.concat("host", F.lit("\0"), "path"), 256)
    rule = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "verdict", digest.alias("digest"))
    known = known.groupBy(F.substring(digest, 1, SHORT).alias("short")).agg(F.collect_list(rule).alias("near"))

    shapes = rules.dropna().agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")).first()
    labels, lengths = (F.array(*map(F.lit, sorted(x))).cast("array<int>") for x in (shapes["labels"], shapes["lengths"]))
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.size(parts)), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n))

    expanded = split.select("host", "path").distinct().select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    expanded = expanded.select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
    expanded = expanded.select("host", "path", F.sha2(F.concat("suffix", F.lit("\0"), "prefix"), 256).alias("own"))
    near = expanded.join(known, F.substring("own", 1, SHORT) == F.col("short"))
    fitting = near.select("host", "path", F.explode(F.filter("near", lambda r: r["digest"] == F.col("own"))).alias("fit"))
    best = fitting.groupBy("host", "path").agg(F.max("fit").alias("best"))
    judged = split.join(best, ["host", "path"], "left")
    return judged.select(*(F.col("row")[c].alias(c) for c in kept), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of ``PAGE_RULES`` on the URL of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
