"""Personal data: checked patterns, and boosted trees over further candidates, as Spark expressions.

Four patterns with checks (address ranges, Luhn digits, digit counts) find what is certain. High-recall
generators propose further, overlapping spans: addresses with spelled-out signs, and digit groups in
other layouts. Trees judge these by format and context. They are fitted on a sample of the corpus
itself: certain spans rewritten into such layouts are the examples to find. Candidates with evidence
against them, such as dates, and those with no sign of personal data in format or context, such as plain
counts, are those to leave. Others may be either and teach the trees nothing. What is accepted needs such a
sign too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoframe.catalog import read
from ludoframe.llm.boosting import fit_boosted_trees
from ludoframe.llm.rows import unused_name
from ludoframe.session import WorkTables

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "A-Za-z0-9._%+-"
#: Written so that a failed attempt is not repeated inside the same run of characters, and without
#: recursion, so that a domain may have any number of labels.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Applied to text in which every space or hyphen without a digit after it is blanked out.
CARD = r"[0-9][0-9 -]*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Candidates beyond the certain patterns: an address with spelled-out signs, and digit groups.
SPELLED = r"[A-Za-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,8}"
GROUPS = r"(?<![0-9A-Za-z.])[(]?[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+"

#: Evidence that digits are no personal data: a date, the layout of an IP whose parts are too large, and
#: words before them that announce another kind of number.
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-/.])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([-/.])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2})(?![0-9])"
QUAD = r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"
OTHER_NUMBER = r"\b(?:order|invoice|ticket|tracking|serial|reference|ref|isbn|issn|ean|sku|version|build|batch|part|item|article|case|patent)s?(?:[ .:#-]*(?:no|nr|number|id|code|is))?[^0-9a-z]*$"

#: Signs of personal data: signs of an address spelled out, an area code in brackets or a phone's groups
#: joined by points or hyphens, and words before the candidate that announce it.
SPELLED_SIGN = r"[(\[](?:at|dot)[)\]]"
PHONE_LAYOUT = r"^\(?(?:[0-9]{1,3}[ .-]*)?\([0-9]{2,5}\)|^(?:[0-9]{1,3}[ .-])?[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$"
ANNOUNCED = r"\b(?:tel|telephone|phone|call|fax|mobile|cell|whatsapp|sms|text|dial|card|visa|mastercard|credit|iban|account|e-?mail|mail|contact|write to|reach)(?: (?:me|us|him|her|them|number|no|at|on|is))*[^a-z0-9]*$"

#: Distinct texts that the trees are fitted on, about, and candidates of either label, at most.
SAMPLE_TEXTS = 20_000
SAMPLE_ROWS = 10_000
CONTEXT = 24


def _spans(text: Column, pattern: str, kind: str | None, found_in: Column | None = None) -> Column:
    """Leftmost non-overlapping matches as ``kind``, ``start``, ``end`` and ``match``, in code points."""
    searched = text if found_in is None else found_in
    gaps = F.transform(F.split(searched, pattern, -1), lambda x: F.length(x))
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)).alias("match"))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + p["gap"]
        end = start + F.length(p["match"])
        span = F.struct(F.lit(kind).cast("string").alias("kind"), start.alias("start"), end.alias("end"), p["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)["spans"]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda x: F.regexp_replace(x, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def certain_spans(text: Column) -> Column:
    """Email, IP, card and phone spans that pass their checks, each kind leftmost and without overlaps.

    An IP's parts are at most 255. A card has 12 to 19 digits with at most one space or hyphen between
    two, and passes Luhn. A phone has a plus sign and 9 to 15 digits. Matches that fail are dropped.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    joined = F.regexp_replace(text, r"[ -](?![0-9])", "\n")
    enough = text.rlike("[0-9](?:[ -]?[0-9]){11}")
    email = F.when(F.contains(text, F.lit("@")), _spans(text, EMAIL, "email")).otherwise(none)
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_spans(text, IP, "ip"), lambda s: _octets(s["match"]))).otherwise(none)
    card = F.filter(_spans(text, CARD, "card", joined), lambda s: F.length(_digits(s["match"])).between(12, 19) & F.call_function("luhn_check", _digits(s["match"])))
    phone = F.filter(_spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["match"])).between(9, 15))
    return F.concat(email, ip, F.when(enough, card).otherwise(none), F.when(F.contains(text, F.lit("+")), phone).otherwise(none))


def _candidates(text: Column) -> Column:
    none = F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")
    spelled = F.when(text.rlike(r"@|[\(\[]at[\)\]]"), _spans(text, SPELLED, "email")).otherwise(none)
    groups = F.filter(_spans(text, GROUPS, None), lambda s: F.length(_digits(s["match"])).between(9, 19) & ~F.substr(text, s["end"] + 1, F.lit(1)).rlike("[A-Za-z]"))
    return F.concat(spelled, F.when(text.rlike("[0-9](?:[ ()./-]{0,3}[0-9]){8}"), groups).otherwise(none))


def _before(text: Column, span: Column) -> Column:
    return F.lower(F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))


def _refuted(text: Column, span: Column) -> Column:
    """Whether there is evidence that a candidate is no personal data.

    An address must end in a name of letters. Digits are refuted by what ``DATE``, ``QUAD`` and
    ``OTHER_NUMBER`` describe, and when they are too many for a phone and fail a card's check.
    """
    match, digits = span["match"], _digits(span["match"])
    neither = (F.length(digits) > 15) & ~F.call_function("luhn_check", digits)
    number = neither | match.rlike(DATE) | match.rlike(QUAD) | _before(text, span).rlike(OTHER_NUMBER)
    return F.when(span["kind"] == "email", ~match.rlike("[A-Za-z]{2}-*$")).otherwise(number)


def _signed(text: Column, span: Column) -> Column:
    """Whether a candidate's format or the words before it speak for personal data."""
    layout = F.when(span["kind"] == "email", span["match"].rlike(SPELLED_SIGN)).otherwise(span["match"].rlike(PHONE_LAYOUT))
    return layout | _before(text, span).rlike(ANNOUNCED)


def _features(text: Column, span: Column) -> list[Column]:
    match, digits = span["match"], _digits(span["match"])
    before = _before(text, span)
    after = F.substr(text, span["end"] + 1, F.lit(1))
    groups = F.split(match, "[^0-9]+")
    tests = [
        F.call_function("luhn_check", digits) & (F.length(digits) >= 12),
        match.rlike(r"^\(?[0-9]{1,3}\)? ?\(?[0-9]{2,4}\)?[ .-][0-9]{3}"),
        match.rlike(r"\(?(?:at|dot)\)?"),
        F.contains(match, F.lit("(")),
        F.contains(match, F.lit("/")),
        F.contains(match, F.lit(".")),
        before.rlike(r"(?:tel|phone|call|fax|mobile|whatsapp)[^a-z]*$"),
        before.rlike(r"(?:card|visa|iban|account|credit)[^a-z]*$"),
        before.rlike(r"(?:mail|contact|write to)[^a-z]*$"),
        before.rlike("[0-9a-z]$"),
        after.rlike("[0-9A-Za-z]"),
    ]
    counts = [F.length(digits), F.length(match), F.size(groups), F.array_max(F.transform(groups, lambda g: F.length(g)))]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in (*counts, *tests)]


def _judged(text: Column) -> Column:
    """Candidates with ``doubtful`` and their features ``x``, leaving out those that overlap a certain span.

    Doubtful are those with evidence against them or no sign for them.
    """

    def apart(found: Column) -> Column:
        return F.filter(found["candidates"], lambda s: ~F.exists(found["certain"], lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))

    # Both lists are evaluated once, as the only element of an array, and not for every candidate.
    found = F.array(F.struct(certain_spans(text).alias("certain"), _candidates(text).alias("candidates")))
    kept = F.flatten(F.transform(found, apart))
    return F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), (_refuted(text, s) | ~_signed(text, s)).alias("doubtful"), F.array(*_features(text, s)).alias("x")))


def _rewritten(text: Column) -> Column:
    """The text in two other forms: emails spelled out and phones without the plus sign, and phones as bare groups without country code."""
    spelled = F.regexp_replace(text, r"([A-Za-z0-9_%+-])@([A-Za-z0-9-]+)\.", "$1 (at) $2 (dot) ")
    unmarked = F.regexp_replace(spelled, r"\+(?=[0-9][ ().0-9-]{8})", "")
    return F.array(unmarked, F.regexp_replace(F.regexp_replace(text, r"\+[0-9]{1,3}[ ().-]+(?=[0-9])", ""), "[ ().-]+", " "))


def fit_candidate_trees(docs: DataFrame, text_col: str = "text", rows: int = SAMPLE_ROWS) -> tuple[str, float]:
    """An SQL expression for the log-odds over features ``x``, and the least log-odds to accept.

    Fitted on a sample of the distinct texts, chosen by their hash.

    The threshold is the smallest, from even odds on, at which 99 % of the accepted half of the sample that did not train
    the trees are right; without such a threshold, or without examples of both kinds, nothing is accepted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = docs.select(text.alias("t"), F.xxhash64(text).alias("h"))
    parts = max(1, docs.count() // SAMPLE_TEXTS)
    sample = hashed.where(F.pmod("h", F.lit(parts)) == 0).where(r"t RLIKE '@|[0-9]'").groupBy("h").agg(F.first("t").alias("t"))
    personal = WorkTables(docs.sparkSession, "personal-data").write(sample.select("t"), "sample")
    left = personal.select(F.explode(_judged(F.col("t"))).alias("s")).where("s.doubtful").select("s.x", F.lit(0).alias("y"))
    texts = personal.where(F.exists(certain_spans(F.col("t")), lambda s: s["kind"].isin("email", "phone"))).select("t", F.explode(_rewritten(F.col("t"))).alias("r"))
    both = texts.select(_judged(F.col("r")).alias("new"), _judged(F.col("t"))["match"].alias("old"))
    found = both.select(F.explode("new").alias("s"), "old").where(~F.array_contains("old", F.col("s.match")) & ~F.col("s.doubtful")).select("s.x", F.lit(1).alias("y"))
    parts = [df.orderBy(F.xxhash64(F.to_json(F.struct("x")))).limit(rows).collect() for df in (left, found)]
    sample = [row for part in parts for row in part]
    x = np.array([row["x"] for row in sample]) if sample else np.zeros((0, 1))
    y = np.array([row["y"] for row in sample], float)
    train = np.arange(len(y)) % 2 == 0
    trees = fit_boosted_trees(x[train], y[train], trees=20, depth=3, rate=0.3)
    odds, truth = trees.log_odds(x[~train]), y[~train]
    order = np.argsort(-odds)
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= 0.99)
    return trees.sql([f"c.x[{j}]" for j in range(x.shape[1])]), max(0.0, float(odds[order][good[-1]])) if len(good) and 0 < y.mean() < 1 else float("inf")


def with_personal_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_spans", model: tuple[str, float] | None = None) -> DataFrame:
    """``docs`` with an array of ``kind``, ``start``, ``end`` and ``certain``, ordered by start, then kind.

    Offsets are code points with an exclusive end. Certain spans always stay; candidates join them
    when they are not doubtful and the trees accept them. ``model`` comes from ``fit_candidate_trees`` and is fitted on ``docs``
    when not given. NULL and empty texts have no spans. No row moves.
    """
    kept = [c for c in docs.columns if c != spans_col]
    trees, threshold = model or fit_candidate_trees(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.create_map(*(x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))))

    def placed(s: Column, certain: bool) -> Column:
        kind = F.coalesce(s["kind"], F.lit("phone"))
        return F.struct(s["start"].alias("start"), order[kind].alias("place"), s["end"].alias("end"), kind.alias("kind"), F.lit(certain).alias("certain"))

    spans = F.transform(certain_spans(text), lambda s: placed(s, True))
    if threshold < float("inf"):
        judged = unused_name(docs, "candidates")
        docs = docs.withColumn(judged, F.when(text.rlike("@|at[)\\]]|[0-9]"), _judged(text)))
        accepted = F.coalesce(F.expr(f"filter(`{judged}`, c -> NOT c.doubtful AND {trees} >= {threshold}D)"), F.array().cast("array<struct<kind:string,start:int,end:int,match:string,doubtful:boolean,x:array<double>>>"))
        spans = F.concat(spans, F.transform(accepted, lambda s: placed(s, False)))
    found = docs.select(*kept, F.sort_array(spans).alias(spans_col))
    return found.withColumn(spans_col, F.transform(spans_col, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain"))))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in capitals, as in ``<EMAIL>``; overlaps become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        parts = F.concat(state["parts"], F.array(F.substr(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
        fresh = F.struct(s["end"].alias("at"), parts.alias("parts"))
        return F.when(s["start"] >= state["at"], fresh).otherwise(F.struct(F.greatest(s["end"], state["at"]).alias("at"), state["parts"].alias("parts")))

    done = F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts per kind and digest of every document's certain spans, and the list of all its spans."""
    found = with_personal_spans(read(spark, root, "documents").select("doc_id", "text"))
    certain = F.filter("personal_spans", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", certain.alias("certain"), listed(F.col("personal_spans")).alias("spans")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), "spans"
    )
