import hashlib

import pytest
from pyspark.sql import functions as F

from ludoframe.llm.manifest import verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, found string, place int, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def climb(tree, at, own):
    siblings = ""
    for level in tree[:-1]:
        run, at = at - at % 16, at // 16
        group = level[run : run + 16]
        place = group.index(None)
        siblings += "".join(group[:place] + group[place + 1 :])
        own = digest(*group[:place], own, *group[place + 1 :])
    return siblings, own


def expected(rows):
    """Every leaf climbs on its own; its place in each level is marked by None."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        members = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]), leaf(r, r[5])))
        trees[s] = members, levels([leaf(r, r[4]) for r in members])
    top = levels([trees[s][1][-1][0] for s in sources])

    def marked(tree, at):
        return [[None if i == at // 16**k else h for i, h in enumerate(level)] for k, level in enumerate(tree)]

    out = []
    for k, s in enumerate(sources):
        members, tree = trees[s]
        for i, r in enumerate(members):
            below, own = climb(marked(tree, i), i, leaf(r, r[5]))
            above, own = climb(marked(top, k), k, own)
            out.append((r[0], leaf(r, r[4]), tree[-1][0], top[-1][0], digest(below, above), own, own == top[-1][0]))
    return sorted(out, key=str)


def rows_of(source, n, changed=()):
    return [(i, source, "en", 5, f"Text {i}", f"text {i}" if i in changed else f"Text {i}", i, "x") for i in range(n)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        rows_of("one", 1),
        rows_of("one", 17, {16}),
        rows_of("a", 300, {0, 255, 299}) + rows_of("é", 16, {3}) + rows_of(None, 1) + rows_of("", 2, {0, 1}),
        [r for i in range(20) for r in rows_of(f"s{i}", 2, {i % 3})],
        [(None, None, None, None, None, None, None, None)] * 3 + [(7, "a", "en", 0, "", "", 0, "x")] * 2 + [(7, "a", "en", 0, "", None, 0, "x")],
    ],
    ids=["empty", "single row", "run of one", "several heights", "many sources", "nulls and repeats"],
)
def test_every_row_climbs_to_the_root(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, verify_rows(df, {"text": "found"}).collect()), key=str) == expected(rows)


def test_unchanged_rows_are_verified(spark):
    df = spark.createDataFrame(rows_of("a", 40), SCHEMA)
    out = verify_rows(df, {}).agg(F.min("verified").alias("all"), F.count_distinct("root").alias("roots")).first()
    assert (out["all"], out["roots"]) == (True, 1)


def test_upper_nodes_come_in_copies(spark, monkeypatch):
    monkeypatch.setattr("ludoframe.llm.manifest.SHARE", 3)
    rows = rows_of("a", 700, {5}) + [r for i in range(20) for r in rows_of(f"s{i}", 1 + i, {i % 3})]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, verify_rows(df, {"text": "found"}).collect()), key=str) == expected(rows)
