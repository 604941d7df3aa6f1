"""Every pipeline stage on rows that its tables do not promise to spare it."""

import pytest

import corpus_pipeline

PROSE = "The committee met on Monday and agreed to repair the old bridge before winter. {} people came, and most of them spoke in favour of the plan. "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, copy int, row int, score double, spans string"


def doc(i, text, source="a"):
    return (i, text, "en", source, None if text is None else len(text), "kept", 7, 8, 0.5, "kept")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


ROWS = [
    *(doc(i, PROSE.format(i * 7919) * 3 + f"Note {i} was written by hand number {i * 31}.") for i in range(30)),
    doc(2, "One text under an id that another text has. " * 4),
    doc(3, "Two sources share this id and its words differ here. " * 4, "b"),
    doc(None, "A row without any id at all is still a text. " * 4),
    doc(None, None), doc(50, None), doc(51, "", None), doc(52, "word", "b"),
    *[doc(60, "This very row is there three times, letter for letter the same. " * 4)] * 3,
]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_rows_and_keeps_all_columns(spark, tables, name, stage):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = stage(spark, docs, tables)
    assert set(docs.columns) <= set(kept.columns)
    rows = kept.collect()
    assert all((r["copies"], r["row"], r["score"], r["spans"]) == ("kept", 8, 0.5, "kept") for r in rows)
    texts, before = {r["text"] for r in rows}, {r[1] for r in ROWS}
    if name == "near duplicates":
        # Shingles of the thirty notes overlap only in part; no text vanishes, and equal rows leave one.
        assert texts == before and sum(r["doc_id"] == 60 for r in rows) == 1
    elif name in ("benchmark text", "personal data"):
        assert len(rows) == len(ROWS) and texts == before
    elif name == "mix":
        assert {(r["doc_id"], r["source"]) for r in rows if r["text"]} <= {(r[0], r[3]) for r in ROWS}
        assert all(1 <= r["copy"] <= 3 for r in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_empty_table(spark, tables, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0


def test_copies_vanish_but_no_text_does(spark, tables):
    other, same = "Quite another story about boats and harbours in the far north of it. " * 3, "The same story about trains and stations in the deep south of it all. " * 3
    rows = [doc(2, same), doc(2, other), doc(1, other), doc(3, same)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), tables)
    assert sorted(r["text"] for r in kept.collect()) == sorted([other, same])
