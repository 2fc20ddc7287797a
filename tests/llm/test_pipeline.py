"""Each stage of the corpus pipeline on small made-up documents with nulls, repeated rows, rows without an id and further columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "which of these seven rivers crosses the old border twice before it meets the northern sea near a small white harbour town"
ROWS = [
    (5, "one  two\tthree", "en"),
    (2, "one two three", "en"),
    (2, "one two three", "en"),
    (None, "one two three", None),
    (None, "no id here", "en"),
    (7, None, "en"),
    (8, "", None),
    (11, "ONE TWO three", "en"),
    (12, f"intro words. {PASSAGE.title()}! and an end", "en"),
    (13, "12 34!", None),
]


@pytest.fixture(scope="module")
def documents(spark):
    """A function from rows to a table with columns whose names the operators use themselves."""

    def table(rows):
        own = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        return own.withColumns({c: F.lit("x") for c in ("source", "id", "digest", "keep_id", "component_id", "item_id", "key", "lang_pred")})

    return table


def left(stage, spark, docs, folder=""):
    """(id, text) of the rows that a stage keeps; it keeps the columns, and an empty table passes."""
    assert stage(spark, docs.where("false"), folder).count() == 0
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_languages(spark, documents):
    pick = np.random.default_rng(4)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "der"]}
    known = [(100 + i, " ".join("".join(pick.choice(s, 3)) for _ in range(60)), lang) for i in range(40) for lang, s in syllables.items()]
    kept = left(corpus_pipeline.identified, spark, documents([*known, known[0], (None, "katomi", None), (7, None, "aa"), (8, "", None), (9, "12 34!", "bb")]))
    assert kept == sorted([*((i, text) for i, text, _ in [*known, known[0]]), (None, "katomi")], key=str)


def test_exact_copies(spark, documents):
    gone = [(5, "one  two\tthree"), (2, "one two three"), (None, "one two three"), (8, "")]
    expected = [(i, text) for i, text, _ in ROWS]
    for row in gone:
        expected.remove(row)
    assert left(corpus_pipeline.without_copies, spark, documents(ROWS)) == sorted(expected, key=str)


def test_near_copies(spark, documents):
    expected = [(i, text) for i, text, _ in ROWS if i not in (5, 8, 11)]
    assert left(corpus_pipeline.without_near_copies, spark, documents(ROWS)) == sorted(expected, key=str)


def test_benchmark_passages(spark, documents, scratch_dir):
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    expected = [(i, text) for i, text, _ in ROWS if i != 12]
    assert left(corpus_pipeline.without_benchmark, spark, documents(ROWS), scratch_dir) == sorted(expected, key=str)


def test_tokens(spark, documents):
    rows = corpus_pipeline.tokenized(spark, documents(ROWS), "").collect()
    assert len(rows) == len(ROWS) and all(r.round_trip and r.n_tokens == len(r.ids) for r in rows)
    assert {r.doc_id for r in rows if not r.n_tokens} == {7, 8}
    assert corpus_pipeline.tokenized(spark, documents(ROWS).where("false"), "").count() == 0
