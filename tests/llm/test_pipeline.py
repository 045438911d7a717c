"""The stages of the corpus pipeline on rows made up for the test."""

from __future__ import annotations

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")
RANDOM = random.Random(7)


def words(n: int) -> str:
    return " ".join("".join(RANDOM.choices("aeioklmnrst", k=RANDOM.randint(2, 7))) for _ in range(n))


def test_near_duplicates_keep_different_texts_of_one_id(spark):
    one, other, third = words(200), words(200), words(200)
    rows = [(5, one, "a"), (5, other, "a"), (5, one, "b"), (3, third, "a"), (5, third, "a"), (8, one + " end", "a"), (None, "x", "a"), (None, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(5, one), (5, other), (3, third), (None, "x"), (None, "x")], key=str)


def test_passages_of_over_50_words_go(spark):
    passage = words(51)
    assert len(passage) >= 256
    rows = [(i, f"{words(80)} {passage} {words(80)}", "en", "web", 0) for i in range(3)] + [(9, words(90), "en", "web", 0), (10, None, "en", "web", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = {r["doc_id"]: r["text"] for r in pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert all(left[i] == text.replace(f" {passage} ", "") for i, text, *_ in rows[:3])
    assert (left[9], left[10]) == (rows[3][1], None)
