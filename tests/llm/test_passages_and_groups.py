"""Repeated passages, near duplicates and groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from estatelens.llm import queries, repeated_passages, simhash
from estatelens.llm.components import connected

RANDOM = random.Random(5)


def words(n: int) -> str:
    return " ".join(RANDOM.choice(["evi", "kapı", "oda", "balkon", "a", "zemin", "ısı", "été"]) + str(RANDOM.randrange(50)) for _ in range(n))


def corpus() -> list[tuple]:
    shared, long = words(60), words(3000)
    rows = [words(20) + shared + words(20) for _ in range(12)]
    rows += [long, long[:9000] + "!" + long[9000:], "ab" * 700, "", None, shared, shared, "kısa", "\x00" * 500]
    return [*enumerate(rows), (3, rows[3]), (None, rows[4]), (None, None)]


@pytest.mark.parametrize("limit", [1, 500])
def test_repeats_match_brute_force(spark, limit):
    rows, length = corpus(), 128
    # `kept` clashes with a column that the job returns, `_text` with one of its own.
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, kept string, _text string")
    seen: dict[bytes, int] = {}
    for _, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            seen[data[at : at + length]] = seen.get(data[at : at + length], 0) + 1
    expected = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if seen[data[at : at + length]] > 1:
                gone[at : at + length] = True
        left = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0]), hashlib.sha256(left).hexdigest()))
    cleaned = repeated_passages.remove_repeats(table, length=length, limit=limit)
    assert {"doc_id", "text", "_text"} <= set(cleaned.columns)
    got = [tuple(r) for r in repeated_passages.span_digest(cleaned).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_copies_read_together_are_recognized_at_once(spark):
    shared = words(200)
    table = spark.createDataFrame([(i, i, words(20) + shared + words(20)) for i in range(50)], "_id long, _text long, text string")
    segments = table.coalesce(1).mapInArrow(repeated_passages.segment_batches(128), repeated_passages.SEGMENTS).collect()
    copies = Counter((r["_core"], r["_whole"]) for r in segments)
    assert max(copies.values()) >= 50
    assert all(r["_again"] == (copies[r["_core"], r["_whole"]] > 1) for r in segments)


def test_repeats_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeats(none).count() == 0


def test_the_query_returns_the_remaining_text(spark, tmp_path):
    shared = words(120)
    texts = {1: f"é{shared}2", 2: f"3{shared}ğ", 3: None, 4: "kısa \ufffd"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: (r["text"], r["n_bytes"] - r["n_removed"]) for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {i: (t, len(t.encode())) for i, t in {1: "é2", 2: "3ğ", 3: "", 4: "kısa \ufffd"}.items()}


@pytest.mark.parametrize("crowd", [1, 2048])
def test_links_match_all_pairs(spark, crowd):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**64, 40, dtype=np.uint64)
    for _ in range(4):  # chains of near fingerprints
        values = np.concatenate((values, values[:40] ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))))
    values = np.unique(values)
    root = simhash.group_roots(len(values), *np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 2))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "_print long")
    groups = {r["node"]: r["root"] for r in connected(simhash.near_links(table, 2, crowd)).collect()}
    mine = [groups.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(mine, root.tolist(), strict=True))) == len(set(mine)) == len(set(root.tolist()))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "Bir İki üç dört"), (4, "bir İki üç dört"), (9, None), (7, " \n"), (None, "bambaşka bir metin"), (5, "Bir İki üç dört")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(table).collect()), key=str)
    assert got == sorted([(5, 4), (4, 4), (9, 7), (7, 7), (None, None), (5, 4)], key=str)
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(3, 3), (None, 4), (100, 101)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
