"""Toxicity, resampling and token alignment against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from estatelens.llm import target_resampling, tokenizer_alignment, toxicity

ODD = ["a  b", " x ", "", None, "tab\t x", "é \n\n z", "don't  stop\n", "日本 🎉", "<|endoftext|> a", "kapı " * 900, "\x00 a", "   ", "'s go", "▁a", "<s> hi"]


def plain_ranks(docs: list[tuple], target: list[str], percent: int, least: int, longest: int) -> dict[int, tuple]:
    def features(text):
        small = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in features(t)[1])

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    out, order = {}, []
    for doc, text in docs:
        n, found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10000] for f in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if n >= least:
            order.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(order)[: percent * len(order) // 100], 1):
        out[doc][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_version(spark, longest):
    rng = np.random.default_rng(5)
    words = ["Ev", "kapı", "sea", "HOUSE", "x1", "日本", "of-the", "b"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(400)] + [(900 + i, t) for i, t in enumerate(ODD)]
    target = ["sea house sea", "x1", None, "日本 b"]
    table = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, rank string").repartition(5)
    got = target_resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, longest=longest, least_words=10)
    rows = {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()}
    assert rows == plain_ranks(docs, target, 30, 10, longest)


def test_draw_of_repeated_and_missing_rows(spark):
    table = spark.createDataFrame([(7, "a b c")] * 50 + [(None, "a b c")] * 50, "doc_id long, text string").repartition(4)
    target = spark.createDataFrame([("a",)], "text string")
    rows = target_resampling.resample(table, target, percent=60, least_words=3).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 61)) and len(rows) == 100
    assert target_resampling.resample(table.limit(0), target.limit(0)).count() == 0


def test_toxicity_learns_words_and_stems(spark):
    calm = ["the sea is calm", "a house by the road", "we walk to the market", "deniz kenarında ev"]
    rows = [(i, calm[i % 4] + (" you utter gromblak" + "abcdefgh"[i // 3 % 8] if i % 3 == 0 else " today"), int(i % 3 == 0)) for i in range(240)]
    table = spark.createDataFrame([*rows, (None, None, None), (999, "", 0), (1, None, 0)], "doc_id long, text string, label int")
    model = toxicity.fit(table.select("doc_id", "text"), table.where("doc_id < 160").select("doc_id", "label"))
    scored = toxicity.score(table.withColumnRenamed("label", "_rest"), model)
    assert scored.columns == ["text", "doc_id", "_rest", "score"] and scored.count() == 243
    assert all((r["score"] >= 0.5) == r["_rest"] for r in scored.where("doc_id between 160 and 239").collect())
    assert len({r["score"] for r in scored.where("coalesce(text, '') = ''").collect()}) == 1
    assert len(model.hashes) < 200
    none = toxicity.fit(table.limit(0), table.select("doc_id", "label").limit(0))
    assert none.score(toxicity.Features()("x y")) == 0.5
    assert toxicity.score(table.limit(0), none).count() == 0


def test_toxicity_of_held_out_documents(spark, sf01):
    from estatelens.llm.queries import document_toxicity

    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    held = document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.count("*")).first()
    assert held[0] > 0.93 and held[1] > 50


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Groups and links by comparing every token with every other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbols = tokenizer_alignment.byte_symbols()
    docs, count = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        bytes_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {b" " + text.encode()}:
            docs.append(([], [], "", []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            p, q = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
            i, j = p, q
        links = [(a[x], b[y]) for x in range(len(a)) for y in range(len(b))
                 if max(ends_a[x] - len(bytes_a[x]), ends_b[y] - len(bytes_b[y])) < min(ends_a[x], ends_b[y])]
        count.update(set(links))
        docs.append((a, b, ";".join(groups), links))
    best = {}
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return [(len(a), len(b), groups.count("|"), len(links), sum(count[k] == best[k[0]] for k in links), sum(count[k] for k in links),
             hashlib.sha256(groups.encode()).hexdigest() if a else "") for a, b, groups, links in docs]


def test_aligned_tokens_equal_plain_version(spark):
    rng = np.random.default_rng(3)
    texts = [*ODD, *("".join(rng.choice(list("abthe rION,é\n 12"), 60)) for _ in range(60)), "the house " * 40, "the house " * 40]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, groups int").repartition(3)
    got = tokenizer_alignment.link_totals(tokenizer_alignment.align(table)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts)
    assert tokenizer_alignment.link_totals(tokenizer_alignment.align(table.limit(0))).count() == 0


def test_common_ends_of_long_stretches():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 64, 500):
        ends = np.unique(np.append(rng.integers(1, 4 * size, size), 4 * size))
        other = np.unique(np.append(ends[rng.random(len(ends)) < 0.95], [4 * size, *rng.integers(1, 4 * size, size // 30)]))
        a, b = tokenizer_alignment.group_cuts(ends, other)
        assert ends[np.array(a) - 1].tolist() == other[np.array(b) - 1].tolist() == np.intersect1d(ends, other).tolist()
