"""Tokenizing, packing, search, scoring, rules, extraction and revisits on rows made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from estatelens.llm import (
    packing,
    phrase_fingerprint,
    piece_transducer,
    quality_classifier,
    revisits,
    top_k_search,
    url_rules,
    wrapper_induction,
)

ODD = ["a  b", " x ", "", None, "tab\t x", "é \n\n z", "don't  stop\n", "日本 🎉", "<|endoftext|> a", "kapı " * 900, "\x00 a", "   "]


def texts(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(None, "kapı", 1), (3, None, 1)], "doc_id long, text string, ids int")


def test_pieces_equal_the_library_and_decode(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = piece_transducer.decode(piece_transducer.encode(texts(spark))).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        assert (row["ids"], row["decoded"]) == (model.encode(row["text"] or ""), row["text"] or "")


def test_packed_pieces_hold_every_token_once(spark):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(texts(spark).where("doc_id is not null and text is not null").coalesce(1), size=64).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.concatenate(list(own.ids)).tolist() == [*model.encode(ODD[doc], add_special_tokens=False).ids, 0]
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert (pieces.groupby("sequence_id").length.sum() < 64).sum() <= 1
    assert packing.pack(texts(spark).limit(0)).count() == 0


def test_best_fit_takes_the_tightest_window():
    assert [sorted(w) for w in packing.best_fit([6, 5, 4, 5, 10, 3], 10)] == [[4], [0, 2], [1, 3], [5]]


def test_top_k_ties_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, -1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [0.5, 0.0]), (7, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_k_search.top_k(table.where("vec_id = 0"), table, k=2, candidate_rows=2).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 4096), (0, 2, 2, 4096)]
    assert top_k_search.top_k(table.limit(0), table).count() == 0


def test_top_k_equals_brute_force_with_repeated_queries(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(rng.integers(0, 60, 90), rng.normal(size=(90, 4)).round(1), strict=True)]
    rows += [(100, [1e9, 0.0, 0.0, 0.0]), (101, [1e17, 1.0, 0.0, 0.0]), (102, [-1e17, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    weights = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows]
    expected = []
    for i, own in weights:
        if i % 5 == 0:
            scores = [(-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(own, v, strict=True)))), j) for j, v in weights if j != i]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(sorted(scores)[:7], 1)]
    got = top_k_search.top_k(table.where("vec_id % 5 = 0"), table, k=7, candidate_rows=16, query_rows=4)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_vector_blocks_meet_in_many_tasks(spark):
    blocks = spark.range(40).selectExpr("id _block", "cast(string(id) as binary) ids", "cast('' as binary) weights", "2 width")
    asked = blocks.limit(3).selectExpr("ids _ids", "weights _weights", "width")
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        pairs = top_k_search.block_pairs(asked, blocks).select("_ids", "ids", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(pairs) == len({(bytes(p["_ids"]), bytes(p["ids"])) for p in pairs}) == 120
    assert len({p["task"] for p in pairs}) > 1


def test_classifier_learns_shouting(spark):
    rows = [(i, ("a quiet house near the sea " if i % 2 else "BUY!! NOW!! ") * (1 + i % 3), i % 2) for i in range(60)]
    table = spark.createDataFrame([*rows, (None, None, None), (99, "", 1)], "doc_id long, text string, label int")
    model = quality_classifier.fit(table.select("doc_id", "text"), table.where("doc_id < 40").select("doc_id", "label"))
    scored = quality_classifier.score(table.withColumnRenamed("label", "score2"), model).where("doc_id between 40 and 59").collect()
    assert all((r["score"] >= 0.5) == r["score2"] for r in scored)
    assert quality_classifier.fit(table.limit(0), table.select("doc_id", "label").limit(0)).score("x") == 0.5


def test_training_rows_are_found_in_many_tasks(spark):
    elsewhere = spark.sparkContext.accumulator(0)

    def seen(batches):
        elsewhere.add(int(TaskContext.get().partitionId() > 0))
        yield from batches

    table = spark.range(0, 60, 1, 4).selectExpr("id doc_id", "concat('text ', id) text").mapInArrow(seen, "doc_id long, text string")
    quality_classifier.fit(table, spark.range(60).selectExpr("id doc_id", "id % 2 label"))
    assert elsewhere.value == 3


def test_phrase_likeness(spark):
    base = " ".join(f"oda{i * 7919 % 1000}" for i in range(400))
    table = spark.createDataFrame([(base, base[:-300] + "x" * 300), ("", None), (base, "tamamen farklı")], "a string, b string")
    prints = phrase_fingerprint.add_fingerprints(table, {"a": "fa", "b": "fb"})
    near, empty, far = (r[0] for r in prints.select(phrase_fingerprint.likeness("fa", "fb")).collect())
    assert near > 0.7 and empty == 1.0 and far < 0.2


def test_url_rules(spark):
    rules = [url_rules.Rule("com/", "allow"), url_rules.Rule("a.com/x/", "block"), url_rules.Rule("b.com/en", "block")]
    urls = ["http://A.com/x/1?q", "https://m.a.com/x/", "http://ba.com/x/", "http://a.com", "http://b.com/english", "no url", None, "x://b.com/e#n"]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(table, rules).collect()}
    assert got == {
        0: ("a.com", "/x/1", "a.com/x/", "block"), 1: ("m.a.com", "/x/", "a.com/x/", "block"), 2: ("ba.com", "/x/", "com/", "allow"),
        3: ("a.com", "", None, "allow"), 4: ("b.com", "/english", "b.com/en", "block"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("b.com", "/e", "com/", "allow")}


def test_main_text_drops_furniture_and_template_lines(spark):
    def page(i: int) -> str:
        return (f"<html><head><title>t</title></head><body><header>Site</header><div class='sidebar'>side {i}</div><div id=main><h1>News {i}</h1>"
                f"<p>Body &amp; <b>text</b>\n {i}<p>More {i * i}</p><div>Read our magazine</div><ul class='comments'><li>nice {i}</ul></div>"
                f"<script>x()</script><footer>f</footer></body></html>")

    rows = [(i, "http://h.example/", page(i)) for i in range(12)] + [(20, None, None), (21, "http://h.example/", ""), (22, "x", "<p>only")]
    got = {r["page_id"]: r["text"] for r in wrapper_induction.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "News 3\nBody & text 3\nMore 9"
    assert (got[20], got[21], got[22]) == ("", "", "only")


def main_texts(spark, pages: list[str]) -> list[str]:
    """The main texts of some pages of one host."""
    table = spark.createDataFrame([(i, "http://h.example/", html) for i, html in enumerate(pages)], "page_id int, url string, html string")
    return [r["text"] for r in wrapper_induction.extract(table).orderBy("page_id").collect()]


def test_main_text_keeps_short_parts_beside_long_ones(spark):
    pages = [f"<body><div>Our site</div><article><div class=intro>Intro {i}</div><div class=text>{f'Long text {i} ' * 9}</div></article>"
             + "<section>Only here</section>" * (i == 5) for i in range(12)]
    assert main_texts(spark, pages) == [
        f"Intro {i}\n{f'Long text {i} ' * 9}".strip() + "\nOnly here" * (i == 5) for i in range(12)]


def test_main_text_inside_marked_wrappers(spark):
    starts = ["<form id=page>", "<div class='site-content has-sidebar'>", "<div class='elementor-widget-theme-post-content'>",
              "<form><div class='content has-sidebar'><div class=widget>"]
    for start in starts:
        pages = [f"<body><nav><a href=/>Home</a></nav><div>Our site</div>{start}<h1>News {i}</h1><p>{f'Text {i} ' * 5}</p>"
                 f"<div class=sidebar>side {i}</div><div class=comments>nice {i}</div>" for i in range(12)]
        assert main_texts(spark, pages) == [f"News {i}\n{f'Text {i} ' * 5}".strip() for i in range(12)]
    assert main_texts(spark, [f"<body>{starts[0]}<p>Alone"]) == ["Alone"]


def test_main_text_leaves_long_threads_out(spark):
    def page(i: int, wrap: str) -> str:
        thread = "".join(f"<li class=comment>Reader {i} {k} says that much more could be said here</li>" for k in range(30))
        return f"<body><div>Our site</div>{wrap}<h1>News {i}</h1><p>Short text {i}</p></div><ul class='comment-list'>{thread}</ul>"

    for wrap in ("<div>", "<div class='has-sidebar sidebar'>"):
        assert main_texts(spark, [page(i, wrap) for i in range(12)]) == [f"News {i}\nShort text {i}" for i in range(12)]


def test_template_lines_of_small_hosts(spark):
    def page(i: int) -> str:
        return f"<body><article><h1>News {i}</h1><p>{f'Text {i} ' * 5}</p><p>Quoted by all</p><div>Read our magazine</div></article>"

    for count in (2, 3, 9):
        assert main_texts(spark, [page(i) for i in range(count)]) == [
            f"News {i}\n{f'Text {i} ' * 5}".strip() + "\nQuoted by all" * (count < 6) for i in range(count)]
    copies = [f"<body><h1>One title</h1><p>{'The same long text. ' * 9}</p><p>Edit {i}</p>" for i in range(2)]
    assert all(text.startswith("One title\nThe same long text.") for text in main_texts(spark, copies))


def test_open_heads_and_items_end_where_html_ends_them():
    def lines(html: str) -> list[str]:
        return [text for _, text, _ in wrapper_induction.outline(html)[1]]

    for start in ("<body><p>", "<p>", "<span>", "", "</head><body><p>"):
        assert lines(f"<html><head><meta charset=utf-8><title>t</title><style>p{{}}</style>{start}All of it") == ["All of it"]
    assert lines("<title>t</title><p>No head") == ["No head"]
    assert lines("<ul><li>a<svg><path><li>b</ul><p>c") == ["a", "b", "c"]


def test_revisits_take_the_latest_earlier_response(spark):
    def row(name, day, kind, etag, body=None, url="http://Ev.example/a"):
        return name, url, datetime(2026, 1, day), kind, {"ETag": etag, "X": name}, body

    rows = [row("r1", 1, "response", "1", "one"), row("r3", 3, "response", "3", "three"), row("v1", 1, "revisit", "1"),
            row("v2", 2, "revisit", "W/1", url="https://ev.example:443/a#top"), row("v4", 4, "revisit", "1"), row("v5", 5, "revisit", None),
            ("v6", None, None, "revisit", None, None)]
    table = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, kind string, headers map<string,string>, body string")
    got = {r["record_id"]: (r["outcome"], r["refers_to"], r["body"]) for r in revisits.resolve(table).collect()}
    assert got == {"v1": ("missing", None, None), "v2": ("resolved", "r1", "one"), "v4": ("changed", "r3", None),
                   "v5": ("unchecked", "r3", "three"), "v6": ("missing", None, None)}
