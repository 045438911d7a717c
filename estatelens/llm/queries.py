"""Ready-to-run corpus jobs: functions of a session and a dataset folder, over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import (
    packing,
    piece_transducer,
    quality_classifier,
    simhash,
    target_resampling,
    tokenizer_alignment,
    top_k_search,
    toxicity,
    url_rules,
    wrapper_induction,
)
from estatelens.llm import repeated_passages as passages

URL_RULES = [
    url_rules.Rule("com/", "allow"),
    url_rules.Rule("example.com/en/", "block"),
    url_rules.Rule("www.example.com/en/", "allow"),
    url_rules.Rule("net/es/", "block"),
    url_rules.Rule("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that also occur elsewhere: sizes, spans, hash and text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return passages.span_digest(passages.remove_repeats(documents), passages.remaining_text().alias("text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the id of their group of near duplicates."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(documents)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products for every 20th vector, against all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), size=1024).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones outside the held-out fold."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(documents, labels.where(~quality_classifier.held_out()))
    return quality_classifier.score(documents, model).select(
        "doc_id", quality_classifier.held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that decides on it, and the verdict."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return wrapper_induction.extract(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    coded = piece_transducer.decode(piece_transducer.encode(documents))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic, learned from the labelled rows outside one fold."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = quality_classifier.held_out()
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn towards the words of the benchmark texts."""
    documents, target = (_table(spark, folder, name) for name in ("documents", "benchmark"))
    return target_resampling.resample(documents.select("doc_id", "text"), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of every document correspond, judged by the whole corpus."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return tokenizer_alignment.link_totals(tokenizer_alignment.align(documents))
