"""Fixed results for values that are easy to get slightly wrong."""

from __future__ import annotations

import pytest
from helpers import command, frame, listing
from pyspark.sql import functions as F

from estatelens.operators import analytics, quality
from estatelens.sources import files
from estatelens.streaming import jobs as streams


def test_prices_are_rounded_once(spark):
    rows = spark.createDataFrame([("100.00499999999999",), ("100.005",), ("7",), ("1.5e3",), ("1.0000499999999999e2",)], "p string")
    assert [str(r[0]) for r in rows.select(quality.money_value(F.col("p"))).collect()] == ["100.00", "100.01", "7.00", "1500.00", "100.00"]


def test_only_whole_json_arrays_are_lists(spark):
    rows = spark.createDataFrame([("[4, 5]",), ('["4"]',), ("[4] x",), ("[4]]",), ("['4']",), ("9",), ("[]",)], "v string")
    assert [r[0] for r in rows.select(quality.feature_id_items(F.col("v"))).collect()] == [
        ["4", "5"], ["4"], ["[4] x"], ["[4]]"], ["['4']"], ["9"], []]


def test_reach_counts_customers_once(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (1, 6), (2, 5), (None, 9)], "listing_id long, customer_id long")
    assert {tuple(r) for r in analytics.approx_listing_reach(rows).collect()} == {(1, 3, 2.0), (2, 1, 1.0)}


def test_clustered_listings_keep_empty_districts(spark, tmp_path):
    rows = [listing(i, 10, district=d) for i, d in enumerate(["", None, "Ardere"])]
    frame(spark, "listings", rows).write.parquet(str(tmp_path / "in" / "listings.parquet"))
    frame(spark, "listing_features", []).write.parquet(str(tmp_path / "in" / "listing_features.parquet"))
    got = files.cluster_listings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r["listing_id"]: r["district"] for r in got.collect()} == {0: "", 1: None, 2: "Ardere"}


@pytest.mark.parametrize("parts", [[[10, 9]], [[10], [9]]])
def test_a_rejected_request_does_not_hide_a_lower_valid_one(spark, tmp_path, parts):
    frame(spark, "listings", [listing(1, 40)]).write.parquet(str(tmp_path / "in" / "listings.parquet"))
    audit = streams.PriceAudit(str(tmp_path / "in"), str(tmp_path / "out"))
    for batch, seqs in enumerate(parts):
        audit(frame(spark, "commands", [
            command(s, "REPRICE", listing_id=1, new_price=0 if s == 10 else 50) for s in seqs]), batch)
    assert [r["seq"] for r in streams.read_batches(spark, audit.rows, streams.PRICE_OUT).collect()] == [9]
