"""Upgrading an older dataset leaves what is already there alone."""

from __future__ import annotations

from helpers import frame, listing
from pyspark.sql import functions as F

from estatelens.sources import files


def test_upgrade_keeps_present_tables_and_repeats_without_change(spark, tmp_path):
    old, new, again = (str(tmp_path / name) for name in ("old", "new", "again"))
    frame(spark, "listings", [listing(1, 100)]).drop("active").write.parquet(f"{old}/listings.parquet")
    frame(spark, "customers", [{"customer_id": 7}]).withColumn("nickname", F.lit("x")).write.parquet(f"{old}/customers.parquet")
    assert [r.active for r in files.evolve_schema(spark, old, new).collect()] == [True]
    files.evolve_schema(spark, new, again)
    for folder in (new, again):
        assert [(r.customer_id, r.nickname) for r in spark.read.parquet(f"{folder}/customers.parquet").collect()] == [(7, "x")]
        assert spark.read.parquet(f"{folder}/notifications.parquet").isEmpty()
