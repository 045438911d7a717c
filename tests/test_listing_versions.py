"""Dated versions of listings agree with the table as restored for single moments."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir
from helpers import frame, listing, ts

from estatelens.operators.market_history import listing_versions, listings_as_of
from estatelens.sources.tables import read_table

MOMENTS = ["2023-01-01 00:00:00", "2024-06-01 12:00:00", "2025-07-01 00:00:00", "2026-06-30 23:59:59", "2027-01-01 00:00:00"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_restored_tables(spark, folder):
    listings, log = (read_table(spark, data_dir(folder), name) for name in ("listings", "listing_log"))
    versions = listing_versions(listings, log).cache()
    busy = log.groupBy("changed_at").count().orderBy("changed_at").limit(40).collect()[-1].changed_at
    for moment in [*MOMENTS, str(busy)]:
        at = f"timestamp_ntz '{moment}'"
        covering = versions.where(f"(valid_from is null or valid_from <= {at}) and (valid_to is null or valid_to > {at})")
        restored = listings_as_of(listings, log, moment)
        covering = covering.select(restored.columns)
        assert covering.exceptAll(restored).isEmpty() and restored.exceptAll(covering).isEmpty()
    assert versions.where("valid_from >= valid_to").isEmpty()


def test_versions_of_one_listing(spark):
    def entry(log_id, minute, action, field=None, old=None, listing_id=1):
        return {"log_id": log_id, "listing_id": listing_id, "action": action, "field": field, "old_value": old, "changed_at": ts(minute)}

    listings = frame(spark, "listings", [listing(1, 120, active=False), listing(2, 5)])
    log = frame(spark, "listing_log", [
        entry(1, 0, "CREATE"), entry(2, 10, "PRICE_UPDATE", "price", "100"), entry(3, 20, "UPDATE", "rooms", "2+1"),
        entry(5, 30, "UPDATE", "city", "later"), entry(4, 30, "UPDATE", "city", None), entry(6, 40, "DELETE", "listing"),
        entry(7, 5, "CREATE", listing_id=9)])
    got = [(r.listing_id, r.version, r.valid_from, r.valid_to, int(r.price), r.city, r.active)
           for r in listing_versions(listings, log).orderBy("listing_id", "version").collect()]
    assert got == [
        (1, 1, ts(0), ts(10), 100, None, True), (1, 2, ts(10), ts(30), 120, None, True),
        (1, 3, ts(30), ts(40), 120, "İstanbul", True), (1, 4, ts(40), None, 120, "İstanbul", False),
        (2, 1, None, None, 5, "İstanbul", True)]
    assert isinstance(got[0][2], dt.datetime)
