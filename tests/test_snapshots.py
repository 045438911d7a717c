"""Snapshots find and copy what changed, on rows made up for the tests."""

from __future__ import annotations

import os

from helpers import frame, listing

from estatelens.sources.snapshots import bucketed, read_snapshot, update_snapshot, write_snapshot


def tables(spark, listings, pairs):
    return {"listings": frame(spark, "listings", listings),
            "listing_features": frame(spark, "listing_features", [{"listing_id": i, "feature_id": f} for i, f in pairs])}


def test_one_changed_value_copies_one_bucket(spark, tmp_path):
    rows = [listing(i, 100 + i) for i in range(200)]
    pairs = [(1, 1), (1, 2), (1, 2), (3, 1)]
    first = write_snapshot(spark, tables(spark, rows, pairs), str(tmp_path / "a"), buckets=8)
    swapped = [dict(r, city=r["neighborhood"], neighborhood=None) if r["listing_id"] == 7 else r for r in rows]
    second, changes = update_snapshot(spark, first, tables(spark, swapped, pairs), str(tmp_path / "b"), buckets=8)
    assert sorted(map(tuple, changes.collect())) == [("listing_features", 0, 0, 0, 3), ("listings", 0, 0, 1, 200)]
    assert len([d for d in os.listdir(tmp_path / "b" / "listings") if d.startswith("_bucket=")]) == 1
    assert not (tmp_path / "b" / "listing_features").exists()
    assert sorted(read_snapshot(spark, second, "listings").drop("_bucket").collect()) == sorted(tables(spark, swapped, pairs)["listings"].collect())
    third, changes = update_snapshot(spark, second, tables(spark, swapped[:-1] + [listing(900, 5)], pairs[1:] + [(4, 4)]), str(tmp_path / "c"), 8)
    assert sorted(map(tuple, changes.collect())) == [("listing_features", 1, 1, 0, 3), ("listings", 1, 1, 0, 200)]
    _, changes = update_snapshot(spark, third, tables(spark, swapped[:-1] + [listing(900, 5)], pairs[1:] + [(4, 4)]), str(tmp_path / "d"), 8)
    assert all(tuple(r)[1:4] == (0, 0, 0) for r in changes.collect())
    _, changes = update_snapshot(spark, third, tables(spark, [], []), str(tmp_path / "e"), 8)
    assert sorted(map(tuple, changes.collect())) == [("listing_features", 0, 3, 0, 0), ("listings", 0, 200, 0, 0)]


def test_pairs_are_made_distinct_once(spark):
    rows = bucketed(tables(spark, [], [(1, 1), (1, 1), (2, 1)])["listing_features"], "listing_features", 8)
    assert "Aggregate" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["listing_id"], r["feature_id"]) for r in rows.collect()) == [(1, 1), (2, 1)]
