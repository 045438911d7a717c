"""Recommendations against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from helpers import frame, listing, ts

from estatelens.operators.recommendations import also_saved


def plain(saves: set[tuple], active: set[int], k: int) -> list[tuple]:
    lists = defaultdict(set)
    for customer, listing_id in saves:
        if customer is not None and listing_id in active:
            lists[customer].add(listing_id)
    common = Counter((a, b) for own in lists.values() for a in own for b in own if a != b)
    best = defaultdict(list)
    for (a, b), n in common.items():
        best[a].append((-n, b))
    return sorted((a, i, b, -n) for a, found in best.items() for i, (n, b) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize(("long_list", "block_sets"), [(500, 1024), (6, 4), (1, 7)])
def test_also_saved_equals_plain_version(spark, long_list, block_sets):
    rng = random.Random(4)
    saves = [(c, rng.randrange(40)) for c in range(30) for _ in range(rng.choice([1, 2, 4, 9, 25]))]
    saves += [(None, 1), (None, 2), (7, 999), saves[0]]
    rows = [{"customer_id": c, "listing_id": i, "saved_at": ts(0)} for c, i in saves]
    listings = [listing(i, 100, active=i % 9 > 0) for i in range(40)]
    got = also_saved(frame(spark, "saved_listings", rows), frame(spark, "listings", listings), 3, long_list, block_sets)
    assert sorted(map(tuple, got.collect())) == plain(set(saves), {i for i in range(40) if i % 9}, 3)


def test_a_very_long_list_makes_no_pairs(spark):
    saved = spark.range(100000).selectExpr("1L customer_id", "id listing_id").union(spark.sql("select 2L, 7L union all select 2L, 99999L"))
    listings = spark.range(100000).selectExpr("id listing_id", "true active")
    got = also_saved(saved, listings, 2)
    rows = {(r["listing_id"], r["position"]): (r["other_id"], r["common"]) for r in got.where("listing_id in (0, 7, 500, 99999)").collect()}
    assert rows == {(0, 1): (1, 1), (0, 2): (2, 1), (7, 1): (99999, 2), (7, 2): (0, 1),
                    (500, 1): (0, 1), (500, 2): (1, 1), (99999, 1): (7, 2), (99999, 2): (0, 1)}
    assert got.count() == 200000
