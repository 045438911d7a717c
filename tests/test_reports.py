"""Refreshed reports against reports made anew, on rows made up for the tests."""

from __future__ import annotations

import random

from compare import canon_rows
from helpers import frame, listing

from estatelens.operators import analytics, reports


def market(rng: random.Random, ids) -> dict[int, dict]:
    return {i: listing(i, rng.choice(["100", "250.5", "300", "0", "90000"]), agent_id=rng.choice([1, 2, 3, None]), active=rng.random() < 0.7,
                       district=rng.choice(["A", "B", "C", None]), net_m2=rng.choice([None, 0, 7, 80]), rooms=rng.choice([None, "1+1", "2+1", "3+1"]))
            for i in ids}


def test_refreshed_reports_equal_new_ones(spark):
    rng = random.Random(8)
    rows = market(rng, range(60))
    agents = frame(spark, "agents", [{"agent_id": i, "agent_name": f"A{i % 3}"} for i in range(1, 5)])
    first = frame(spark, "listings", list(rows.values()))
    states = {build: build(first) for build in (reports.district_state, reports.agent_state)}
    for ids in (range(50, 75), [3, 4, 5, 70], range(75)):
        changed = market(rng, ids)
        old, new = (frame(spark, "listings", [r[i] for i in ids if i in r]) for r in (rows, changed))
        states = {build: reports.refreshed(state, build, old, new).checkpoint() for build, state in states.items()}
        rows |= changed
        listings = frame(spark, "listings", list(rows.values()))
        districts, totals = states[reports.district_state], reports.agent_totals(states[reports.agent_state])
        for got, anew in (
                (reports.district_prices(districts), analytics.district_prices(listings)),
                (reports.room_pivot(districts), analytics.room_pivot(listings)),
                (analytics.portfolios_from_totals(agents, totals), analytics.agent_portfolios(agents, listings)),
                (analytics.summary_from_totals(agents, totals), analytics.agent_summary(agents, listings))):
            assert canon_rows(got.collect()) == canon_rows(anew.collect())
            assert got.columns == anew.columns


def test_changed_marks_new_and_different_districts(spark):
    before = reports.district_prices(reports.district_state(frame(spark, "listings", [
        listing(1, 100, district=None), listing(2, 100, district="A", net_m2=None), listing(3, 5, district="Gone")])))
    after = reports.district_prices(reports.district_state(frame(spark, "listings", [
        listing(1, 101, district=None), listing(2, 100, district="A", net_m2=None), listing(4, 5, district="New")])))
    assert {r["district"]: r["changed"] for r in reports.with_changed(after, before).collect()} == {None: True, "A": False, "New": True}
