"""Reads of chosen customers, and ranks inside districts, on small frames."""

from __future__ import annotations

from helpers import frame, listing, ts

from estatelens.operators import analytics, customers

AGENT = {"agent_id": 1, "agent_name": "Mira"}


def test_chosen_customers_read_the_same_rows(spark):
    listings = frame(spark, "listings", [listing(i, 100 * i, active=i != 3) for i in (1, 2, 3)])
    agents = frame(spark, "agents", [AGENT])
    saved = frame(spark, "saved_listings", [
        {"customer_id": c, "listing_id": i, "saved_at": ts(i)} for c in (7, 8) for i in (1, 2, 3)])
    questions = frame(spark, "questions", [
        {"question_id": q, "customer_id": c, "listing_id": i, "question": "Parking?", "status": "OPEN", "asked_at": ts(q)}
        for q, c, i in ((1, 7, 1), (2, 7, None), (3, 8, 2), (4, 7, 99))])
    details = customers.saved_listing_details(saved, listings, agents, [7]).orderBy("position").collect()
    assert [(r["customer_id"], r["position"], r["listing_id"]) for r in details] == [(7, 1, 2), (7, 2, 1)]
    asked = customers.customer_questions(questions, listings, [7]).orderBy("position").collect()
    assert [(r["question_id"], r["title"]) for r in asked] == [(4, None), (2, None), (1, "Listing 1")]
    assert customers.customer_questions(questions, listings, []).count() == 0
    people = frame(spark, "customers", [{"customer_id": c, "customer_name": f"C{c}"} for c in (7, 8)])
    inbox = frame(spark, "notifications", [])
    page = customers.customer_dashboard(people, saved, listings, agents, questions, inbox, customer_ids=[8]).collect()
    assert [(r["customer_id"], list(r["saved_ids"]), len(r["saved"]), len(r["questions"])) for r in page] == [(8, [3, 2, 1], 2, 1)]


def test_equal_prices_share_a_district_rank(spark):
    rows = [(1, 50, "A"), (2, 70, "A"), (3, 70, "A"), (4, 60, "A"), (5, 10, "B"), (6, 20, None), (7, 30, None)]
    listings = frame(spark, "listings", [listing(i, p, district=d) for i, p, d in rows])
    ranked = analytics.listing_ranking_full(listings, frame(spark, "agents", [AGENT])).collect()
    assert {r["listing_id"]: r["district_rank"] for r in ranked} == {1: 4, 2: 1, 3: 1, 4: 3, 5: 1, 6: 2, 7: 1}
