"""Change jobs against a one-request-at-a-time version written in plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

from helpers import command, frame, listing, ts

from estatelens.operators import changes, customer_changes


def empty(spark, table):
    return frame(spark, table, [])


def reprice_one_by_one(prices: dict, active: dict, requests: list[dict]) -> dict:
    """seq → (accepted, reason, old_price), applying requests in seq order."""
    state = dict(prices)
    out = {}
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        new, lid = r["new_price"], r["listing_id"]
        if new is None:
            out[r["seq"]] = (False, "price:missing", None)
        elif new <= 0:
            out[r["seq"]] = (False, "price:not_positive", None)
        elif lid not in state:
            out[r["seq"]] = (False, "listing:unknown", None)
        elif not active[lid]:
            out[r["seq"]] = (False, "listing:retired", state[lid])
        elif new == state[lid]:
            out[r["seq"]] = (False, "no_change", state[lid])
        else:
            out[r["seq"]] = (True, None, state[lid])
            state[lid] = new
    return out


def run_reprice(spark, stored, requests, price_log=None, saved=None):
    return changes.reprice_listings(
        frame(spark, "commands", requests), frame(spark, "listings", stored),
        saved if saved is not None else empty(spark, "saved_listings"),
        price_log if price_log is not None else empty(spark, "price_log"),
        empty(spark, "listing_log"), empty(spark, "notifications"),
    )


def test_reprice_matches_one_by_one_version(spark):
    rng = random.Random(7)
    stored = [listing(i, 1000 * i, active=(i != 4)) for i in range(1, 6)]
    prices = {r["listing_id"]: r["price"] for r in stored}
    active = {r["listing_id"]: r["active"] for r in stored}
    requests = []
    for seq in range(1, 121):
        price = rng.choice([None, -5, 0, 1000, 2000, 3000, 2500.5])
        requests.append(command(seq, "REPRICE", listing_id=rng.choice([1, 1, 1, 2, 3, 4, 9]),
                                new_price=price, note="n"))
    requests += requests[:5]  # re-sent copies
    rows = run_reprice(spark, stored, requests).decisions.collect()
    want = reprice_one_by_one(prices, active, [
        {**r, "new_price": None if r.get("new_price") is None else Decimal(r["new_price"])} for r in requests
    ])
    got = {r["seq"]: (r["accepted"], r["reason"], r["old_price"]) for r in rows}
    assert got == want
    ids = sorted(r["log_id"] for r in rows if r["accepted"])
    assert ids == list(range(1, len(ids) + 1))


def test_reprice_price_sequence_and_percentage(spark):
    stored = [listing(1000, 40000)]
    reqs = [
        command(1, "REPRICE", listing_id=1000, new_price=41000, note="first"),
        command(2, "REPRICE", listing_id=1000, new_price=-1),
        command(3, "REPRICE", listing_id=1000, new_price=41000),
        command(4, "REPRICE", listing_id=1000, new_price=40000),
    ]
    saved = frame(spark, "saved_listings", [
        {"customer_id": 7, "listing_id": 1000, "saved_at": ts(0)},
        {"customer_id": 8, "listing_id": 1000, "saved_at": ts(0)},
    ])
    cs = run_reprice(spark, stored, reqs, saved=saved)
    got = {r["seq"]: r for r in cs.decisions.collect()}
    assert got[1]["change_pct"] == 2.5 and got[1]["watchers"] == 2
    assert got[3]["reason"] == "no_change"
    assert got[4]["accepted"] and got[4]["old_price"] == Decimal("41000.00")
    assert cs.tables["listings"].collect()[0]["price"] == Decimal("40000.00")
    notes = cs.tables["new_notifications"].collect()
    assert len(notes) == 4 and {n["kind"] for n in notes} == {"CHANGED"}
    assert sorted(n["notification_id"] for n in notes) == [1, 2, 3, 4]
    log = cs.tables["new_listing_log"].orderBy("log_id").collect()
    assert [(r["old_value"], r["new_value"]) for r in log] == [("40000", "41000"), ("41000", "40000")]


def test_reprice_split_batch_equals_one_batch(spark):
    stored = [listing(1, 100), listing(2, 200)]
    reqs = [command(s, "REPRICE", listing_id=1 + s % 2, new_price=[100, 150, 150, 200, 100][s % 5])
            for s in range(1, 21)]
    whole = {r["seq"]: (r["accepted"], r["reason"], r["old_price"], r["log_id"])
             for r in run_reprice(spark, stored, reqs).decisions.collect()}
    first = run_reprice(spark, stored, reqs[:9])
    nxt = [r.asDict() for r in first.tables["listings"].collect()]
    second = run_reprice(spark, nxt, reqs[9:], price_log=first.tables["new_price_log"])
    split = {r["seq"]: (r["accepted"], r["reason"], r["old_price"], r["log_id"])
             for r in first.decisions.unionByName(second.decisions).collect()}
    assert split == whole


def test_retire_twice_and_watchers(spark):
    stored = [listing(1, 100), listing(2, 200, active=False)]
    saved = frame(spark, "saved_listings", [
        {"customer_id": c, "listing_id": 1, "saved_at": ts(0)} for c in (1, 2, 3)
    ])
    reqs = [command(1, "RETIRE", listing_id=1), command(2, "RETIRE", listing_id=1),
            command(3, "RETIRE", listing_id=2), command(4, "RETIRE", listing_id=9)]
    cs = changes.retire_listings(frame(spark, "commands", reqs), frame(spark, "listings", stored), saved,
                                 empty(spark, "listing_log"), empty(spark, "notifications"))
    got = {r["seq"]: (r["accepted"], r["reason"], r["watchers"]) for r in cs.decisions.collect()}
    assert got == {1: (True, None, 3), 2: (False, "listing:retired", 0),
                   3: (False, "listing:retired", 0), 4: (False, "listing:unknown", 0)}
    assert cs.tables["saved_listings"].count() == 0
    assert cs.tables["new_notifications"].where("kind = 'REMOVED'").count() == 3
    log = cs.tables["new_listing_log"].collect()
    assert [(r["action"], r["field"], r["old_value"]) for r in log] == [("DELETE", "listing", "Listing 1 | 100 TL")]


def test_patch_sequence_sees_earlier_patches(spark):
    stored = [listing(1, 100, neighborhood="Old")]
    agents = frame(spark, "agents", [{"agent_id": 1, "agent_name": "A"}, {"agent_id": 2, "agent_name": "B"}])
    features = frame(spark, "features", [
        {"feature_id": i, "category_id": 1, "feature_name": f"F{i}"} for i in (1, 2, 3)
    ])
    pairs = frame(spark, "listing_features", [{"listing_id": 1, "feature_id": 2},
                                              {"listing_id": 1, "feature_id": 1}])
    reqs = [
        command(1, "PATCH", listing_id=1, payload={"neighborhood": " New "}),
        command(2, "PATCH", listing_id=1, payload={"neighborhood": "New"}),
        command(3, "PATCH", listing_id=1, payload={"price": "100.00", "rooms": "3+1"}),
        command(4, "PATCH", listing_id=1, payload={"feature_ids": "[2, 1]"}),
        command(5, "PATCH", listing_id=1, payload={"feature_ids": "[3, 1]", "agent_id": "2"}),
        command(6, "PATCH", listing_id=1, payload={"agent_id": "5"}),
        command(7, "PATCH", listing_id=1, payload={"title": ""}),
        command(8, "PATCH", listing_id=1, payload={"foo": "bar"}),
        command(9, "PATCH", listing_id=1, payload={"feature_ids": "[4]"}),
        command(10, "PATCH", listing_id=1, payload={"price": "120.50"}),
    ]
    cs = changes.patch_listings(
        frame(spark, "commands", reqs), frame(spark, "listings", stored), agents, features, pairs,
        empty(spark, "saved_listings"), empty(spark, "listing_log"), empty(spark, "price_log"),
        empty(spark, "notifications"),
    )
    got = {r["seq"]: (r["reason"], r["changed_fields"]) for r in cs.decisions.collect()}
    assert got == {
        1: (None, ["neighborhood"]), 2: ("no_change", []), 3: (None, ["rooms"]),
        4: ("no_change", []), 5: (None, ["agent_id", "features"]), 6: ("agent_id:unknown", []),
        7: ("title:blank", []), 8: ("empty", []), 9: ("feature_ids:unknown", []),
        10: (None, ["price"]),
    }
    after = cs.tables["listings"].collect()[0]
    assert (after["neighborhood"], after["rooms"], after["agent_id"], after["price"]) == (
        "New", "3+1", 2, Decimal("120.50"))
    assert sorted(r["feature_id"] for r in cs.tables["listing_features"].collect()) == [1, 3]
    log = {(r["field"], r["action"], r["old_value"], r["new_value"])
           for r in cs.tables["new_listing_log"].collect()}
    assert ("features", "FEATURE_UPDATE", "F1, F2", "F3, F1") in log
    assert ("price", "PRICE_UPDATE", "100", "120.5") in log
    assert ("neighborhood", "UPDATE", "Old", "New") in log
    price_rows = cs.tables["new_price_log"].collect()
    assert [(r["old_price"], r["new_price"], r["change_pct"]) for r in price_rows] == [
        (Decimal("100.00"), Decimal("120.50"), 20.5)]


def test_empty_feature_sets_are_logged_as_null(spark):
    agents = frame(spark, "agents", [{"agent_id": 1, "agent_name": "A"}])
    features = frame(spark, "features", [{"feature_id": 1, "category_id": 1, "feature_name": "F1"}])
    reqs = [command(1, "PATCH", listing_id=1, payload={"feature_ids": "[1]"}),
            command(2, "PATCH", listing_id=1, payload={"feature_ids": "[]"})]
    cs = changes.patch_listings(
        frame(spark, "commands", reqs), frame(spark, "listings", [listing(1, 100)]), agents, features,
        *[empty(spark, t) for t in ("listing_features", "saved_listings", "listing_log", "price_log", "notifications")])
    log = cs.tables["new_listing_log"].orderBy("log_id").collect()
    assert [(r["old_value"], r["new_value"]) for r in log] == [(None, "F1"), ("F1", None)]


def test_register_emails_taken_by_case_and_batch(spark):
    customers = frame(spark, "customers", [{"customer_id": 10, "customer_name": "X", "email": "a@x.example",
                                            "password_hash": "h", "role": "customer", "registered_at": ts(0)}])
    # Made-up sign-up requests for the test.
    reqs = [
        command(1, "REGISTER", payload={"customer_name": " Ayşe ", "email": " A@X.example ", "password_hash": "h"}),
        command(2, "REGISTER", payload={"customer_name": "Bora", "email": "b@x.example", "password_hash": "h"}),
        command(3, "REGISTER", payload={"customer_name": "Cem", "email": "B@x.example", "password_hash": "h"}),
        command(4, "REGISTER", payload={"customer_name": "  ", "email": "c@x.example", "password_hash": "h"}),
        command(5, "REGISTER", payload={"customer_name": "Deniz", "email": "no-at", "password_hash": "h"}),
        command(6, "REGISTER", payload={"customer_name": "Ece", "email": "e@x.example", "password_hash": ""}),
        command(7, "REGISTER", payload={"customer_name": "Filiz", "email": "f@x.example", "password_hash": "h"}),
    ]
    cs = customer_changes.register_customers(frame(spark, "commands", reqs), customers)
    got = {r["seq"]: (r["customer_id"], r["email"], r["reason"]) for r in cs.decisions.collect()}
    assert got == {
        1: (None, "a@x.example", "email:taken"), 2: (11, "b@x.example", None),
        3: (None, "b@x.example", "email:taken"), 4: (None, "c@x.example", "name:blank"),
        5: (None, "no-at", "email:invalid"), 6: (None, "e@x.example", "password:blank"),
        7: (12, "f@x.example", None),
    }


def test_save_repeat_is_confirmed_but_adds_once(spark):
    customers = frame(spark, "customers", [{"customer_id": 1, "customer_name": "A", "email": "a@x",
                                            "password_hash": "h", "role": "customer", "registered_at": ts(0)}])
    stored = [listing(5, 100), listing(6, 100, active=False)]
    reqs = [command(1, "SAVE", customer_id=1, listing_id=5), command(2, "SAVE", customer_id=1, listing_id=5),
            command(3, "SAVE", customer_id=2, listing_id=5), command(4, "SAVE", customer_id=1, listing_id=6),
            command(5, "SAVE", customer_id=1, listing_id=7)]
    cs = customer_changes.save_listings(frame(spark, "commands", reqs), customers,
                                        frame(spark, "listings", stored), empty(spark, "saved_listings"),
                                        empty(spark, "notifications"))
    got = {r["seq"]: (r["accepted"], r["reason"], r["new_pair"]) for r in cs.decisions.collect()}
    assert got == {1: (True, None, True), 2: (True, None, False), 3: (False, "customer:unknown", False),
                   4: (False, "listing:retired", False), 5: (False, "listing:unknown", False)}
    assert [(r["listing_id"], r["saved_at"]) for r in cs.tables["saved_listings"].collect()] == [(5, ts(1))]
    assert cs.tables["new_notifications"].count() == 2


def test_answer_last_wins_and_notifies_each(spark):
    questions = frame(spark, "questions", [
        {"question_id": 1, "customer_id": 3, "listing_id": 5, "question": "Q?", "status": "OPEN", "asked_at": ts(0)},
        {"question_id": 2, "customer_id": 4, "listing_id": None, "question": "Q2?", "status": "OPEN",
         "asked_at": ts(0)},
    ])
    reqs = [command(1, "ANSWER", question_id=1, payload={"answer": " first "}),
            command(2, "ANSWER", question_id=1, payload={"answer": "second"}),
            command(3, "ANSWER", question_id=2, payload={"answer": "  "}),
            command(4, "ANSWER", question_id=9, payload={"answer": "lost"})]
    cs = customer_changes.answer_questions(frame(spark, "commands", reqs), questions, empty(spark, "notifications"))
    after = {r["question_id"]: r for r in cs.tables["questions"].collect()}
    assert after[1]["answer"] == "second" and after[1]["status"] == "ANSWERED" and after[1]["answered_at"] == ts(2)
    assert after[2]["status"] == "OPEN" and after[2]["answer"] is None
    notes = cs.tables["new_notifications"].collect()
    assert [(n["customer_id"], n["listing_id"], n["kind"]) for n in notes] == [(3, 5, "ANSWER")] * 2
    reasons = {r["seq"]: r["reason"] for r in cs.decisions.collect()}
    assert reasons == {1: None, 2: None, 3: "answer:blank", 4: "question:unknown"}


def test_create_assigns_ids_and_logs(spark):
    stored = [listing(1009, 100)]
    agents = frame(spark, "agents", [{"agent_id": 1, "agent_name": "A"}])
    features = frame(spark, "features", [{"feature_id": i, "category_id": 1, "feature_name": f"F{i}"}
                                         for i in (1, 34, 78)])
    full = {"agent_id": "1", "title": "New flat", "price": "25000", "district": "A", "neighborhood": "N",
            "property_type": "Flat", "gross_m2": "70", "net_m2": "55", "rooms": "2+1"}
    reqs = [command(1, "CREATE", payload={**full, "feature_ids": "[1, 34, 78]"}),
            command(2, "CREATE", payload={**full, "agent_id": "9"}),
            command(3, "CREATE", payload={**full, "feature_ids": "[5]"}),
            command(4, "CREATE", payload=full)]
    cs = changes.create_listings(frame(spark, "commands", reqs), frame(spark, "listings", stored), agents,
                                 features, empty(spark, "listing_features"), empty(spark, "listing_log"))
    got = {r["seq"]: (r["listing_id"], r["reason"]) for r in cs.decisions.collect()}
    assert got == {1: (1010, None), 2: (None, "agent_id:unknown"), 3: (None, "feature_ids:unknown"),
                   4: (1011, None)}
    new = {r["listing_id"]: r for r in cs.tables["listings"].collect()}
    assert new[1010]["city"] == "İstanbul" and new[1010]["active"] is True
    log = [(r["log_id"], r["listing_id"], r["action"], r["new_value"])
           for r in cs.tables["new_listing_log"].orderBy("log_id").collect()]
    assert log == [(1, 1010, "CREATE", "New flat | 25000 TL"), (2, 1010, "FEATURE_UPDATE", "F1, F34, F78"),
                   (3, 1011, "CREATE", "New flat | 25000 TL")]


def test_watch_episodes_and_final_lists(spark):
    stored = frame(spark, "saved_listings", [{"customer_id": 1, "listing_id": 5, "saved_at": ts(0)}])
    saves = spark.createDataFrame(
        [(3, ts(3), 1, 5), (6, ts(6), 1, 5), (7, ts(7), 1, 5), (4, ts(4), 2, 5)],
        "seq bigint, ts timestamp_ntz, customer_id bigint, listing_id bigint")
    unsaves = frame(spark, "commands", [command(5, "UNSAVE", customer_id=1, listing_id=5),
                                        command(8, "UNSAVE", customer_id=2, listing_id=5)])
    episodes = {(r["customer_id"], r["_from_seq"], r["_to_seq"], r["saved_at"])
                for r in customer_changes.watch_episodes(stored, saves, unsaves).collect()}
    # Customer 1: stored until the UNSAVE at 5, again from the SAVE at 6; the SAVE at 3 and 7 repeat.
    assert episodes == {(1, None, 5, ts(0)), (1, 6, None, ts(6)), (2, 4, 8, ts(4))}
    final = {(r["customer_id"], r["saved_at"])
             for r in customer_changes.watch_lists_after(stored, saves, unsaves).collect()}
    assert final == {(1, ts(6))}


def test_notification_ids_follow_seq_field_and_customer(spark):
    rng = random.Random(6)
    saved = [(rng.randrange(12), rng.choice([1, 1, 1, 2, 3])) for _ in range(40)]
    events = [(seq, order, rng.choice([1, 2, 3, 4])) for seq in range(1, 20) for order in range(rng.randrange(3))]
    table = spark.createDataFrame(events, "seq long, _order int, listing_id long").selectExpr(
        "*", "'CHANGED' kind", "'s' subject", "concat(seq, ' ', _order) message", "timestamp_ntz'2026-07-01 00:00:00' created_at")
    stored = frame(spark, "notifications", [{"notification_id": 70}])
    pairs = frame(spark, "saved_listings", [{"customer_id": c, "listing_id": i} for c, i in saved])
    got = changes.tell_watchers(table, pairs, stored).orderBy("notification_id").collect()
    expected = [(c, i, f"{seq} {order}") for seq, order, i in sorted(events) for c in sorted({c for c, j in saved if j == i})]
    assert [(r["notification_id"], r["customer_id"], r["listing_id"], r["message"]) for r in got] == [
        (n, *row) for n, row in enumerate(expected, 71)]
