"""The whole-log job judges existence and retirement at each request's seq."""

from __future__ import annotations

import os
import tempfile

from helpers import command, frame, listing, ts

from estatelens.plans.command_log import apply_command_log
from estatelens.sources.tables import read_table


def write_tables(spark, folder, tables):
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_mixed_log_in_seq_order(spark):
    base = tempfile.mkdtemp(prefix="log-test-")
    full = {"agent_id": "1", "title": "New", "price": "500", "district": "A", "neighborhood": "N",
            "property_type": "Flat", "gross_m2": "70", "net_m2": "55", "rooms": "2+1"}
    # Made-up customer sign-ups and requests for the test.
    write_tables(spark, base, {
        "agents": [{"agent_id": 1, "agent_name": "A"}],
        "listings": [listing(1, 100), listing(2, 200)],
        "feature_categories": [{"category_id": 1, "category_name": "C"}],
        "features": [{"feature_id": 1, "category_id": 1, "feature_name": "F"}],
        "listing_features": [],
        "customers": [{"customer_id": 1, "customer_name": "Ada", "email": "ada@x.example",
                       "password_hash": "h", "role": "customer", "registered_at": ts(0)}],
        "saved_listings": [{"customer_id": 1, "listing_id": 1, "saved_at": ts(0)}],
        "questions": [], "notifications": [], "price_log": [], "listing_log": [],
        "commands": [
            command(1, "SAVE", customer_id=2, listing_id=2),
            command(2, "REGISTER", payload={"customer_name": "Bo", "email": "bo@x.example", "password_hash": "h"}),
            command(3, "SAVE", customer_id=2, listing_id=2),
            command(4, "REPRICE", listing_id=3, new_price=600),
            command(5, "CREATE", payload=full),
            command(6, "REPRICE", listing_id=3, new_price=600),
            command(7, "REPRICE", listing_id=2, new_price=250),
            command(8, "RETIRE", listing_id=2),
            command(9, "REPRICE", listing_id=2, new_price=300),
            command(10, "SAVE", customer_id=1, listing_id=2),
            command(11, "ANSWER", question_id=1, payload={"answer": "early"}),
            command(12, "ASK", customer_id=2, listing_id=3, payload={"question": "Balcony?"}),
            command(13, "ANSWER", question_id=1, payload={"answer": "Yes"}),
            command(14, "FLY", customer_id=1),
            command(15, "REPRICE", listing_id=1, new_price=150),
            command(16, "PATCH", listing_id=1, payload={"price": "170"}),
            command(17, "REPRICE", listing_id=1, new_price=170),
            command(18, "PATCH", listing_id=1, payload={"price": "150", "rooms": "2+1"}),
            command(19, "UNSAVE", customer_id=1, listing_id=1),
            command(20, "SAVE", customer_id=1, listing_id=1),
            command(21, "SAVE", customer_id=2, listing_id=3),
            command(22, "REPRICE", listing_id=3, new_price=650),
            command(23, "UNSAVE", customer_id=2, listing_id=3),
            command(24, "REPRICE", listing_id=3, new_price=700),
        ],
    })
    out = tempfile.mkdtemp(prefix="log-out-")
    got = {r["seq"]: (r["op"], r["accepted"], r["reason"])
           for r in apply_command_log(spark, base, folder=out).collect()}
    assert got == {
        1: ("SAVE", False, "customer:unknown"), 2: ("REGISTER", True, None), 3: ("SAVE", True, None),
        4: ("REPRICE", False, "listing:unknown"), 5: ("CREATE", True, None), 6: ("REPRICE", True, None),
        7: ("REPRICE", True, None), 8: ("RETIRE", True, None), 9: ("REPRICE", False, "listing:retired"),
        10: ("SAVE", False, "listing:retired"), 11: ("ANSWER", False, "question:unknown"),
        12: ("ASK", True, None), 13: ("ANSWER", True, None), 14: ("FLY", False, "unknown_op"),
        15: ("REPRICE", True, None), 16: ("PATCH", True, None), 17: ("REPRICE", False, "no_change"),
        18: ("PATCH", True, None), 19: ("UNSAVE", True, None), 20: ("SAVE", True, None),
        21: ("SAVE", True, None), 22: ("REPRICE", True, None), 23: ("UNSAVE", True, None),
        24: ("REPRICE", True, None),
    }
    tables = os.path.join(out, "tables")
    listings = {r["listing_id"]: r for r in read_table(spark, tables, "listings").collect()}
    assert listings[2]["active"] is False and str(listings[2]["price"]) == "250.00"
    assert str(listings[3]["price"]) == "700.00"
    assert str(listings[1]["price"]) == "150.00"
    prices = [(str(r["old_price"]), str(r["new_price"]))
              for r in read_table(spark, tables, "price_log").orderBy("changed_at").collect()
              if r["listing_id"] == 1]
    assert prices == [("100.00", "150.00"), ("150.00", "170.00"), ("170.00", "150.00")]
    saved = {(r["customer_id"], r["listing_id"]): r["saved_at"]
             for r in read_table(spark, tables, "saved_listings").collect()}
    # Unsaved at 19 and saved again at 20; saved at 21 and unsaved at 23.
    assert saved == {(1, 1): ts(20)}
    notes = read_table(spark, tables, "notifications").collect()
    changed = sorted((n["customer_id"], n["listing_id"], n["created_at"]) for n in notes if n["kind"] == "CHANGED")
    # Watchers at each change: customer 2 watched listing 2 from seq 3 and listing 3 from 21 to 23;
    # customer 1 watched listing 1 until its UNSAVE at 19.
    assert changed == sorted([(2, 2, ts(7)), (1, 1, ts(15)), (1, 1, ts(16)), (1, 1, ts(18)), (2, 3, ts(22))])
    removed = [(n["customer_id"], n["listing_id"]) for n in notes if n["kind"] == "REMOVED"]
    assert removed == [(2, 2)]
    answered = read_table(spark, tables, "questions").collect()
    assert [(q["question_id"], q["status"], q["answer"]) for q in answered] == [(1, "ANSWERED", "Yes")]
