"""A mixed request log, applied as a whole, against a plain version that applies one request at a time.

The market and all requests are made up for the test.
"""

from __future__ import annotations

import os
import random
from decimal import Decimal

from helpers import command, frame, listing, ts

from estatelens.plans.command_log import apply_command_log
from estatelens.sources.tables import read_table

FEATURES = {1: "Lift", 2: "Garden", 3: "Gym"}


class PlainLog:
    """The same rules, one request after the other, over dictionaries."""

    def __init__(self, listings, customers, saved, questions):
        self.listings = {r["listing_id"]: dict(r, features=[]) for r in listings}
        self.customers, self.emails = set(customers), {f"c{c}@x.example" for c in customers}
        self.saved = dict(saved)
        self.questions = {q: [c, None, "OPEN"] for q, c in questions.items()}
        self.notes, self.log, self.prices = [], [], []

    def tell(self, customer, listing_id, kind, at):
        self.notes.append([customer, listing_id, kind, at, False])

    def watchers(self, listing_id):
        return sorted(c for c, i in self.saved if i == listing_id)

    def change(self, row, field, old, new, at):
        if field == "price":
            self.prices.append((row["listing_id"], old, new, at))
        self.log.append((row["listing_id"], field, None if old is None else str(old), None if new is None else str(new), at))
        for c in self.watchers(row["listing_id"]):
            self.tell(c, row["listing_id"], "CHANGED", at)

    def apply(self, r) -> bool:
        op, at, payload = r["op"], r["ts"], r.get("payload") or {}
        row = self.listings.get(r.get("listing_id"))
        open_ = row is not None and row["active"]
        if op == "REGISTER":
            if payload["email"] in self.emails:
                return False
            self.emails.add(payload["email"])
            self.customers.add(max(self.customers) + 1)
        elif op == "CREATE":
            new = max(self.listings) + 1
            self.listings[new] = {"listing_id": new, "title": payload["title"], "price": Decimal(payload["price"]), "active": True, "features": []}
            self.log.append((new, None, None, f"{payload['title']} | {payload['price']} TL", at))
        elif op == "PATCH":
            if not open_:
                return False
            given = {"title": payload.get("title"), "price": payload.get("price") and Decimal(payload["price"])}
            changed = [f for f, v in given.items() if v is not None and v != row[f]]
            ids = [int(i) for i in payload["feature_ids"].strip("[]").split(",") if i] if "feature_ids" in payload else row["features"]
            if not changed and sorted(ids) == sorted(row["features"]):
                return False
            for f in changed:
                self.change(row, f, row[f], given[f], at)
                row[f] = given[f]
            if sorted(ids) != sorted(row["features"]):
                def names(x):
                    return ", ".join(FEATURES[i] for i in x) or None
                self.change(row, "features", names(sorted(row["features"])), names(ids), at)
                row["features"] = ids
        elif op == "REPRICE":
            if not open_ or r["new_price"] == row["price"]:
                return False
            self.change(row, "price", row["price"], r["new_price"], at)
            row["price"] = r["new_price"]
        elif op == "RETIRE":
            if not open_:
                return False
            row["active"] = False
            self.log.append((row["listing_id"], "listing", f"{row['title']} | {row['price']} TL", None, at))
            for c in self.watchers(row["listing_id"]):
                self.tell(c, row["listing_id"], "REMOVED", at)
                del self.saved[c, row["listing_id"]]
        elif op == "SAVE":
            if r["customer_id"] not in self.customers or not open_:
                return False
            self.saved.setdefault((r["customer_id"], r["listing_id"]), at)
            self.tell(r["customer_id"], r["listing_id"], "SAVED", at)
        elif op == "UNSAVE":
            self.saved.pop((r["customer_id"], r["listing_id"]), None)
        elif op == "ASK":
            if r["customer_id"] not in self.customers or not open_:
                return False
            self.questions[max(self.questions) + 1] = [r["customer_id"], r["listing_id"], "OPEN"]
        elif op == "ANSWER":
            if r["question_id"] not in self.questions:
                return False
            asker, about, _ = self.questions[r["question_id"]]
            self.questions[r["question_id"]][2] = payload["answer"]
            self.tell(asker, about, "ANSWER", at)
        elif op == "MARK_READ":
            for note in self.notes:
                note[4] |= note[0] == r["customer_id"]
        return True


def requests(rng: random.Random, count: int) -> list[dict]:
    out = []
    for seq in range(1, count + 1):
        op = rng.choice(["PATCH", "PATCH", "REPRICE", "REPRICE", "SAVE", "SAVE", "SAVE", "UNSAVE", "RETIRE", "CREATE", "REGISTER", "ASK",
                         "ANSWER", "MARK_READ"])
        fields = {"customer_id": rng.randrange(1, 9), "listing_id": rng.randrange(1, 14), "question_id": rng.randrange(1, 8)}
        if op == "CREATE":
            payload = {"agent_id": "1", "title": f"New {seq}", "price": str(rng.randrange(1, 4) * 100), "district": "A", "neighborhood": "N",
                       "property_type": "Flat", "gross_m2": "70", "net_m2": "55", "rooms": "2+1"}
            fields = {"payload": payload}
        elif op == "REGISTER":
            email = f"c{rng.randrange(1, 14)}@x.example"
            fields = {"payload": {"customer_name": "Made up", "email": email, "password_hash": "h"}}
        elif op == "PATCH":
            values = {"title": rng.choice("ABC"), "price": str(rng.randrange(1, 4) * 100), "feature_ids": rng.choice(["[]", "[2,1]", "[3]"])}
            fields["payload"] = {k: values[k] for k in rng.sample(sorted(values), rng.randrange(1, 4))}
        elif op == "REPRICE":
            fields["new_price"] = rng.randrange(1, 4) * 100
        elif op in ("ASK", "ANSWER"):
            fields["payload"] = {"question": "Is it free?", "answer": f"Answer {seq}"}
        out.append(command(seq, op, **fields))
    return out


def test_whole_log_equals_one_request_at_a_time(spark, tmp_path):
    log = requests(random.Random(11), 260)
    listings = [listing(i, 100 * (1 + i % 3), active=i != 5) for i in range(1, 9)]
    customers, saved, questions = range(1, 6), {(1, 1): ts(0), (2, 1): ts(0), (2, 3): ts(0)}, {1: 1, 2: 4}
    tables = {
        "agents": [{"agent_id": 1, "agent_name": "A"}], "listings": listings,
        "feature_categories": [{"category_id": 1, "category_name": "C"}],
        "features": [{"feature_id": i, "category_id": 1, "feature_name": n} for i, n in FEATURES.items()], "listing_features": [],
        "customers": [{"customer_id": c, "customer_name": "Made up", "email": f"c{c}@x.example", "password_hash": "h", "role": "customer",
                       "registered_at": ts(0)} for c in customers],
        "saved_listings": [{"customer_id": c, "listing_id": i, "saved_at": t} for (c, i), t in saved.items()],
        "questions": [{"question_id": q, "customer_id": c, "question": "Free?", "status": "OPEN", "asked_at": ts(0)} for q, c in questions.items()],
        "notifications": [], "price_log": [], "listing_log": [], "commands": [*log, log[3], log[70]],
    }
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    plain = PlainLog([{k: r[k] for k in ("listing_id", "title", "price", "active")} for r in listings], customers, saved, questions)
    accepted = {r["seq"]: plain.apply(r) for r in log}

    out = str(tmp_path / "out")
    assert {r["seq"]: r["accepted"] for r in apply_command_log(spark, str(tmp_path), folder=out).collect()} == accepted

    def table(name, *columns):
        return [tuple(r[c] for c in columns) for r in read_table(spark, os.path.join(out, "tables"), name).orderBy(columns[0]).collect()]

    assert table("listings", "listing_id", "title", "price", "active") == [
        (i, r["title"], r["price"], r["active"]) for i, r in sorted(plain.listings.items())]
    assert sorted(table("listing_features", "listing_id", "feature_id")) == sorted(
        (i, f) for i, r in plain.listings.items() for f in r["features"])
    assert {(c, i): t for c, i, t in table("saved_listings", "customer_id", "listing_id", "saved_at")} == plain.saved
    assert table("price_log", "log_id", "listing_id", "old_price", "new_price", "changed_at") == [
        (n, *row) for n, row in enumerate(plain.prices, 1)]
    assert table("listing_log", "log_id", "listing_id", "field", "old_value", "new_value", "changed_at") == [
        (n, *row) for n, row in enumerate(plain.log, 1)]
    assert table("notifications", "notification_id", "customer_id", "listing_id", "kind", "created_at", "is_read") == [
        (n, *row) for n, row in enumerate(plain.notes, 1)]
    assert [(q, c, i) for q, c, i in table("questions", "question_id", "customer_id", "listing_id")] == [
        (q, c, i) for q, (c, i, _) in sorted(plain.questions.items())]
    assert [c for c, in table("customers", "customer_id")] == sorted(plain.customers)
