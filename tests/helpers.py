"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from estatelens.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 7, 1, 9, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def frame(spark, table: str, rows: list[dict]):
    """A frame under a stored table's schema; missing columns are null."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def listing(listing_id, price, agent_id=1, active=True, district="Ardere", **extra):
    row = {
        "listing_id": listing_id, "agent_id": agent_id, "title": f"Listing {listing_id}",
        "price": Decimal(str(price)), "city": "İstanbul", "district": district,
        "neighborhood": "Merkez", "property_type": "Flat", "gross_m2": 100, "net_m2": 80,
        "rooms": "2+1", "active": active,
    }
    row.update(extra)
    return row


def command(seq, op, minute=None, **fields):
    row = {"seq": seq, "ts": ts(seq if minute is None else minute), "op": op, "actor": "tester"}
    row.update(fields)
    if "new_price" in row and row["new_price"] is not None:
        row["new_price"] = Decimal(str(row["new_price"]))
    return row
