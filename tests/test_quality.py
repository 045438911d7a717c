"""Payload cleaning and request validation on rows built here, one per edge case."""

from __future__ import annotations

from decimal import Decimal

from helpers import command, frame

from estatelens.operators import quality

FULL = {
    "agent_id": "1", "title": "Flat", "price": "25000", "district": "Ardere",
    "neighborhood": "Merkez", "property_type": "Flat", "gross_m2": "70", "net_m2": "55", "rooms": "2+1",
}


def cleaned(spark, payloads, op="CREATE"):
    rows = [command(i + 1, op, payload=p, listing_id=1) for i, p in enumerate(payloads)]
    out = quality.clean_listings(frame(spark, "commands", rows)).orderBy("seq").collect()
    return out


def test_full_mode_reasons_follow_field_order(spark):
    cases = [
        FULL,
        {k: v for k, v in FULL.items() if k != "title"},
        {**FULL, "title": "   "},
        {**FULL, "title": None},
        {**FULL, "price": "70.5x"},
        {**FULL, "price": "nan"},
        {**FULL, "price": "inf"},
        {**FULL, "price": "-1"},
        {**FULL, "price": "0"},
        {**FULL, "gross_m2": "70.5"},
        {**FULL, "net_m2": "-3"},
        {**FULL, "agent_id": "x", "price": "-1"},
        {**FULL, "city": "  "},
        {**FULL, "price": " 1e3 ", "unknown_key": "ignored"},
    ]
    got = cleaned(spark, cases)
    assert [r["reason"] for r in got] == [
        None, "title:missing", "title:blank", "title:blank", "price:not_number",
        "price:not_number", "price:not_number", "price:not_positive", "price:not_positive",
        "gross_m2:not_number", "net_m2:not_positive", "agent_id:not_number", None, None,
    ]
    assert got[0]["city"] == "İstanbul"
    assert got[12]["city"] is None
    assert got[13]["price"] == Decimal("1000.00")
    assert got[1]["title"] is None and got[1]["price"] is None


def test_partial_mode_needs_no_fields_and_keeps_present_keys(spark):
    got = cleaned(spark, [{"net_m2": " 174 ", "title": "", "zzz": "1"}, {}], op="PATCH")
    assert got[0]["accepted"] and got[0]["net_m2"] == 174 and got[0]["title"] is None
    assert got[0]["present"] == ["title", "net_m2"]
    assert got[1]["accepted"] and got[1]["present"] == []


def test_price_rounds_half_up(spark):
    got = cleaned(spark, [{**FULL, "price": "100.005"}, {**FULL, "price": "100.004"}])
    assert [r["price"] for r in got] == [Decimal("100.01"), Decimal("100.00")]


def test_feature_id_lists(spark):
    values = ['[3, "1", "", 3]', "5", "", None, "x", "[0]", "[null, 2]", "[[1]]", "[70.5]",
              ' [ 4 , "-2", 9 ] ', '["+7"]']
    rows = [command(i + 1, "PATCH", listing_id=1, payload={"feature_ids": v}) for i, v in enumerate(values)]
    rows.append(command(99, "PATCH", listing_id=1, payload={"title": "no list"}))
    got = quality.clean_feature_ids(frame(spark, "commands", rows)).orderBy("seq").collect()
    assert len(got) == len(values)
    assert [(r["reason"], r["feature_ids"]) for r in got] == [
        (None, [3, 1]), (None, [5]), (None, []), (None, []),
        ("feature_ids:not_number", None), ("feature_ids:not_positive", None), (None, [2]),
        ("feature_ids:not_number", None), ("feature_ids:not_number", None),
        ("feature_ids:not_positive", None), (None, [7]),
    ]


def test_validate_commands_reasons_and_resent_copies(spark):
    rows = [
        command(1, "SAVE", customer_id=5, listing_id=7),
        command(1, "SAVE", customer_id=5, listing_id=7),
        command(2, "SAVE", listing_id=7),
        command(3, "PATCH", listing_id=7),
        command(4, "save", customer_id=5, listing_id=7),
        command(5, "REGISTER", payload={}),
        command(6, "REPRICE", listing_id=7),
    ]
    got = quality.validate_commands(frame(spark, "commands", rows)).orderBy("seq").collect()
    assert [(r["seq"], r["accepted"], r["reason"]) for r in got] == [
        (1, True, None), (2, False, "missing:customer_id"), (3, False, "missing:payload"),
        (4, False, "unknown_op"), (5, True, None), (6, False, "missing:new_price"),
    ]


def test_payload_values_are_trimmed_once(spark):
    rows = frame(spark, "commands", [command(1, "CREATE", payload={**FULL, "title": " Flat "})])
    out = quality.clean_listings(rows)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transform_values") == 1 and plan.count("(?U)") == 1
    assert out.first()["title"] == "Flat"
