"""Laws the jobs promise: idempotent upgrades, exact round trips, order and partition independence."""

from __future__ import annotations

import os
import tempfile

from compare import canon_rows
from conftest import data_dir
from helpers import command, frame, listing, ts
from pyspark.sql import functions as F

from estatelens.operators import changes, customer_changes, quality
from estatelens.sources import files
from estatelens.sources.schemas import SCHEMAS
from estatelens.sources.tables import read_table


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (the frames here are small)."""
    return canon_rows(a.collect()) == canon_rows(b.select(*a.columns).collect())


def test_evolve_schema_adds_flag_and_tables_and_is_idempotent(spark):
    old = tempfile.mkdtemp(prefix="old-dataset-")
    rows = [listing(1, 100), listing(2, 200)]
    legacy = frame(spark, "listings", rows).drop("active")
    legacy.write.parquet(os.path.join(old, "listings.parquet"))
    first_dir, second_dir = tempfile.mkdtemp(prefix="evolved-"), tempfile.mkdtemp(prefix="evolved-")
    first = files.evolve_schema(spark, old, os.path.join(first_dir, "out"))
    assert [r["active"] for r in first.orderBy("listing_id").collect()] == [True, True]
    for name in files.CUSTOMER_TABLES:
        assert read_table(spark, os.path.join(first_dir, "out"), name).count() == 0
    second = files.evolve_schema(spark, os.path.join(first_dir, "out"), os.path.join(second_dir, "out"))
    assert same_rows(first, second)


def test_load_fills_defaults_without_dropping_rows(spark):
    src = tempfile.mkdtemp(prefix="raw-")
    tables = {name: [] for name in SCHEMAS if name != "commands"}
    tables["listings"] = [listing(1, 100, active=None), listing(2, 100, active=False)]
    tables["customers"] = [{"customer_id": 1, "customer_name": "A", "email": "a@x", "password_hash": "h",
                            "role": None, "registered_at": ts(0)}]
    tables["questions"] = [{"question_id": 1, "customer_id": 1, "question": "Q", "status": None,
                            "asked_at": ts(0)}] * 2
    tables["notifications"] = [{"notification_id": 1, "customer_id": 1, "kind": "SAVED", "subject": "s",
                                "message": "m", "is_read": None, "created_at": ts(0)}]
    for name, rows in tables.items():
        frame(spark, name, rows).write.parquet(os.path.join(src, f"{name}.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="loaded-"), "out")
    counts = {r["table_name"]: r["rows"] for r in files.load_tables(spark, src, target).collect()}
    assert counts["listings"] == 2 and counts["questions"] == 2
    assert [r["active"] for r in read_table(spark, target, "listings").orderBy("listing_id").collect()] == [True, False]
    assert read_table(spark, target, "customers").first()["role"] == "customer"
    assert {r["status"] for r in read_table(spark, target, "questions").collect()} == {"OPEN"}
    assert read_table(spark, target, "notifications").first()["is_read"] is False


def test_exports_round_trip_the_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name, export, read in (("questions", files.export_json, files.read_json),
                               ("listings", files.export_csv, files.read_csv),
                               ("listing_log", files.export_json, files.read_json)):
        source = read_table(spark, odd, name)
        path = export(source, os.path.join(tempfile.mkdtemp(prefix="export-"), name))
        assert same_rows(read(spark, path, SCHEMAS[name]), source), name


def test_validation_ignores_row_order_and_partitioning(spark):
    base = data_dir("sf0.001")
    commands = read_table(spark, base, "commands")
    one = quality.validate_commands(commands.coalesce(1))
    shuffled = quality.validate_commands(commands.orderBy(F.rand(5)).repartition(11))
    assert same_rows(one.select("seq", "op", "ts", "accepted", "reason"),
                     shuffled.select("seq", "op", "ts", "accepted", "reason"))


def test_change_decisions_cover_every_request_once(spark):
    base = data_dir("sf0.01")
    t = {name: read_table(spark, base, name) for name in SCHEMAS}
    cs = changes.reprice_listings(t["commands"].repartition(5), t["listings"], t["saved_listings"],
                                  t["price_log"], t["listing_log"], t["notifications"])
    distinct = t["commands"].where("op = 'REPRICE'").select("seq").distinct().count()
    decisions = cs.decisions
    assert decisions.count() == distinct == decisions.select("seq").distinct().count()
    accepted = decisions.where("accepted").count()
    assert accepted + cs.rejected.count() == distinct
    assert cs.tables["new_price_log"].count() == accepted


def test_patch_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    t = {name: read_table(spark, base, name) for name in SCHEMAS}

    def run(commands):
        return changes.patch_listings(commands, t["listings"], t["agents"], t["features"], t["listing_features"],
                                      t["saved_listings"], t["listing_log"], t["price_log"],
                                      t["notifications"])

    a = run(t["commands"].coalesce(1))
    b = run(t["commands"].orderBy(F.rand(3)).repartition(9))
    assert same_rows(a.decisions, b.decisions)
    assert same_rows(a.tables["new_listing_log"], b.tables["new_listing_log"])


def test_register_split_batch_equals_one_batch(spark):
    customers = frame(spark, "customers", [])
    # Made-up sign-up requests for the test.
    reqs = [command(s, "REGISTER", payload={"customer_name": f"N{s}", "email": f"u{s % 3}@x.example",
                                            "password_hash": "h"}) for s in range(1, 10)]
    whole = {r["seq"]: (r["customer_id"], r["reason"]) for r in
             customer_changes.register_customers(frame(spark, "commands", reqs), customers).decisions.collect()}
    first = customer_changes.register_customers(frame(spark, "commands", reqs[:4]), customers)
    second = customer_changes.register_customers(frame(spark, "commands", reqs[4:]), first.tables["customers"])
    split = {r["seq"]: (r["customer_id"], r["reason"])
             for r in first.decisions.unionByName(second.decisions).collect()}
    assert split == whole
