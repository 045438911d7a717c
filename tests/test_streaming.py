"""Streams equal their batch forms across micro-batches, restarts and batches that run again."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import canon_rows
from conftest import data_dir
from helpers import command, frame, listing, ts

from estatelens.operators import changes
from estatelens.plans import jobs
from estatelens.sources.tables import read_table
from estatelens.streaming import jobs as streams
from estatelens.streaming.state import WHOLE_EVERY, VersionedState


def same_rows(a, b) -> bool:
    return canon_rows(a.collect()) == canon_rows(b.select(*a.columns).collect())


def write_parts(commands, folder, parts=4):
    """The request log as several files in seq ranges, oldest first."""
    bounds = commands.selectExpr("min(seq) lo", "max(seq) hi").first()
    step = (bounds["hi"] - bounds["lo"]) // parts + 1
    files = []
    for i in range(parts):
        lo = bounds["lo"] + i * step
        part = os.path.join(folder, f"part{i}")
        commands.where(f"seq >= {lo} AND seq < {lo + step}").coalesce(1).write.parquet(part)
        files.append([os.path.join(part, name) for name in os.listdir(part) if name.endswith(".parquet")])
    return files


def deliver(files, landing, start=0):
    for i, file in enumerate(files, start):
        os.link(file, os.path.join(landing, f"{i}-{os.path.basename(file)}"))


@pytest.fixture(scope="module")
def log_parts(spark):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    files = write_parts(read_table(spark, data_dir("sf0.001"), "commands"), folder)
    return [file for part in files for file in part]


def run_with_restart(spark, job, log_parts):
    """Two micro-batches, a stop, and two more from the checkpoint."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    deliver(log_parts[:2], landing)
    job(spark, data_dir("sf0.001"), source=landing, folder=out, max_files_per_trigger=1)
    deliver(log_parts[2:], landing, 2)
    return job(spark, data_dir("sf0.001"), source=landing, folder=out, max_files_per_trigger=1)


def test_price_audit_equals_batch_job(spark, log_parts):
    streamed = run_with_restart(spark, streams.stream_price_audit, log_parts)
    columns = ["seq", "listing_id", "old_price", "new_price", "change_pct"]
    assert same_rows(streamed.select(columns), jobs.reprice_listings(spark, data_dir("sf0.001")).where("accepted"))


def test_field_audit_equals_batch_job(spark, log_parts):
    streamed = run_with_restart(spark, streams.stream_field_audit, log_parts)
    t = jobs.Tables(spark, data_dir("sf0.001"))
    batch = changes.patch_listings(t.commands, t.listings, t.agents, t.features, t.listing_features,
                                   t.saved_listings, t.listing_log, t.price_log, t.notifications)
    columns = ["listing_id", "field", "action", "old_value", "new_value", "changed_at"]
    assert same_rows(streamed.select(columns), batch.tables["new_listing_log"])


def test_watch_lists_do_not_depend_on_micro_batches(spark, log_parts):
    streamed = run_with_restart(spark, streams.stream_saved_listings, log_parts)
    assert same_rows(streamed, streams.stream_saved_listings(spark, data_dir("sf0.001")))


def test_intake_over_micro_batches(spark, log_parts):
    intake = run_with_restart(spark, streams.stream_command_intake, log_parts)
    assert same_rows(intake, jobs.validate_commands(spark, data_dir("sf0.001")))


def write_market(spark, folder):
    frame(spark, "listings", [listing(1, 100), listing(2, 50, active=False)]).write.parquet(f"{folder}/listings.parquet")
    frame(spark, "customers", [{"customer_id": 7}]).write.parquet(f"{folder}/customers.parquet")
    frame(spark, "saved_listings", []).write.parquet(f"{folder}/saved_listings.parquet")


def test_batch_that_runs_again_changes_nothing(spark):
    base, out = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    write_market(spark, base)
    audit = streams.PriceAudit(base, out)
    audit(frame(spark, "commands", [command(1, "REPRICE", listing_id=1, new_price=110)]), 0)
    second = frame(spark, "commands", [
        command(1, "REPRICE", listing_id=1, new_price=110),  # sent again
        command(2, "REPRICE", listing_id=1, new_price=110),
        command(3, "REPRICE", listing_id=1, new_price=120),
        command(4, "REPRICE", listing_id=2, new_price=70)])
    for _ in range(2):
        audit(second, 1)
        rows = streams.read_batches(spark, audit.rows, streams.PRICE_OUT).orderBy("seq").collect()
        assert [(r.seq, int(r.old_price), int(r.new_price)) for r in rows] == [(1, 100, 110), (3, 110, 120)]
        assert [(int(r.price), r.last_seq) for r in audit.state.latest(spark).collect()] == [(120, 3)]


def test_watch_list_keeps_first_save_after_last_removal(spark):
    base, out = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    write_market(spark, base)
    lists = streams.WatchLists(base, out)

    def apply(batch_id, *requests):
        lists(frame(spark, "commands", [command(seq, op, customer_id=7, listing_id=1) for seq, op in requests]), batch_id)
        return [(r.present, r.saved_at, r.last_seq) for r in lists.state.latest(spark).collect()]

    assert apply(0, (1, "SAVE"), (2, "UNSAVE"), (3, "SAVE"), (4, "SAVE")) == [(True, ts(3), 4)]
    assert apply(1, (5, "SAVE"), (2, "UNSAVE")) == [(True, ts(3), 5)]
    assert apply(2, (6, "UNSAVE")) == [(False, None, 6)]
    assert apply(3, (7, "SAVE")) == [(True, ts(7), 7)]


def test_state_over_many_versions(spark):
    state = VersionedState(tempfile.mkdtemp(prefix="stream-test-"), "k bigint, v bigint", ("k",))
    expected, history = {}, []
    for batch in range(2 * WHOLE_EVERY + 2):
        history.append(dict(expected))
        changed = {} if batch == 3 else {batch % 5: batch, 100 + batch: batch}
        state.write(spark.createDataFrame(list(changed.items()), "k bigint, v bigint"), batch)
        expected |= changed
    assert dict(state.latest(spark).collect()) == expected
    for batch in (0, 1, 4, WHOLE_EVERY, WHOLE_EVERY + 1, 2 * WHOLE_EVERY + 1):
        assert dict(state.before(spark, batch).collect()) == history[batch]
