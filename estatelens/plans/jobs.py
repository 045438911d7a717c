"""Ready-to-run jobs: each reads a dataset folder and runs one operator.

Every function takes a session and the folder that holds the tables, applies
the operator with its standard parameters (which callers may override), and
returns the result as a lazy DataFrame. Jobs whose purpose is to write tables
do so under the session's checkpoint folder and return what they wrote, read
back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import changes as changes_
from estatelens.operators import (
    analytics,
    answers,
    customer_changes,
    customers,
    features,
    history,
    market_history,
    quality,
    recommendations,
    reports,
    search,
)
from estatelens.plans import command_log
from estatelens.session import work_dir
from estatelens.sources import files, snapshots
from estatelens.sources.schemas import SCHEMAS, STORED_TABLES
from estatelens.sources.sinks import Outputs, materialize
from estatelens.sources.tables import Tables

SEARCH_DISTRICTS = ("Ardere", "Artepe")


def commands_of(t: Tables, *ops: str) -> DataFrame:
    """The request log's rows of the given kinds."""
    return t.commands.where(F.col("op").isin(list(ops)))


def active_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings that are not soft-deleted (a null flag counts as retired)."""
    return search.active_listings(Tables(spark, base_dir).listings)


def search_listings(spark: SparkSession, base_dir: str, max_price=50000,
                    districts=SEARCH_DISTRICTS, feature="Balcony", limit=50) -> DataFrame:
    """Active listings with their agent, filtered, dearest first, limited."""
    t = Tables(spark, base_dir)
    return search.search_listings(
        t.listings, t.agents, t.listing_features, t.features,
        max_price=max_price, districts=districts, feature=feature, limit=limit,
    )


def list_listings(spark: SparkSession, base_dir: str, sort="price_desc", limit=20) -> DataFrame:
    """The first k active listings with an agent, in one of four sort orders."""
    t = Tables(spark, base_dir)
    return search.list_listings(t.listings, t.agents, sort=sort, limit=limit)


def budget_filter(spark: SparkSession, base_dir: str, max_price=50000,
                  districts=SEARCH_DISTRICTS) -> DataFrame:
    """Listings within a budget in chosen districts; no agent join, no active filter."""
    return search.budget_filter(Tables(spark, base_dir).listings, max_price, districts)


def price_band(spark: SparkSession, base_dir: str, low=100000, high=250000) -> DataFrame:
    """Active listings with low ≤ price ≤ high."""
    return search.price_band(Tables(spark, base_dir).listings, low, high)


def unit_prices(spark: SparkSession, base_dir: str, exact=False) -> DataFrame:
    """Price per gross and net m², whole numbers, for listings with both areas positive."""
    return search.unit_prices(Tables(spark, base_dir).listings, exact=exact)


def listing_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing, retired included, with its agent's name and phone."""
    t = Tables(spark, base_dir)
    return search.listing_contacts(t.listings, t.agents)


def listing_details(spark: SparkSession, base_dir: str, exact=False) -> DataFrame:
    """Active listings with unit prices (2 places) and agent contact details."""
    t = Tables(spark, base_dir)
    return search.listing_details(t.listings, t.agents, exact=exact)


def listings_with_features(spark: SparkSession, base_dir: str,
                           names=("Balcony", "Sea view", "Garden")) -> DataFrame:
    """Distinct (title, price, feature, category) for listings having any named feature."""
    t = Tables(spark, base_dir)
    return search.listings_with_features(
        t.listings, t.listing_features, t.features, t.feature_categories, names
    )


def agent_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """All agents in id order, as stored."""
    return search.agent_directory(Tables(spark, base_dir).agents)


def listing_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings named by PATCH requests, as the edit form loads them."""
    t = Tables(spark, base_dir)
    return search.listing_lookup(commands_of(t, "PATCH"), t.listings, t.agents, t.listing_features)


def newest_listings(spark: SparkSession, base_dir: str, limit=200) -> DataFrame:
    """The k active listings with the highest ids, with agent, city and feature ids."""
    t = Tables(spark, base_dir)
    return search.newest_listings(t.listings, t.agents, t.listing_features, limit=limit)


def customer_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers matching the e-mails of REGISTER requests."""
    t = Tables(spark, base_dir)
    emails = commands_of(t, "REGISTER").select(F.col("payload")["email"].alias("email"))
    return search.customer_lookup(emails, t.customers)


def formatted_report(spark: SparkSession, base_dir: str, grouping="en") -> DataFrame:
    """Active listings made display-ready: label, grouped price, placeholders, initials."""
    t = Tables(spark, base_dir)
    return search.formatted_report(t.listings, t.agents, grouping)


def agent_portfolios(spark: SparkSession, base_dir: str, include_inactive=False) -> DataFrame:
    """Count and total price of active listings per agent name (namesakes merge)."""
    t = Tables(spark, base_dir)
    return analytics.agent_portfolios(t.agents, t.listings, include_inactive=include_inactive)


def agent_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent id: count, total, average, min and max of active prices; zeros when idle."""
    t = Tables(spark, base_dir)
    return analytics.agent_summary(t.agents, t.listings)


def portfolio_threshold(spark: SparkSession, base_dir: str, min_count=100,
                        min_total=10000000) -> DataFrame:
    """Agent summaries whose count or total reaches a threshold (both inclusive)."""
    t = Tables(spark, base_dir)
    return analytics.portfolio_threshold(t.agents, t.listings, min_count, min_total)


def district_prices(spark: SparkSession, base_dir: str, exact=False) -> DataFrame:
    """Per district of active listings: count, average, min, max, range, mean net unit price."""
    return analytics.district_prices(Tables(spark, base_dir).listings, exact=exact)


def room_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: active listings with rooms '1+1', '2+1', anything else, and all."""
    return analytics.room_pivot(Tables(spark, base_dir).listings)


def headline_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active listings with a known agent, distinct agent names and districts among them."""
    t = Tables(spark, base_dir)
    return analytics.headline_counts(t.listings, t.agents)


def approx_headline_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """headline_counts with the two distinct counts estimated by HyperLogLog++."""
    t = Tables(spark, base_dir)
    return analytics.approx_headline_counts(t.listings, t.agents)


def listing_ranking(spark: SparkSession, base_dir: str, k=100) -> DataFrame:
    """The k dearest active listings, with district rank and overall position."""
    return analytics.listing_ranking(Tables(spark, base_dir).listings, k)


def listing_ranking_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """District rank and overall position for every active listing with an agent."""
    t = Tables(spark, base_dir)
    return analytics.listing_ranking_full(t.listings, t.agents)


def agent_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agents ranked by total price and by count; ties share a rank and leave gaps."""
    t = Tables(spark, base_dir)
    return analytics.agent_ranking(t.agents, t.listings)


def portfolio_vs_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each agent name's total as a percentage of the largest total; 0 if that is not positive."""
    t = Tables(spark, base_dir)
    return analytics.portfolio_vs_leader(t.agents, t.listings)


def analytics_report(spark: SparkSession, base_dir: str, limit=10) -> DataFrame:
    """Four limited analytics sections stacked as (section, position, key, m1, m2, m3)."""
    t = Tables(spark, base_dir)
    return analytics.analytics_report(t.listings, t.agents, limit)


def approx_district_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per district of active listings."""
    return analytics.approx_district_price_quantiles(Tables(spark, base_dir).listings)


def approx_listing_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications per listing and an estimate of distinct customers reached."""
    return analytics.approx_listing_reach(Tables(spark, base_dir).notifications)


def feature_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (active listing, category): feature names in id order joined by ', '."""
    t = Tables(spark, base_dir)
    return features.feature_strings(t.listings, t.listing_features, t.features, t.feature_categories)


def feature_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active listing: categories in id order, each with its feature names sorted."""
    t = Tables(spark, base_dir)
    return features.feature_groups(t.listings, t.listing_features, t.features, t.feature_categories)


def feature_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category with features: (name, id) pairs in name order, then id."""
    t = Tables(spark, base_dir)
    return features.feature_catalog(t.feature_categories, t.features)


def listing_feature_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ascending distinct feature ids per listing; [] when it has none."""
    t = Tables(spark, base_dir)
    return search.listing_feature_ids(t.listings, t.listing_features)


def search_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter options: distinct districts and property types of active listings, all feature names."""
    t = Tables(spark, base_dir)
    return features.search_facets(t.listings, t.features)


def saved_listing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's saved listing ids, newest save first; no active filter."""
    return customers.saved_listing_ids(Tables(spark, base_dir).saved_listings)


def saved_listing_details(spark: SparkSession, base_dir: str,
                          customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Each customer's saved active listings with agent name and save time, newest first."""
    t = Tables(spark, base_dir)
    return customers.saved_listing_details(t.saved_listings, t.listings, t.agents, customer_ids)


def customer_questions(spark: SparkSession, base_dir: str,
                       customer_ids: Iterable[int] | None = None) -> DataFrame:
    """Each customer's questions with the listing title, newest first."""
    t = Tables(spark, base_dir)
    return customers.customer_questions(t.questions, t.listings, customer_ids)


def question_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """All questions of known customers: open ones first, then newest first, numbered."""
    t = Tables(spark, base_dir)
    return customers.question_queue(t.questions, t.customers, t.listings)


def question_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions named by ANSWER requests, with the queue's columns."""
    t = Tables(spark, base_dir)
    return customers.question_lookup(commands_of(t, "ANSWER"), t.questions, t.customers, t.listings)


def notification_inbox(spark: SparkSession, base_dir: str, k=50) -> DataFrame:
    """The first k notifications per customer: unread first, then newest, with the title."""
    t = Tables(spark, base_dir)
    return customers.notification_inbox(t.notifications, t.listings, k)


def saved_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved or not, for the (customer, listing) pairs of SAVE requests."""
    t = Tables(spark, base_dir)
    return customers.saved_flags(commands_of(t, "SAVE"), t.saved_listings)


def customer_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: saved active listings, questions, open questions, unread notifications."""
    t = Tables(spark, base_dir)
    return customers.customer_counters(
        t.customers, t.saved_listings, t.listings, t.questions, t.notifications
    )


def customer_dashboard(spark: SparkSession, base_dir: str, inbox_k=50,
                       customer_ids: Iterable[int] | None = None) -> DataFrame:
    """One nested record per customer: profile, saved ids and listings, questions, inbox."""
    t = Tables(spark, base_dir)
    return customers.customer_dashboard(
        t.customers, t.saved_listings, t.listings, t.agents, t.questions, t.notifications, inbox_k,
        customer_ids,
    )


def listing_watchers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchers per saved listing, with the listing's active flag (null when unknown)."""
    t = Tables(spark, base_dir)
    return customers.listing_watchers(t.saved_listings, t.listings)


def price_history(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Price log rows of existing listings (retired included) with the current title."""
    t = Tables(spark, base_dir)
    return history.price_history(t.price_log, t.listings, limit)


def listing_history(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Every field log row with the listing's current title where one exists."""
    t = Tables(spark, base_dir)
    return history.listing_history(t.listing_log, t.listings, limit)


def latest_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing, its price log row with the highest log_id."""
    return history.latest_price_change(Tables(spark, base_dir).price_log)


def price_log_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does each listing's latest logged price equal its current price?"""
    t = Tables(spark, base_dir)
    return history.price_log_reconcile(t.price_log, t.listings)


def load_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the stored tables under fixed schemas, fill defaults, write them as typed tables."""
    return files.load_tables(spark, base_dir)


def evolve_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upgrade an older dataset: add the active flag and supply missing customer tables."""
    return files.evolve_schema(spark, base_dir)


def snapshot_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy every stored table to a new folder; report source and copy row counts."""
    return files.snapshot_tables(spark, base_dir)


def cluster_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite listings partitioned by district and sorted by price, and the bridge by feature."""
    return files.cluster_listings(spark, base_dir)


def export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions written as JSON lines, read back under their schema."""
    path = files.export_json(Tables(spark, base_dir).questions, work_dir(spark, "export_json"))
    return files.read_json(spark, path, SCHEMAS["questions"])


def export_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings written as CSV, read back under their schema."""
    path = files.export_csv(Tables(spark, base_dir).listings, work_dir(spark, "export_csv"))
    return files.read_csv(spark, path, SCHEMAS["listings"])


def validate_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the request log: accepted requests by op, the rest to quarantine."""
    checked = materialize(quality.validate_commands(Tables(spark, base_dir).commands))
    out = Outputs(spark, "validate_commands")
    out.write("accepted", checked.where("accepted").drop("accepted", "reason"), ("op",))
    out.write("quarantine", checked.where("NOT accepted").drop("accepted"))
    return checked.select("seq", "op", "ts", "accepted", "reason")


def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean CREATE and PATCH payloads; write accepted rows and quarantine the rest."""
    cleaned = materialize(quality.clean_listings(Tables(spark, base_dir).commands))
    out = Outputs(spark, "clean_listings")
    out.write("accepted", cleaned.where("accepted"))
    out.write("quarantine", cleaned.where("NOT accepted").select("seq", "mode", "reason", "present"))
    return cleaned


def clean_feature_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CREATE or PATCH request with a feature_ids key: cleaned list or the first fault."""
    return quality.clean_feature_ids(Tables(spark, base_dir).commands)


def check_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dangling references; the offending rows of each check go to quarantine."""
    t = Tables(spark, base_dir)
    out = Outputs(spark, "check_references")
    for child, column, parent, key in quality.REFERENCES:
        out.write(f"{child}__{column}", quality.orphan_rows(t, child, column, parent, key))
    return quality.check_references(t)


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated primary keys, repeated e-mails, and nulls in required columns."""
    return quality.check_constraints(Tables(spark, base_dir))


def write_change_set(spark: SparkSession, purpose: str, changes) -> DataFrame:
    """Write a change job's next tables and rejects; return its decisions, read back."""
    out = Outputs(spark, purpose)
    decisions = materialize(changes.decisions)
    out.write("decisions", decisions)
    for name, frame in changes.tables.items():
        out.write(name, frame)
    out.write("quarantine", changes.rejected)
    return out.read("decisions")


def register_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register customers; an e-mail taken by a stored customer or an earlier request rejects."""
    t = Tables(spark, base_dir)
    return write_change_set(
        spark, "register_customers", customer_changes.register_customers(t.commands, t.customers)
    )


def save_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add watch-list pairs; the first save time stays; every accepted request is confirmed."""
    t = Tables(spark, base_dir)
    changes = customer_changes.save_listings(
        t.commands, t.customers, t.listings, t.saved_listings, t.notifications
    )
    return write_change_set(spark, "save_listings", changes)


def unsave_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The watch lists without every pair an UNSAVE request names."""
    t = Tables(spark, base_dir)
    out = Outputs(spark, "unsave_listings")
    out.write("saved_listings", customer_changes.unsave_listings(t.commands, t.saved_listings))
    return out.read("saved_listings")


def assign_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ASK request gets the next question id, in seq order."""
    t = Tables(spark, base_dir)
    return customer_changes.assign_ids(t.commands, t.questions)


def ask_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append OPEN questions; a named listing must exist and be active."""
    t = Tables(spark, base_dir)
    changes = customer_changes.ask_questions(t.commands, t.customers, t.listings, t.questions)
    return write_change_set(spark, "ask_questions", changes)


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The next questions table after the ANSWER requests."""
    t = Tables(spark, base_dir)
    changes = customer_changes.answer_questions(t.commands, t.questions, t.notifications)
    out = Outputs(spark, "answer_questions")
    out.write("decisions", materialize(changes.decisions))
    for name, frame in changes.tables.items():
        out.write(name, frame)
    out.write("quarantine", changes.rejected)
    return out.read("questions")


def mark_notifications_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every notification of a customer named by a MARK_READ request becomes read."""
    t = Tables(spark, base_dir)
    out = Outputs(spark, "mark_notifications_read")
    out.write("notifications", customer_changes.mark_notifications_read(t.commands, t.notifications))
    return out.read("notifications").select("notification_id", "customer_id", "is_read")


def reprice_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply REPRICE requests in seq order, with both logs and watcher notifications."""
    t = Tables(spark, base_dir)
    changes = changes_.reprice_listings(
        t.commands, t.listings, t.saved_listings, t.price_log, t.listing_log, t.notifications
    )
    return write_change_set(spark, "reprice_listings", changes)


def retire_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Soft-delete listings: clear active, tell and drop their watchers, log the deletion."""
    t = Tables(spark, base_dir)
    changes = changes_.retire_listings(
        t.commands, t.listings, t.saved_listings, t.listing_log, t.notifications
    )
    return write_change_set(spark, "retire_listings", changes)


def create_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate CREATE requests, number accepted ones and append listings, pairs and logs."""
    t = Tables(spark, base_dir)
    changes = changes_.create_listings(
        t.commands, t.listings, t.agents, t.features, t.listing_features, t.listing_log
    )
    return write_change_set(spark, "create_listings", changes)


def patch_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply partial PATCH requests in seq order with field and price audits and fan-out."""
    t = Tables(spark, base_dir)
    changes = changes_.patch_listings(
        t.commands, t.listings, t.agents, t.features, t.listing_features, t.saved_listings,
        t.listing_log, t.price_log, t.notifications,
    )
    return write_change_set(spark, "patch_listings", changes)


def price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing whose price differs between the stored and the repriced image."""
    t = Tables(spark, base_dir)
    return changes_.price_audit(t.listings, t.commands)


def field_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text audit rows for the fields the last parseable PATCH of each active listing changes."""
    t = Tables(spark, base_dir)
    return changes_.field_audit(t.listings, t.commands)


def notify_watchers(spark: SparkSession, base_dir: str, since="2026-06-30 00:00:00") -> DataFrame:
    """One CHANGED notification per recent field change and per watcher of the listing."""
    t = Tables(spark, base_dir)
    return changes_.notify_watchers(t.listing_log, t.saved_listings, since)


def replace_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next feature pairs: the last valid feature list of each patched active listing wins."""
    t = Tables(spark, base_dir)
    out = Outputs(spark, "replace_features")
    out.write("listing_features", changes_.replace_features(
        t.commands, t.listings, t.features, t.listing_features
    ))
    return out.read("listing_features")


def feature_set_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does each PATCH's cleaned feature list differ from the stored set? Added and removed ids."""
    t = Tables(spark, base_dir)
    return changes_.feature_set_diff(t.commands, t.listing_features)


def apply_command_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the whole request log to all tables; return (seq, op, accepted, reason) per request."""
    return command_log.apply_command_log(spark, base_dir)


def admin_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admin start page in one job: (section, position, key, detail as JSON)."""
    return command_log.admin_overview(spark, base_dir)


def listings_as_of(spark: SparkSession, base_dir: str, moment="2025-07-01 00:00:00") -> DataFrame:
    """The listings table as it stood at a past moment, written to a new folder."""
    t = Tables(spark, base_dir)
    out = Outputs(spark, "listings_as_of")
    out.write("listings", market_history.listings_as_of(t.listings, t.listing_log, moment))
    return out.read("listings")


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full history of every listing as dated versions."""
    t = Tables(spark, base_dir)
    return market_history.listing_versions(t.listings, t.listing_log)


def suggest_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft answers for the open questions from earlier answers to the same question."""
    return answers.suggest_answers(Tables(spark, base_dir).questions)


def merge_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge accounts that share an e-mail address; one row per account merged into another."""
    t = Tables(spark, base_dir)
    merged, tables = customer_changes.merge_customers(t.customers, t.saved_listings, t.questions, t.notifications)
    out = Outputs(spark, "merge_customers")
    out.write("decisions", merged)
    for name, frame in tables.items():
        out.write(name, frame)
    return out.read("decisions")


def listing_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: the logged price path in time order and its total change."""
    return market_history.listing_price_trend(Tables(spark, base_dir).price_log)


def stale_listings(spark: SparkSession, base_dir: str, cutoff="2025-07-01 00:00:00") -> DataFrame:
    """Active listings without a logged change since a cutoff, per agent."""
    t = Tables(spark, base_dir)
    return market_history.stale_listings(t.listings, t.agents, t.price_log, t.listing_log, cutoff)


def district_price_trend(spark: SparkSession, base_dir: str, first_month="2024-01-01",
                         last_month="2026-06-01") -> DataFrame:
    """Month by month average price per district over the listings that are active now."""
    t = Tables(spark, base_dir)
    return market_history.district_price_trend(t.listings, t.price_log, first_month, last_month)


def saved_price_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved listings that have become cheaper since the customer saved them."""
    t = Tables(spark, base_dir)
    return market_history.saved_price_drops(t.saved_listings, t.listings, t.price_log)


def time_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district: number of withdrawn adverts and how many days they stood."""
    t = Tables(spark, base_dir)
    return market_history.time_on_market(t.listing_log, t.listings)


def _after_log(spark: SparkSession, base_dir: str) -> Tables:
    """The tables as the request log leaves them."""
    folder = work_dir(spark, "apply_command_log")
    command_log.apply_command_log(spark, base_dir, folder)
    return Tables(spark, os.path.join(folder, "tables"))


def update_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Back up all tables, apply the request log, and bring the backup up to date: changes per table."""
    t, after = Tables(spark, base_dir), _after_log(spark, base_dir)
    backup = snapshots.write_snapshot(spark, {name: t[name] for name in STORED_TABLES})
    return snapshots.update_snapshot(spark, backup, {name: after[name] for name in STORED_TABLES})[1]


def refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the district, room and agent reports up to date with the request log's changes.

    Returns the district report with `changed`; all reports and what the next refresh starts from
    are written.
    """
    t, after = Tables(spark, base_dir), _after_log(spark, base_dir)
    # Every accepted change to a listing is in its log.
    last = t.listing_log.select(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    touched = materialize(after.listing_log.where(F.col("log_id") > last).select("listing_id").distinct())
    old, new = (x.listings.join(touched, "listing_id", "left_semi") for x in (t, after))
    out = Outputs(spark, "refresh_reports")
    out.write("stored_districts", reports.district_state(t.listings))
    out.write("stored_agents", reports.agent_state(t.listings))
    out.write("district_state", reports.refreshed(out.read("stored_districts"), reports.district_state, old, new))
    out.write("agent_state", reports.refreshed(out.read("stored_agents"), reports.agent_state, old, new))
    districts, agents = out.read("district_state"), out.read("agent_state")
    out.write("district_prices", reports.with_changed(
        reports.district_prices(districts), reports.district_prices(out.read("stored_districts"))))
    out.write("room_pivot", reports.room_pivot(districts))
    totals = reports.agent_totals(agents)
    out.write("agent_portfolios", analytics.portfolios_from_totals(t.agents, totals))
    out.write("agent_summary", analytics.summary_from_totals(t.agents, totals))
    out.write("agent_ranking", analytics.ranking_from_summary(out.read("agent_summary")))
    return out.read("district_prices")


def also_saved(spark: SparkSession, base_dir: str, k=10) -> DataFrame:
    """For each active listing, the other ones most often saved by the same customers."""
    t = Tables(spark, base_dir)
    return recommendations.also_saved(t.saved_listings, t.listings, k=k)


REPORT_VIEWS = {
    "listing_details": listing_details,
    "agent_summary": agent_summary,
    "feature_strings": feature_strings,
    "district_prices": district_prices,
    "listing_ranking_full": listing_ranking_full,
    "agent_ranking": agent_ranking,
    "room_pivot": room_pivot,
    "price_history": price_history,
    "listing_history": listing_history,
}


def report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make the reporting queries readable by name in `spark.sql`; return each view's row count."""
    for name, job in REPORT_VIEWS.items():
        job(spark, base_dir).createOrReplaceTempView(name)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS view_name, count(*) AS `rows` FROM (SELECT * FROM {name})" for name in REPORT_VIEWS))
