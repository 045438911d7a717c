"""Each query against its SQL check, run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest
from compare import assert_same

from estatelens.operators import changes
from estatelens.operators import (
    analytics,
    customer_changes,
    customers,
    features,
    history,
    market_history,
    quality,
    recommendations,
    search,
)
from estatelens.plans import jobs
from estatelens.sources import files
from estatelens.streaming import jobs as streams

CASES = {
    "also_saved": (jobs.also_saved, recommendations.ALSO_SAVED_SQL),
    "active_listings": (jobs.active_listings, search.ACTIVE_LISTINGS_SQL),
    "formatted_report": (jobs.formatted_report, search.FORMATTED_REPORT_SQL),
    "search_listings": (jobs.search_listings, search.SEARCH_LISTINGS_SQL),
    "list_listings": (jobs.list_listings, search.LIST_LISTINGS_SQL),
    "budget_filter": (jobs.budget_filter, search.BUDGET_FILTER_SQL),
    "price_band": (jobs.price_band, search.PRICE_BAND_SQL),
    "unit_prices": (jobs.unit_prices, search.UNIT_PRICES_SQL),
    "listing_contacts": (jobs.listing_contacts, search.LISTING_CONTACTS_SQL),
    "listing_details": (jobs.listing_details, search.LISTING_DETAILS_SQL),
    "listings_with_features": (jobs.listings_with_features, search.LISTINGS_WITH_FEATURES_SQL),
    "agent_directory": (jobs.agent_directory, search.AGENT_DIRECTORY_SQL),
    "listing_lookup": (jobs.listing_lookup, search.LISTING_LOOKUP_SQL),
    "newest_listings": (jobs.newest_listings, search.NEWEST_LISTINGS_SQL),
    "customer_lookup": (jobs.customer_lookup, search.CUSTOMER_LOOKUP_SQL),
    "agent_portfolios": (jobs.agent_portfolios, analytics.AGENT_PORTFOLIOS_SQL),
    "agent_summary": (jobs.agent_summary, analytics.AGENT_SUMMARY_SQL),
    "portfolio_threshold": (jobs.portfolio_threshold, analytics.PORTFOLIO_THRESHOLD_SQL),
    "district_prices": (jobs.district_prices, analytics.DISTRICT_PRICES_SQL),
    "room_pivot": (jobs.room_pivot, analytics.ROOM_PIVOT_SQL),
    "headline_counts": (jobs.headline_counts, analytics.HEADLINE_COUNTS_SQL),
    "listing_ranking": (jobs.listing_ranking, analytics.LISTING_RANKING_SQL),
    "listing_ranking_full": (jobs.listing_ranking_full, analytics.LISTING_RANKING_FULL_SQL),
    "agent_ranking": (jobs.agent_ranking, analytics.AGENT_RANKING_SQL),
    "portfolio_vs_leader": (jobs.portfolio_vs_leader, analytics.PORTFOLIO_VS_LEADER_SQL),
    "analytics_report": (jobs.analytics_report, analytics.ANALYTICS_REPORT_SQL),
    "feature_strings": (jobs.feature_strings, features.FEATURE_STRINGS_SQL),
    "feature_groups": (jobs.feature_groups, features.FEATURE_GROUPS_SQL),
    "feature_catalog": (jobs.feature_catalog, features.FEATURE_CATALOG_SQL),
    "listing_feature_ids": (jobs.listing_feature_ids, features.LISTING_FEATURE_IDS_SQL),
    "search_facets": (jobs.search_facets, features.SEARCH_FACETS_SQL),
    "saved_listing_ids": (jobs.saved_listing_ids, customers.SAVED_LISTING_IDS_SQL),
    "saved_listing_details": (jobs.saved_listing_details, customers.SAVED_LISTING_DETAILS_SQL),
    "customer_questions": (jobs.customer_questions, customers.CUSTOMER_QUESTIONS_SQL),
    "question_queue": (jobs.question_queue, customers.QUESTION_QUEUE_SQL),
    "question_lookup": (jobs.question_lookup, customers.QUESTION_LOOKUP_SQL),
    "notification_inbox": (jobs.notification_inbox, customers.NOTIFICATION_INBOX_SQL),
    "saved_flags": (jobs.saved_flags, customers.SAVED_FLAGS_SQL),
    "customer_counters": (jobs.customer_counters, customers.CUSTOMER_COUNTERS_SQL),
    "listing_watchers": (jobs.listing_watchers, customers.LISTING_WATCHERS_SQL),
    "price_history": (jobs.price_history, history.PRICE_HISTORY_SQL),
    "listing_history": (jobs.listing_history, history.LISTING_HISTORY_SQL),
    "latest_price_change": (jobs.latest_price_change, history.LATEST_PRICE_CHANGE_SQL),
    "price_log_reconcile": (jobs.price_log_reconcile, history.PRICE_LOG_RECONCILE_SQL),
    "load_tables": (jobs.load_tables, files.LOAD_TABLES_SQL),
    "snapshot_tables": (jobs.snapshot_tables, files.SNAPSHOT_TABLES_SQL),
    "evolve_schema": (jobs.evolve_schema, files.EVOLVE_SCHEMA_SQL),
    "cluster_listings": (jobs.cluster_listings, files.CLUSTER_LISTINGS_SQL),
    "export_json": (jobs.export_json, files.EXPORT_JSON_SQL),
    "export_csv": (jobs.export_csv, files.EXPORT_CSV_SQL),
    "validate_commands": (jobs.validate_commands, quality.VALIDATE_COMMANDS_SQL),
    "check_references": (jobs.check_references, quality.CHECK_REFERENCES_SQL),
    "check_constraints": (jobs.check_constraints, quality.CHECK_CONSTRAINTS_SQL),
    "unsave_listings": (jobs.unsave_listings, customer_changes.UNSAVE_LISTINGS_SQL),
    "assign_ids": (jobs.assign_ids, customer_changes.ASSIGN_IDS_SQL),
    "answer_questions": (jobs.answer_questions, customer_changes.ANSWER_QUESTIONS_SQL),
    "mark_notifications_read": (jobs.mark_notifications_read, customer_changes.MARK_NOTIFICATIONS_READ_SQL),
    "reprice_listings": (jobs.reprice_listings, changes.REPRICE_LISTINGS_SQL),
    "retire_listings": (jobs.retire_listings, changes.RETIRE_LISTINGS_SQL),
    "price_audit": (jobs.price_audit, changes.PRICE_AUDIT_SQL),
    "notify_watchers": (jobs.notify_watchers, changes.NOTIFY_WATCHERS_SQL),
    "stream_notifications": (streams.stream_notifications, streams.STREAM_NOTIFICATIONS_SQL),
    "stream_command_intake": (streams.stream_command_intake, streams.STREAM_COMMAND_INTAKE_SQL),
    "stream_price_audit": (streams.stream_price_audit, streams.STREAM_PRICE_AUDIT_SQL),
    "stream_customer_counters": (streams.stream_customer_counters, streams.STREAM_CUSTOMER_COUNTERS_SQL),
    "stream_saved_listings": (streams.stream_saved_listings, streams.STREAM_SAVED_LISTINGS_SQL),
    "save_listings": (jobs.save_listings, customer_changes.SAVE_LISTINGS_SQL),
    "ask_questions": (jobs.ask_questions, customer_changes.ASK_QUESTIONS_SQL),
    "register_customers": (jobs.register_customers, customer_changes.REGISTER_CUSTOMERS_SQL),
    "customer_dashboard": (jobs.customer_dashboard, customers.CUSTOMER_DASHBOARD_SQL),
    "clean_feature_ids": (jobs.clean_feature_ids, quality.CLEAN_FEATURE_IDS_SQL),
    "feature_set_diff": (jobs.feature_set_diff, changes.FEATURE_SET_DIFF_SQL),
    "replace_features": (jobs.replace_features, changes.REPLACE_FEATURES_SQL),
    "clean_listings": (jobs.clean_listings, quality.CLEAN_LISTINGS_SQL),
    "field_audit": (jobs.field_audit, changes.FIELD_AUDIT_SQL),
    "create_listings": (jobs.create_listings, changes.CREATE_LISTINGS_SQL),
    "patch_listings": (jobs.patch_listings, changes.PATCH_LISTINGS_SQL),
    "stream_field_audit": (streams.stream_field_audit, streams.STREAM_FIELD_AUDIT_SQL),
    "listings_as_of": (jobs.listings_as_of, market_history.LISTINGS_AS_OF_SQL),
    "listing_price_trend": (jobs.listing_price_trend, market_history.LISTING_PRICE_TREND_SQL),
    "stale_listings": (jobs.stale_listings, market_history.STALE_LISTINGS_SQL),
    "district_price_trend": (jobs.district_price_trend, market_history.DISTRICT_PRICE_TREND_SQL),
    "saved_price_drops": (jobs.saved_price_drops, market_history.SAVED_PRICE_DROPS_SQL),
    "time_on_market": (jobs.time_on_market, market_history.TIME_ON_MARKET_SQL),
    "merge_customers": (jobs.merge_customers, customer_changes.MERGE_CUSTOMERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_check(name, spark, sf01, duck01):
    job, sql = CASES[name]
    assert_same(job(spark, sf01), duck01, sql)
