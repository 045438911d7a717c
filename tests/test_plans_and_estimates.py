"""Plan properties (pushdown, pruning, no Python on batch paths) and estimate accuracy."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

from compare import canon_rows
from pyspark.sql import functions as F

from estatelens.plans import jobs
from estatelens.sources import files


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_search_pushes_filters_to_the_scan(spark, sf01):
    text = plan_text(jobs.search_listings(spark, sf01))
    assert "LessThanOrEqual(price,50000.00)" in text
    assert "In(district, [Ardere,Artepe])" in text
    assert "EqualTo(feature_name,Balcony)" in text


def test_batch_jobs_run_no_python(spark, sf01):
    for job in (jobs.search_listings, jobs.analytics_report, jobs.feature_groups, jobs.customer_counters,
                jobs.field_audit, jobs.clean_listings, jobs.check_constraints):
        text = plan_text(job(spark, sf01))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, job.__name__


def test_clustered_copy_prunes_by_district(spark, sf01, tmp_path):
    files.cluster_listings(spark, sf01, str(tmp_path))
    copy = files.read_clustered_listings(spark, str(tmp_path))
    query = copy.where((F.col("district") == "Ardere") & (F.col("price") <= 50000))
    text = plan_text(query)
    assert "PartitionFilters: [isnotnull(district" in text and "Ardere" in text
    assert "LessThanOrEqual(price,50000.00)" in text
    original = jobs.Tables(spark, sf01).listings.where((F.col("district") == "Ardere") & (F.col("price") <= 50000))
    assert canon_rows(query.collect()) == canon_rows(original.collect())


def test_approx_headline_counts_within_five_percent(spark, sf01):
    exact = jobs.headline_counts(spark, sf01).first()
    est = jobs.approx_headline_counts(spark, sf01).first()
    assert est["listings"] == exact["listings"]
    assert abs(est["agent_names_est"] - exact["agent_names"]) <= 0.05 * exact["agent_names"]
    assert abs(est["districts_est"] - exact["districts"]) <= 0.05 * exact["districts"]


def test_approx_quantiles_rank_error(spark, sf01):
    est = {r["district"]: r for r in jobs.approx_district_price_quantiles(spark, sf01).collect()}
    prices = {}
    for r in jobs.active_listings(spark, sf01).select("district", "price").collect():
        prices.setdefault(r["district"], []).append(r["price"])
    for district, values in prices.items():
        values.sort()
        n = len(values)
        row = est[district]
        assert row["listing_count"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_reach(spark, sf01):
    est = {r["listing_id"]: r for r in jobs.approx_listing_reach(spark, sf01).collect()}
    exact = (jobs.Tables(spark, sf01).notifications.where("listing_id IS NOT NULL").groupBy("listing_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")).collect())
    assert len(est) == len(exact)
    for r in exact:
        got = est[r["listing_id"]]
        assert got["notifications"] == r["n"]
        if r["d"] <= 100:
            assert got["reach_est"] == r["d"]
        else:
            assert abs(got["reach_est"] - r["d"]) <= 0.05 * r["d"]


def test_dashboard_nests_the_per_customer_results(spark, sf01):
    dash = {r["customer_id"]: r for r in jobs.customer_dashboard(spark, sf01).collect()}
    customers = jobs.Tables(spark, sf01).customers
    assert len(dash) == customers.count()
    ids = {r["customer_id"]: r["listing_ids"] for r in jobs.saved_listing_ids(spark, sf01).collect()}
    for cid, row in dash.items():
        assert row["saved_ids"] == ids.get(cid, [])
        assert len(row["inbox"]) <= 50
    questions = {}
    for r in jobs.customer_questions(spark, sf01).collect():
        questions.setdefault(r["customer_id"], []).append((r["position"], r["question_id"]))
    for cid, items in questions.items():
        if cid in dash:
            assert [q["question_id"] for q in dash[cid]["questions"]] == [q for _, q in sorted(items)]
