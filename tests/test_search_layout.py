"""Searches on the rewritten listings read a small part of them."""

from __future__ import annotations

import pytest
from conftest import data_dir

from estatelens.sources import files
from estatelens.sources.tables import read_table


def rows_read(df) -> int:
    """Rows that the file scan passed on, after whole row groups were skipped."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def layout(spark):
    return files.search_layout(spark, data_dir("sf0.1"), files=64)


def test_layout_keeps_every_row(spark, layout):
    stored = read_table(spark, data_dir("sf0.1"), "listings")
    assert layout.exceptAll(stored).isEmpty() and stored.exceptAll(layout).isEmpty()


@pytest.mark.parametrize("column, most", [("listing_id", 0.1), ("agent_id", 0.4), ("district", 0.4), ("price", 0.4)])
def test_searches_skip_most_files(spark, layout, column, most):
    total = layout.count()
    # A value of middling frequency, not the hot one.
    value = layout.where(f"{column} is not null").groupBy(column).count().orderBy("count", column).collect()
    value = value[len(value) // 2][0]
    found = layout.where(layout[column] == value)
    assert 0 < found.count() <= rows_read(found) < most * total
