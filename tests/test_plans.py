"""Physical plans stay on the JVM: no Python UDFs and no Cartesian products."""

import pytest

from platewise.plans import jobs
from tests.conftest import data_dir

JOBS = [
    "fct_order_without_repeats",
    "sales_trends_monthly",
    "location_scorecard",
    "customer_lifetime_summary",
    "churn_watchlist",
    "customer_segmentation",
    "batch_reconciliation",
    "cross_batch_options",
    "top_customers_by_location",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_scans_prune_columns(spark):
    text = plan_text(jobs.sales_trends_monthly(spark, data_dir("sf0.001")))
    assert "item_name" not in text and "app_name" not in text


def test_top_k_is_limited_before_shuffle(spark):
    text = plan_text(jobs.top_customers_by_location(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_repeated_lines_are_dealt_out_once(spark):
    text = plan_text(jobs.duplicate_bronze_rows(spark, data_dir("sf0.001")))
    assert text.count("Exchange ") == 1 and "SortAggregate" not in text


def test_rows_are_compared_without_sorting_them(spark):
    text = plan_text(jobs.fct_order_without_repeats(spark, data_dir("sf0.001")))
    assert "keys=[order_id" in text
    assert not [line for line in text.splitlines() if "SortAggregate" in line and "order_id" in line]
