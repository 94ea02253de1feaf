"""Physical plans: no Python evaluation, no Cartesian products or nested
loop joins, filters and column pruning reach the Parquet scan."""

import os

import pytest

from tests.conftest import data_root
from tests.jobs import job
from custlytics.plans import all_report_sql

DATA = os.path.join(data_root(), "sf0.001")
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
READ_ONLY = sorted(n for n in all_report_sql() if not n.startswith(("ingest_", "upsert_", "sales_clean"))
                   and not n.endswith("_stream")) + [
                       "web_visits_by_month_approx", "sub_churn_risk"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df):
    """The formatted explain output, which lists pushed filters in full."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_is_jvm_only(spark, name):
    text = plan_text(job(name)(spark, DATA))
    for op in BANNED:
        assert op not in text, (name, op)


def test_filters_and_columns_reach_the_scan(spark):
    text = plan_text(job("sub_annual_upgrades")(spark, DATA))
    assert "EqualTo(plan_id,3)" in text and "LessThan(start_date,2020-12-31)" in text
    assert "ReadSchema: struct<customer_id:bigint,plan_id:int,start_date:date>" in text
    # The calendar-year filter is a date range, so it reaches the scan.
    text = formatted_plan(job("sub_downgrades")(spark, DATA))
    assert "GreaterThanOrEqual(start_date,2020-01-01)" in text and "LessThanOrEqual(start_date,2020-12-31)" in text
    text = plan_text(job("web_top_viewed_pages")(spark, DATA))
    assert "EqualTo(event_type,1)" in text
    assert "ReadSchema: struct<page_id:int,event_type:int>" in text


# A string minimum (the visit's smallest cookie) has no hash-based buffer.
SORT_AGGREGATE_ALLOWED = {"web_visit_summary"}
# Per-customer histories, per-visit purchase flags and shares within groups.
WINDOW_ALLOWED = {
    "sub_churn_after_trial", "sub_downgrades", "sub_plan_after_trial", "sub_plan_mix_by_month_end",
    "sub_monthly_revenue", "sub_cohort_retention", "bank_ledger_by_node", "web_page_flow",
    "sub_plan_transitions", "sales_platform_share", "web_product_funnel",
    "web_product_funnel_any_add", "web_category_funnel", "web_product_conversion",
    # Over rows that are aggregated or distinct already.
    "bank_node_occupancy", "bank_reallocation_percentiles", "sales_change_vs_expected", "sub_time_to_churn",
}


@pytest.mark.parametrize("name", READ_ONLY)
def test_aggregations_hash_and_windows_expected(spark, name):
    text = plan_text(job(name)(spark, DATA))
    assert ("SortAggregate" in text) <= (name in SORT_AGGREGATE_ALLOWED), name
    assert ("Window" in text) <= (name in WINDOW_ALLOWED), name
