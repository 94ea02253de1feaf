"""Reports with a defined row order return their rows in that order."""

import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import data_root
from tests.jobs import job

ORDERED = [
    "sub_trials_by_month",
    "sub_trials_by_month_start",
    "sub_plan_starts_after",
    "sales_transactions_by_year",
    "sales_platform_share",
    "sales_retail_share_by_segment",
    "web_visits_by_month",
    "web_top_pages",
    "web_top_viewed_pages",
    "web_visits_by_month_stream",
]


def test_region_month_sales_ordered_by_month(spark):
    data_dir = os.path.join(data_root(), "odd")
    months = [r.month_number for r in job("sales_by_region_month")(spark, data_dir).collect()]
    known = [m for m in months if m is not None]
    assert known == sorted(known) and months[: len(known)] == known


def test_top_pages_break_ties_by_page_id(spark):
    events = spark.createDataFrame(
        [("v", p, 1) for p in (5, 4, 4, 3, 3, 2)], "visit_id string, page_id int, event_type int"
    )
    pages = spark.createDataFrame(
        [(p, f"page {p}", None, None) for p in (2, 3, 4, 5)],
        "page_id int, page_name string, product_category string, product_id int",
    )
    from custlytics.plans.clickstream import top_pages

    got = [tuple(r) for r in top_pages(events.withColumn("cookie_id", F.lit("c")), pages).collect()]
    assert got == [(3, "page 3", 2), (4, "page 4", 2), (2, "page 2", 1)]
