"""Laws that tie reports together, checked on the regular and odd tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from custlytics.plans import banking, clickstream, sales, subscriptions
from custlytics.operators.funnel import visit_product_pairs
from custlytics.operators.sales import clean_weekly_sales
from custlytics.sources.tables import read_table
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def _dir(name):
    return os.path.join(data_root(), name)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("dataset", DATASETS)
def test_platform_shares_sum_to_100(spark, dataset):
    clean = clean_weekly_sales(read_table(spark, _dir(dataset), "weekly_sales"))
    sums = sales.platform_share(clean).groupBy("calendar_year", "month_number").agg(F.sum("pct").alias("s"))
    assert all(abs(r.s - 100) < 1e-9 for r in sums.collect())


@pytest.mark.parametrize("dataset", DATASETS)
def test_funnels_agree(spark, dataset):
    events = read_table(spark, _dir(dataset), "web_events")
    pages = read_table(spark, _dir(dataset), "page_hierarchy")
    per_product = clickstream.product_funnel(events, pages)
    summed = per_product.groupBy("product_category").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "cart_adds", "abandoned", "purchases")]
    )
    assert _rows(summed) == _rows(clickstream.category_funnel(events, pages))
    assert per_product.where(F.col("abandoned") + F.col("purchases") > F.col("cart_adds")).count() == 0
    any_add = clickstream.product_funnel(events, pages, any_add=True)
    with_add = visit_product_pairs(events, clickstream.product_pages(pages)).where(F.col("a") >= 1)
    total = any_add.agg(F.sum(F.col("abandoned") + F.col("purchases"))).first()[0]
    assert total == with_add.count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_month_end_mix_matches_snapshot(spark, dataset):
    subs = read_table(spark, _dir(dataset), "subscriptions")
    plans = read_table(spark, _dir(dataset), "plans")
    mix = subscriptions.plan_mix_by_month_end(subs, plans).where(F.col("month_end") == dt.date(2020, 12, 31))
    snapshot = subscriptions.plan_snapshot(subs, plans)
    assert _rows(mix.select("plan_id", "customers")) == _rows(snapshot.select("plan_id", "customers"))


@pytest.mark.parametrize("dataset", DATASETS)
def test_paths_cover_every_customer_with_a_path(spark, dataset):
    subs = read_table(spark, _dir(dataset), "subscriptions")
    plans = read_table(spark, _dir(dataset), "plans")
    paths = subscriptions.plan_paths(subs, plans)
    with_path = subs.join(plans, "plan_id", "left_semi").where(F.col("start_date").isNotNull())
    assert paths.agg(F.sum("customers")).first()[0] == with_path.select("customer_id").distinct().count()
    assert abs(paths.agg(F.sum("pct")).first()[0] - 100) < 0.01 * paths.count() + 1e-9


@pytest.mark.parametrize("dataset", DATASETS)
def test_dwell_mean_is_reallocation_average(spark, dataset):
    nodes = read_table(spark, _dir(dataset), "customer_nodes")
    dwell = banking.node_dwell(nodes).agg(F.sum("total_days").alias("s"), F.count(F.lit(1)).alias("n")).first()
    avg = banking.reallocation_days(nodes).first().avg_days
    exact = dwell.s / dwell.n
    assert abs(avg - exact) <= 0.5


@pytest.mark.parametrize("dataset", DATASETS)
def test_closing_balances_roll_forward(spark, dataset):
    ledger = read_table(spark, _dir(dataset), "customer_transactions")
    rows = banking.closing_balance(ledger).collect()
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r.customer_id, []).append(r)
    for hist in by_customer.values():
        hist.sort(key=lambda r: r.month_end)
        assert len(hist) == 4
        for prev, cur in zip(hist, hist[1:]):
            assert cur.closing_balance == prev.closing_balance + cur.net_change
    signed = F.when(F.col("txn_type").isin("purchase", "withdrawal"), -F.col("txn_amount")).otherwise(
        F.col("txn_amount")
    )
    totals = ledger.where(F.col("txn_date") <= dt.date(2020, 4, 30)).groupBy("customer_id").agg(
        F.coalesce(F.sum(signed), F.lit(0)).alias("t")
    )
    april = {r.customer_id: r.closing_balance for r in rows if r.month_end == dt.date(2020, 4, 30)}
    for r in totals.collect():
        assert april[r.customer_id] == r.t


@pytest.mark.parametrize("dataset", DATASETS)
def test_repartitioning_changes_nothing(spark, dataset):
    events = read_table(spark, _dir(dataset), "web_events")
    pages = read_table(spark, _dir(dataset), "page_hierarchy")
    ledger = read_table(spark, _dir(dataset), "customer_transactions")
    assert _rows(clickstream.product_funnel(events.repartition(13), pages)) == _rows(
        clickstream.product_funnel(events, pages)
    )
    assert _rows(clickstream.visit_summary(events.repartition(7, "cookie_id"), read_table(spark, _dir(dataset), "users"))) == _rows(
        clickstream.visit_summary(events, read_table(spark, _dir(dataset), "users"))
    )
    assert _rows(banking.closing_balance(ledger.repartition(5))) == _rows(banking.closing_balance(ledger))
