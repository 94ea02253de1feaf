"""Small hand-computed cases; the expected values follow from the report
definitions, worked out by hand."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.jobs import job

D = dt.date


def _write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


PLANS = pa.schema([("plan_id", pa.int32()), ("plan_name", pa.string()), ("price", pa.decimal128(7, 2))])
SUBS = pa.schema([("customer_id", pa.int64()), ("plan_id", pa.int32()), ("start_date", pa.date32())])
NODES = pa.schema(
    [("customer_id", pa.int64()), ("region_id", pa.int32()), ("node_id", pa.int32()),
     ("start_date", pa.date32()), ("end_date", pa.date32())]
)
REGIONS = pa.schema([("region_id", pa.int32()), ("region_name", pa.string())])
LEDGER = pa.schema(
    [("customer_id", pa.int64()), ("txn_date", pa.date32()), ("txn_type", pa.string()), ("txn_amount", pa.int64())]
)
SALES = pa.schema(
    [("week_date", pa.string()), ("region", pa.string()), ("platform", pa.string()), ("segment", pa.string()),
     ("customer_type", pa.string()), ("transactions", pa.int64()), ("sales", pa.int64())]
)
EVENTS = pa.schema(
    [("visit_id", pa.string()), ("cookie_id", pa.string()), ("page_id", pa.int32()), ("event_type", pa.int32()),
     ("sequence_number", pa.int32()), ("event_time", pa.timestamp("us"))]
)
PAGES = pa.schema(
    [("page_id", pa.int32()), ("page_name", pa.string()), ("product_category", pa.string()), ("product_id", pa.int32())]
)
EVENT_NAMES = pa.schema([("event_type", pa.int32()), ("event_name", pa.string())])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # Every row below is made up for the test.
    folder = str(tmp_path_factory.mktemp("hand"))
    plan_names = ["trial", "basic monthly", "pro monthly", "annual", "churn"]
    _write(folder, "plans", [{"plan_id": i, "plan_name": n, "price": None} for i, n in enumerate(plan_names)], PLANS)
    subs = [
        (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)),
        (2, 0, D(2020, 2, 1)), (2, 2, D(2020, 2, 8)), (2, 1, D(2020, 6, 1)), (2, 3, D(2020, 12, 31)),
        (3, 0, D(2020, 12, 28)), (3, 3, D(2021, 1, 4)),
    ]
    _write(folder, "subscriptions", [dict(zip(SUBS.names, r)) for r in subs], SUBS)
    open_end = D(9999, 12, 31)
    stays = [
        (1, 1, 1, D(2020, 1, 1), D(2020, 1, 11)), (1, 1, 1, D(2020, 1, 1), D(2020, 1, 11)),
        (1, 1, 2, D(2020, 1, 11), D(2020, 1, 13)), (1, 1, 1, D(2020, 1, 13), D(2020, 1, 18)),
        (1, 1, 2, D(2020, 1, 18), open_end),
    ]
    _write(folder, "customer_nodes", [dict(zip(NODES.names, r)) for r in stays], NODES)
    _write(folder, "regions", [{"region_id": 1, "region_name": "Highlands"}], REGIONS)
    ledger = [
        (1, D(2020, 1, 5), "deposit", 100), (1, D(2020, 1, 20), "deposit", 50),
        (1, D(2020, 1, 25), "purchase", 30), (1, D(2020, 3, 2), "withdrawal", 200),
        (2, D(2020, 2, 10), "withdrawal", 10), (2, D(2020, 2, 11), "withdrawal", 10),
        (3, D(2020, 1, 3), "deposit", 100), (3, D(2020, 4, 3), "deposit", 6),
    ]
    _write(folder, "customer_transactions", [dict(zip(LEDGER.names, r)) for r in ledger], LEDGER)
    sales = [
        ("8/6/20", "NORTH", "Retail", "C1", "New", 200, 201),
        ("15/6/20", "NORTH", "Retail", "F3", "New", 2, 299),
        ("7/9/20", "NORTH", "Shopify", None, "New", 1, 100),
    ]
    _write(folder, "weekly_sales", [dict(zip(SALES.names, r)) for r in sales], SALES)
    visits = {
        "a": [(1, 3), (2, 3), (1, 12), (3, 13)],
        "b": [(1, 3), (2, 3), (1, 12)],
        "c": [(2, 3), (2, 3), (3, 13)],
    }
    events = []
    for v, rows in visits.items():
        for i, (t, p) in enumerate(rows, start=1):
            events.append((v, f"cookie-{v}", p, t, i, dt.datetime(2020, 1, 2, 10, i)))
    _write(folder, "web_events", [dict(zip(EVENTS.names, r)) for r in events], EVENTS)
    pages = [(1, "Home Page", None, None), (3, "Green Tea", "Tea", 1), (12, "Checkout", None, None),
             (13, "Confirmation", None, None)]
    _write(folder, "page_hierarchy", [dict(zip(PAGES.names, r)) for r in pages], PAGES)
    names = [(1, "Page View"), (2, "Add to Cart"), (3, "Purchase")]
    _write(folder, "event_identifier", [dict(zip(EVENT_NAMES.names, r)) for r in names], EVENT_NAMES)
    return folder


def rows(spark, name, data_dir, ordered=False):
    out = [tuple(r) for r in job(name)(spark, data_dir).collect()]
    return out if ordered else sorted(out, key=repr)


def test_subscriptions(spark, data_dir):
    third = 100 / 3
    assert rows(spark, "sub_customer_count", data_dir) == [(3,)]
    assert rows(spark, "sub_downgrades", data_dir) == [(1,)]
    assert rows(spark, "sub_churn_rate", data_dir) == [(1, third)]
    assert rows(spark, "sub_churn_rate_rounded", data_dir) == [(1, 33.3)]
    assert rows(spark, "sub_churn_after_trial", data_dir) == [(1, 33.0)]
    assert rows(spark, "sub_plan_reach", data_dir) == [(p, 1, 33.3) for p in (1, 2, 3, 4)]
    assert rows(spark, "sub_plan_snapshot", data_dir) == [
        (0, "trial", 1, 33.3), (3, "annual", 1, 33.3), (4, "churn", 1, 33.3)
    ]
    assert rows(spark, "sub_annual_upgrades", data_dir) == [(0,)]
    assert rows(spark, "sub_annual_upgrades_in_year", data_dir) == [(1,)]
    # Gaps of 334 and 7 days: the mean 170.5 rounds half away from zero.
    assert rows(spark, "sub_days_to_annual", data_dir) == [(171.0,)]


def test_nodes(spark, data_dir):
    assert rows(spark, "bank_node_count", data_dir) == [(2,)]
    assert rows(spark, "bank_allocations_by_region", data_dir) == [("Highlands", 5)]
    assert rows(spark, "bank_customers_by_region", data_dir) == [("Highlands", 1)]
    # Node 1: 10 + 5 days, node 2: 2 days; the mean 8.5 rounds to 9.
    assert rows(spark, "bank_reallocation_days", data_dir) == [(9.0,)]
    assert rows(spark, "bank_node_dwell", data_dir) == [(1, 1, 2, 15), (1, 2, 1, 2)]


def test_ledger(spark, data_dir):
    ends = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)]
    expected = {1: [120, 120, -80, -80], 2: [0, -20, -20, -20], 3: [100, 100, 100, 106]}
    got = rows(spark, "bank_closing_balance", data_dir)
    assert {(c, m): b for c, m, _, b in got} == {
        (c, m): b for c, bs in expected.items() for m, b in zip(ends, bs)
    }
    assert rows(spark, "bank_deposit_profile", data_dir) == [(2.0, 64.0)]
    assert rows(spark, "bank_monthly_active", data_dir) == [(2, 1)]
    assert rows(spark, "bank_monthly_active_depositors", data_dir) == [(1, 1)]
    assert len(rows(spark, "bank_daily_net", data_dir)) == 8
    assert len(rows(spark, "bank_month_spine", data_dir)) == 12
    assert rows(spark, "bank_balance_growth", data_dir) == [(3, 1, 33.33)]


def test_sales(spark, data_dir):
    assert rows(spark, "sales_weekdays", data_dir) == [("monday   ",)]
    assert len(rows(spark, "sales_missing_weeks", data_dir)) == 49
    assert rows(spark, "sales_anchor_week", data_dir) == [(25,)]
    assert ("Retail", 2) in rows(spark, "sales_rows_by_platform", data_dir)
    assert ("Retail", 202) in rows(spark, "sales_transactions_by_platform", data_dir)
    assert (2020, "Retail", 75.0, 2) in rows(spark, "sales_transaction_size", data_dir)
    assert rows(spark, "sales_demographic_share", data_dir) == [(2020, 33.5, 49.83, 16.67)]
    assert rows(spark, "sales_by_region_month", data_dir) == [("NORTH", 6, 500), ("NORTH", 9, 100)]
    assert rows(spark, "sales_retail_share_by_age", data_dir) == [
        ("Retirees", "Retail", 299, 59.8), ("Young Adults", "Retail", 201, 40.2)
    ]
    assert rows(spark, "sales_retail_share_by_segment", data_dir, ordered=True) == [
        ("Retirees", "Families", 299, 59.8), ("Young Adults", "Couples", 201, 40.2)
    ]
    assert ("region", "NORTH", 98, 48.76) in rows(spark, "sales_impact_by_dimension", data_dir)
    assert rows(spark, "sales_before_after_4w", data_dir) == [(98, 48.76)]
    assert rows(spark, "sales_before_after_12w", data_dir) == [(198, 98.51)]
    assert rows(spark, "sales_before_after_symmetric", data_dir) == [(2020, 98, 48.76)]
    clean = {r[0]: r for r in rows(spark, "sales_clean", data_dir)}
    assert clean[D(2020, 6, 8)][1] == 24 and clean[D(2020, 6, 8)][7:9] == ("Young Adults", "Couples")
    assert str(clean[D(2020, 6, 8)][10]) == "1.01"
    assert str(clean[D(2020, 6, 15)][10]) == "149.50"
    assert clean[D(2020, 9, 7)][7:9] == ("Unknown", "Unknown")


def test_clickstream(spark, data_dir):
    assert rows(spark, "web_purchase_rate", data_dir) == [(66,)]
    assert rows(spark, "web_checkout_abandonment", data_dir) == [(2, 1, 50.0, 33.33)]
    assert rows(spark, "web_top_pages", data_dir, ordered=True) == [
        (3, "Green Tea", 6), (12, "Checkout", 2), (13, "Confirmation", 2)
    ]
    assert rows(spark, "web_product_funnel", data_dir) == [("Green Tea", "Tea", 2, 4, 1, 1)]
    assert rows(spark, "web_product_funnel_any_add", data_dir) == [("Green Tea", "Tea", 2, 4, 1, 2)]
    assert rows(spark, "web_category_funnel", data_dir) == [("Tea", 2, 4, 1, 1)]
    assert rows(spark, "web_product_conversion", data_dir) == [
        # Three visits put it in the cart, two of them bought.
        ("Green Tea", "Tea", 2, 4, 3, 2, 200.0, 66.67)
    ]
    assert rows(spark, "web_events_by_type", data_dir) == [(1, 4), (2, 4), (3, 2)]
    assert rows(spark, "web_visits_by_month", data_dir) == [(1, 3)]
    assert rows(spark, "web_category_activity", data_dir) == [("Tea", 2, 4)]
    assert rows(spark, "web_top_viewed_pages", data_dir, ordered=True) == [
        (3, "Green Tea", 2), (12, "Checkout", 2)
    ]


def test_totals_and_shares(spark, data_dir):
    assert rows(spark, "bank_nodes_by_region", data_dir) == [("Highlands", 2)]
    assert rows(spark, "bank_totals_by_type", data_dir) == [
        ("deposit", 4, 256), ("purchase", 1, 30), ("withdrawal", 3, 220)
    ]
    assert rows(spark, "sales_transactions_by_year", data_dir) == [(2020, 203)]
    assert rows(spark, "sub_plan_starts_after", data_dir) == [(3, "annual", 1)]
    assert {r[-2] for r in rows(spark, "sub_plan_after_trial", data_dir)} == {1}


def test_users_and_visits(spark, tmp_path):
    """Made-up users: one row is stored twice, one has no cookie, and two users
    share a cookie.  One event arrives twice and its cookie has two owners."""
    t = dt.datetime(2020, 1, 1)
    users = pa.schema([("user_id", pa.int64()), ("cookie_id", pa.string()), ("start_date", pa.timestamp("us"))])
    owners = [(1, "x"), (1, "x"), (1, None), (2, "x"), (2, "y")]
    _write(tmp_path, "users", [{"user_id": u, "cookie_id": c, "start_date": t} for u, c in owners], users)
    minute = lambda m: dt.datetime(2020, 1, 31, 23, m)
    events = [
        ("v", "x", 1, 1, 1, minute(1)), ("v", "x", 1, 1, 1, minute(1)), ("v", "x", 3, 2, 2, minute(9)),
        ("w", "z", None, None, 1, minute(5)),
    ]
    _write(tmp_path, "web_events", [dict(zip(EVENTS.names, r)) for r in events], EVENTS)
    folder = str(tmp_path)
    assert rows(spark, "web_user_count", folder) == [(2,)]
    assert rows(spark, "web_cookies_per_user", folder) == [(2,)]
    assert rows(spark, "web_visit_summary", folder) == [
        ("v", "x", 1, minute(1), minute(9), 2, 1, 1, 0, 0, False),
        ("w", "z", None, minute(5), minute(5), 1, 0, 0, 0, 0, False),
    ]


def test_statements_and_ledger_by_node(spark, data_dir):
    statements = [r for r in rows(spark, "bank_monthly_statements", data_dir) if r[0] == 1]
    # January has 4 days at 0, 15 at 100, 5 at 150 and 7 at 120; March one at 120 and 30 at -80.
    assert sorted(statements) == [
        (1, D(2020, 1, 31), 0, 150, 30, 0, 120, 0, 99.68),
        (1, D(2020, 2, 29), 120, 0, 0, 0, 120, 120, 120.0),
        (1, D(2020, 3, 31), 120, 0, 0, 200, -80, -80, -73.55),
        (1, D(2020, 4, 30), -80, 0, 0, 0, -80, -80, -80.0),
    ]
    assert rows(spark, "bank_ledger_by_node", data_dir) == [
        (1, 1, "Highlands", 1, 1, 100), (1, 2, "Highlands", 3, 1, 280), (None, None, None, 4, 2, 126)
    ]


def test_cohorts(spark, data_dir):
    got = rows(spark, "sub_cohort_retention", data_dir)
    months = {D(2020, 1, 1): (13, 0), D(2020, 2, 1): (12, 1), D(2020, 12, 1): (2, 1)}
    assert sorted(got) == [(c, i, 1, r, 100.0 * r) for c, (n, r) in months.items() for i in range(n)]


def test_page_flow(spark, data_dir):
    tea, checkout, done = "Green Tea", "Checkout", "Confirmation"
    expected = [
        (None, 3, None, tea, 3, 100.0), (3, 12, tea, checkout, 2, 66.67), (3, 13, tea, done, 1, 33.33),
        (12, 13, checkout, done, 1, 50.0), (12, None, checkout, None, 1, 50.0), (13, None, done, None, 2, 100.0),
    ]
    assert rows(spark, "web_page_flow", data_dir) == sorted(expected, key=repr)


def test_long_visit_flows_across_stretches(spark, tmp_path):
    """A made-up visit of 2,500 events that alternates between two pages, but
    stays on one where a thousand ends."""
    page = lambda i: 3 if i in (999, 1000) or i % 2 else 4
    t = dt.datetime(2020, 1, 1)
    events = [{"visit_id": "v", "page_id": page(i), "event_type": 1, "sequence_number": i, "event_time": t}
              for i in range(1, 2501)]
    _write(tmp_path, "web_events", events, EVENTS)
    names = [{"page_id": p, "page_name": n, "product_id": p} for p, n in ((3, "Green Tea"), (4, "Cocoa"))]
    _write(tmp_path, "page_hierarchy", names, PAGES)
    steps = {r[:2]: r[4] for r in rows(spark, "web_page_flow", str(tmp_path))}
    # 999, 1000 and 1001 are one stay, which leaves 2,498 pages in the path.
    assert steps == {(None, 3): 1, (3, 4): 1249, (4, 3): 1248, (4, None): 1}


def test_baskets(spark, tmp_path):
    """Made-up visits: one buys both products, one buys one, one buys neither
    and one only fills its cart."""
    visits = {"a": [(3, 2), (4, 2), (3, 2), (13, 3)], "b": [(3, 2), (None, 3)], "c": [(13, 3)], "d": [(3, 2), (4, 2)]}
    t = dt.datetime(2020, 1, 1)
    events = [{"visit_id": v, "page_id": p, "event_type": e, "sequence_number": i, "event_time": t}
              for v, steps in visits.items() for i, (p, e) in enumerate(steps)]
    _write(tmp_path, "web_events", events, EVENTS)
    names = [(3, "Green Tea", 1), (4, "Cocoa", 2), (13, "Confirmation", None)]
    _write(tmp_path, "page_hierarchy", [dict(zip(("page_id", "page_name", "product_id"), r)) for r in names], PAGES)
    assert rows(spark, "web_products_bought_together", str(tmp_path)) == [(3, 4, "Green Tea", "Cocoa", 1, 1.5)]
