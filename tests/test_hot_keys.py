"""Reports stay right when one key holds about a third of a table: a customer
with a huge run of repeated rows, another with a change every day, one stay,
ledger customer, sales slice, cookie and visit that dominate their tables."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from custlytics.plans import all_report_sql
from tests.compare import TABLES, assert_matches
from tests.conftest import data_root
from tests.jobs import job

SQL = all_report_sql()


def _extend(folder, name, extra_rows):
    path = os.path.join(folder, f"{name}.parquet")
    table = pq.read_table(path)
    extra = pa.Table.from_pylist(extra_rows, schema=table.schema)
    pq.write_table(pa.concat_tables([table, extra]), path)


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hot"))
    odd = os.path.join(data_root(), "odd")
    for t in TABLES:
        shutil.copyfile(os.path.join(odd, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    # The extra rows are made up for the test.
    d0 = dt.date(2020, 1, 1)
    n = 6000
    # One customer repeats a single row, another changes plan every day.
    _extend(folder, "subscriptions",
            [{"customer_id": 900001, "plan_id": 0, "start_date": d0}] * n
            + [{"customer_id": 900001, "plan_id": 2, "start_date": d0 + dt.timedelta(days=7)}] * (n // 2)
            + [{"customer_id": 900002, "plan_id": 1 + i % 3, "start_date": d0 + dt.timedelta(days=i)}
               for i in range(n // 2)])
    _extend(folder, "customer_nodes",
            [{"customer_id": 900001, "region_id": 1, "node_id": 2, "start_date": d0,
              "end_date": d0 + dt.timedelta(days=3)}] * n)
    _extend(folder, "customer_transactions",
            [{"customer_id": 900001, "txn_date": d0 + dt.timedelta(days=i % 120),
              "txn_type": ("deposit", "purchase", "withdrawal")[i % 3], "txn_amount": 1 + i % 999}
             for i in range(n)])
    _extend(folder, "weekly_sales",
            [{"week_date": "15/6/20", "region": "NORTH", "platform": "Retail", "segment": "C1",
              "customer_type": "New", "transactions": 10, "sales": 1000}] * (n // 2))
    _extend(folder, "users",
            [{"user_id": 900001, "cookie_id": "ffffffffffff", "start_date": dt.datetime(2020, 1, 1)}] * (n // 2)
            + [{"user_id": 900001 + i, "cookie_id": "eeeeeeeeeeee", "start_date": dt.datetime(2020, 2, 1)}
               for i in range(50)])
    t0 = dt.datetime(2020, 3, 31, 23, 0)
    visit = [{"visit_id": "hothothothot", "cookie_id": "eeeeeeeeeeee", "page_id": 1 + i % 13,
              "event_type": 1 + i % 5, "sequence_number": i + 1,
              "event_time": t0 + dt.timedelta(seconds=i)} for i in range(n)]
    _extend(folder, "web_events", visit + visit[: n // 3])
    return folder


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_with_hot_keys(spark, hot_dir, name):
    assert_matches(job(name)(spark, hot_dir), hot_dir, SQL[name])
