"""Subscription edge cases: trials in two years, repeated churn rows,
same-day plan changes."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.jobs import job

D = dt.date
PLANS = pa.schema([("plan_id", pa.int32()), ("plan_name", pa.string()), ("price", pa.decimal128(7, 2))])
SUBS = pa.schema([("customer_id", pa.int64()), ("plan_id", pa.int32()), ("start_date", pa.date32())])


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("subs_edges"))
    names = ["trial", "basic monthly", "pro monthly", "annual", "churn"]
    pq.write_table(pa.Table.from_pylist([{"plan_id": i, "plan_name": n, "price": None} for i, n in enumerate(names)],
                                        schema=PLANS), os.path.join(folder, "plans.parquet"))
    # Made up for the test.
    rows = [
        (1, 0, D(2020, 1, 5)), (1, 4, D(2020, 1, 12)), (1, 4, D(2020, 1, 12)),   # churn row repeated
        (2, 0, D(2021, 1, 9)), (2, 1, D(2021, 1, 16)),                          # trial in another year
        (3, 0, D(2020, 3, 1)), (3, 1, D(2020, 3, 8)), (3, 2, D(2020, 3, 8)),    # two changes on one day
        (3, 1, D(2020, 6, 1)),
    ]
    pq.write_table(pa.Table.from_pylist([dict(zip(SUBS.names, r)) for r in rows], schema=SUBS),
                   os.path.join(folder, "subscriptions.parquet"))
    return folder


def rows(spark, name, data_dir):
    return [tuple(r) for r in job(name)(spark, data_dir).collect()]


def test_trials_pooled_by_month_but_not_by_month_start(spark, data_dir):
    assert rows(spark, "sub_trials_by_month", data_dir) == [(1, 2), (3, 1)]
    assert rows(spark, "sub_trials_by_month_start", data_dir) == [
        (D(2020, 1, 1), 1), (D(2020, 3, 1), 1), (D(2021, 1, 1), 1)
    ]


def test_churn_rows_against_churned_customers(spark, data_dir):
    assert rows(spark, "sub_churn_rate", data_dir) == [(1, 200 / 3)]
    assert rows(spark, "sub_churn_rate_rounded", data_dir) == [(1, 33.3)]


def test_same_day_changes_order_by_plan(spark, data_dir):
    got = [r for r in rows(spark, "sub_plan_transitions", data_dir) if r[0] == 3]
    assert [(r[1], r[2], r[5]) for r in sorted(got, key=lambda r: r[1])] == [(1, 0, 1), (2, 1, 2), (3, 2, 1), (4, 1, None)]
    assert rows(spark, "sub_downgrades", data_dir) == [(1,)]
    paths = dict((p, n) for p, n, _ in rows(spark, "sub_plan_paths", data_dir))
    assert paths["trial > basic monthly > pro monthly > basic monthly"] == 1
    assert paths["trial > churn"] == 1
