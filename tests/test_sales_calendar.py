"""Calendar edge cases of the weekly feed: ISO week 53, ISO weeks that
straddle New Year, unreadable dates."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.jobs import job

SALES = pa.schema(
    [("week_date", pa.string()), ("region", pa.string()), ("platform", pa.string()), ("segment", pa.string()),
     ("customer_type", pa.string()), ("transactions", pa.int64()), ("sales", pa.int64())]
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("calendar"))
    # Made up for the test, including the deliberately unreadable dates.
    rows = [
        ("28/12/20", "WEST", "Retail", "C2", "New", 10, 100),   # ISO week 53 of 2020
        ("30/12/19", "WEST", "Retail", "F1", "New", 10, 100),   # ISO week 1 of 2020, calendar year 2019
        ("4/1/21", "WEST", "Shopify", "null", "Guest", 0, 0),   # ISO week 1 of 2021; zero transactions
        ("31/2/20", "WEST", "Retail", "C3", "New", 5, 50),      # no such day
        ("15/6/2020", "WEST", "Retail", "C3", "New", 5, 50),    # four-digit year is not the feed's format
    ]
    pq.write_table(pa.Table.from_pylist([dict(zip(SALES.names, r)) for r in rows], schema=SALES),
                   os.path.join(folder, "weekly_sales.parquet"))
    return folder


def test_clean_calendar_columns(spark, data_dir):
    rows = job("sales_clean")(spark, data_dir).collect()
    got = {r.week_date: r for r in rows if r.week_date is not None}
    w53 = got[dt.date(2020, 12, 28)]
    assert (w53.week_number, w53.month_number, w53.calendar_year) == (53, 12, 2020)
    straddle = got[dt.date(2019, 12, 30)]
    assert (straddle.week_number, straddle.calendar_year) == (1, 2019)
    assert got[dt.date(2021, 1, 4)].avg_transaction is None
    unreadable = [r for r in rows if r.week_date is None]
    assert len(unreadable) == 2
    assert all(r.week_number is None and r.calendar_year is None for r in unreadable)


def test_week_53_is_never_missing(spark, data_dir):
    weeks = sorted(r.week_number for r in job("sales_missing_weeks")(spark, data_dir).collect())
    assert weeks == list(range(2, 53))


def test_unreadable_dates_give_a_null_weekday(spark, data_dir):
    days = sorted((r.week_day for r in job("sales_weekdays")(spark, data_dir).collect()), key=str)
    assert days == ["monday   ", None] or days == [None, "monday   "]


def test_clean_table_as_view(spark, data_dir):
    from custlytics.plans.sales import sales_clean

    sales_clean(spark, data_dir, view="weekly_sales_clean")
    assert spark.sql("SELECT count(*) FROM weekly_sales_clean").first()[0] == 5
    assert dt.date(2020, 12, 28) in [r[0] for r in spark.sql("SELECT week_date FROM weekly_sales_clean").collect()]
