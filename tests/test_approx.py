"""The approximate visit count stays within 2% of the exact count, and its
months are exact."""

import os

import pytest
from pyspark.sql import functions as F

from custlytics.plans.clickstream import visits_by_month, visits_by_month_approx
from custlytics.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_within_two_percent(spark, dataset):
    events = read_table(spark, os.path.join(data_root(), dataset), "web_events")
    exact = {r.month_number: r.visits for r in visits_by_month(events).collect()}
    approx = {r.month_number: r.visits_estimate for r in visits_by_month_approx(events).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.02 * n


def test_empty_input_has_no_rows(spark):
    events = spark.createDataFrame([], "visit_id string, event_time timestamp_ntz")
    assert visits_by_month_approx(events.select("visit_id", F.col("event_time"))).count() == 0
