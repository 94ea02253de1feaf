"""Churn risks rank customers well, are right on average and never look ahead."""

import datetime as dt
import os

from pyspark.sql import functions as F

from custlytics.plans.subscriptions import churn_risk
from custlytics.sources.tables import read_table
from tests.conftest import data_root


def test_ranking_and_mean(spark):
    folder = os.path.join(data_root(), "sf0.1")
    subscriptions, plans = read_table(spark, folder, "subscriptions"), read_table(spark, folder, "plans")
    risks = churn_risk(subscriptions, plans)
    left = subscriptions.where("plan_id = 4 and start_date between '2021-01-01' and '2021-03-31'")
    churned = {r.customer_id for r in left.select("customer_id").distinct().collect()}
    rows = risks.collect()
    assert len(rows) == len({r.customer_id for r in rows}) > 3000
    assert all(0 <= r.churn_risk <= 1 and r.plan_id in (1, 2, 3) for r in rows)
    yes = [r.churn_risk for r in rows if r.customer_id in churned]
    no = [r.churn_risk for r in rows if r.customer_id not in churned]
    values = sorted({*yes, *no})
    place = {v: i for i, v in enumerate(values)}
    below, total = [0] * len(values), 0
    for v in no:
        below[place[v]] += 1
    wins = 0.0
    for i, v in enumerate(values):
        wins += sum(1 for y in yes if y == v) * (total + below[i] / 2)
        total += below[i]
    auc = wins / (len(yes) * len(no))
    gap = abs(sum(r.churn_risk for r in rows) / len(rows) - len(yes) / len(rows))
    assert auc >= 0.7, auc
    assert gap <= 0.03, gap
    past = churn_risk(subscriptions.where(F.col("start_date") <= F.lit(dt.date(2020, 12, 31))), plans)
    assert sorted(past.collect()) == sorted(rows)


def test_small_tables(spark):
    """One customer, made up for the test, and no history to learn from."""
    plans = spark.createDataFrame([(1, "basic monthly")], "plan_id int, plan_name string")
    one = spark.createDataFrame([(7, 1, dt.date(2020, 12, 30))], "customer_id long, plan_id int, start_date date")
    assert [tuple(r) for r in churn_risk(one, plans).collect()] == [(7, 1, 0.0)]
    assert churn_risk(one.limit(0), plans).collect() == []
