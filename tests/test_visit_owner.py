"""The join of visits to the users that have their cookies, with one cookie in most visits."""

import os

import pytest
from pyspark.sql import functions as F

from custlytics.plans.clickstream import VISIT_COUNTS, web_visit_summary, with_visit_owner
from custlytics.streaming.daily import web_visit_summary_stream
from custlytics.streaming.stored import event_days, unseen_events
from tests.conftest import data_root

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def small_tasks(spark):
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in SETTINGS:
        spark.conf.unset(key)


def test_owners_join_once_and_a_frequent_cookie_is_split(spark, small_tasks):
    # Made up for the test: four of five visits are a crawler's, some have no cookie.
    n = F.col("id")
    cookie = F.when(n % 5 > 0, "crawler").when(n % 10 > 0, F.concat(F.lit("c"), n % 1000))
    zero = [F.lit(0).cast("long").alias(c) for c in VISIT_COUNTS]
    time = F.lit("2020-01-01").cast("timestamp_ntz")
    visits = (
        spark.range(0, 40_000, 1, 8)
        .select(F.concat(F.lit("v"), n).alias("visit_id"), cookie.alias("cookie_id"))
        .select("*", time.alias("visit_start"), time.alias("visit_end"), *zero, F.lit(False).alias("purchase"))
    )
    users = spark.createDataFrame(
        [(7, "crawler"), (3, "crawler"), (9, None), *[(100 + i, f"c{i}") for i in range(0, 500)]],
        "user_id long, cookie_id string",
    )
    found = with_visit_owner(visits, users)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
    owners = {(r.cookie_id, r.user_id): r["count"] for r in found.groupBy("cookie_id", "user_id").count().collect()}
    assert owners[("crawler", 3)] == 32_000 and owners[(None, None)] == 4_000
    assert owners[("c5", 105)] == 40 and owners[("c995", None)] == 40
    assert sum(owners.values()) == 40_000
    rows = found.select("visit_id", "user_id")
    rows.collect()
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()


def test_streamed_summary_joins_owners_once(spark):
    summary = web_visit_summary_stream(spark, os.path.join(data_root(), "sf0.001"))
    assert "Generate" not in summary._jdf.queryExecution().executedPlan().toString()


def test_owners_are_never_broadcast(spark):
    # Tables this small would be.
    folder = os.path.join(data_root(), "sf0.001")
    for summary in (web_visit_summary(spark, folder), web_visit_summary_stream(spark, folder)):
        summary.collect()
        assert "Broadcast" not in summary._jdf.queryExecution().executedPlan().toString()


def test_stored_events_are_never_broadcast(spark, scratch_dir):
    events = spark.range(9).selectExpr(
        "cast(id as string) visit_id", "1 sequence_number", "date'2020-01-01' event_date"
    )
    events.where("visit_id < 5").write.parquet(f"{scratch_dir}/stored")
    new = unseen_events(events, f"{scratch_dir}/stored", events.schema, event_days(events))
    assert sorted(row.visit_id for row in new.collect()) == ["5", "6", "7", "8"]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
