"""Ingestion laws: every input row is clean or quarantined, never both;
reruns leave the same table; the users merge is order-, split- and
repeat-proof."""

import os

from pyspark.sql import functions as F

from custlytics.plans import ingest
from custlytics.sources.tables import read_table
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_nodes_every_row_accounted_once(spark, scratch_dir):
    target = os.path.join(scratch_dir, "nodes")
    clean = ingest.ingest_customer_nodes(spark, ODD, target)
    quarantined = ingest.quarantine(spark, target, "customer_nodes")
    stored = spark.read.parquet(target)
    assert stored.agg(F.sum("copies")).first()[0] == read_table(spark, ODD, "customer_nodes").count()
    assert clean.count() == clean.distinct().count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= {
        "null_field", "unknown_region", "reversed_dates"
    }
    first = _rows(clean)
    assert _rows(ingest.ingest_customer_nodes(spark, ODD, target)) == first


def test_ledger_keeps_repeats_and_counts_add_up(spark, scratch_dir):
    target = os.path.join(scratch_dir, "ledger")
    clean = ingest.ingest_customer_transactions(spark, ODD, target)
    quarantined = ingest.quarantine(spark, target, "customer_transactions")
    assert clean.count() + quarantined.count() == read_table(spark, ODD, "customer_transactions").count()
    assert {r.txn_type for r in clean.select("txn_type").distinct().collect()} <= {
        "deposit", "purchase", "withdrawal"
    }
    assert clean.count() > clean.distinct().count()


def test_subscriptions_rerun_is_stable(spark, scratch_dir):
    target = os.path.join(scratch_dir, "subs")
    first = _rows(ingest.ingest_subscriptions(spark, ODD, target))
    assert _rows(ingest.ingest_subscriptions(spark, ODD, target)) == first
    assert len(first) == len(set(first))


def test_users_merge_is_order_split_and_repeat_proof(spark, scratch_dir):
    users = read_table(spark, ODD, "users")
    whole = _rows(ingest.merge_users(spark, users, os.path.join(scratch_dir, "whole")))
    again = _rows(ingest.merge_users(spark, users, os.path.join(scratch_dir, "whole")))
    assert again == whole
    left = users.where(F.col("user_id") % 2 == 0)
    right = users.where(F.col("user_id") % 2 == 1)
    split_table = os.path.join(scratch_dir, "split")
    ingest.merge_users(spark, right, split_table)
    ingest.merge_users(spark, left, split_table)
    assert _rows(ingest.merge_users(spark, right, split_table)) == whole
    pairs = [(r[0], r[1]) for r in whole]
    assert len(pairs) == len(set(pairs))


def test_each_bad_row_gets_its_reason(spark):
    import datetime as dt

    d = dt.date(2020, 1, 1)
    # Rows made up for the test, one per kind of defect.
    nodes = spark.createDataFrame(
        [(1, 1, 1, d, d), (2, None, 1, d, d), (3, 6, 1, d, d), (4, 1, 1, d, dt.date(2019, 12, 1)),
         (5, 1, 1, d, dt.date(9999, 12, 31))],
        "customer_id long, region_id int, node_id int, start_date date, end_date date",
    )
    regions = spark.createDataFrame([(1, "Highlands")], "region_id int, region_name string")
    got = {r.customer_id: r.reason for r in ingest.check_customer_nodes(nodes, regions).collect()}
    assert got == {1: None, 2: "null_field", 3: "unknown_region", 4: "reversed_dates", 5: None}

    subs = spark.createDataFrame(
        [(1, 0, d), (2, 9, d), (3, None, d), (4, 1, None)], "customer_id long, plan_id int, start_date date"
    )
    plans = spark.createDataFrame([(0, "trial"), (1, "basic monthly")], "plan_id int, plan_name string")
    got = {r.customer_id: r.reason for r in ingest.check_subscriptions(subs, plans).collect()}
    assert got == {1: None, 2: "unknown_plan", 3: "null_field", 4: "null_field"}

    ledger = spark.createDataFrame(
        [(1, d, " Deposit ", 5), (2, None, "deposit", 5), (3, d, "refund", 5), (4, d, None, 5),
         (5, d, "purchase", None), (6, d, "withdrawal", 0), (7, d, "WITHDRAWAL\t", 3)],
        "customer_id long, txn_date date, txn_type string, txn_amount long",
    )
    got = {r.customer_id: (r.txn_type, r.reason) for r in ingest.check_transactions(ledger).collect()}
    assert got == {
        1: ("deposit", None), 2: ("deposit", "null_date"), 3: ("refund", "unknown_type"),
        4: (None, "unknown_type"), 5: ("purchase", "missing_amount"),
        6: ("withdrawal", "non_positive_amount"), 7: ("withdrawal", None),
    }


def test_users_table_has_one_row_per_pair_after_overlapping_merges(spark, scratch_dir):
    users = read_table(spark, ODD, "users")
    table = os.path.join(scratch_dir, "users")
    ingest.merge_users(spark, users.where(F.col("user_id") % 3 < 2), table)
    ingest.merge_users(spark, users.where(F.col("user_id") % 3 > 0), table)
    stored = spark.read.parquet(table).select("user_id", "cookie_id", "start_date")
    want = (
        users.where("cookie_id is not null").groupBy("user_id", "cookie_id").agg(F.min("start_date"))
    )
    assert _rows(stored) == _rows(want)


def test_users_merge_leaves_other_parts_alone(spark, scratch_dir):
    users = read_table(spark, ODD, "users").where("cookie_id is not null")
    table = os.path.join(scratch_dir, "users")
    ingest.merge_users(spark, users, table)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    one_user = users.select("user_id").first().user_id
    ingest.merge_users(spark, users.where(F.col("user_id") == one_user), table)
    assert len(before - files()) == 1
