"""Ingestion jobs: load raw tables, check them, quarantine bad rows, write
clean tables; and merge site users into a users table.

Each job writes to ``target`` (by default a folder for the source under the
session's shared checkpoint folder, see :mod:`custlytics.sources.warehouse`),
replacing the previous table, and returns the clean table read back.  A
rerun over the same input writes the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlytics.functions.codes import LEDGER_TYPES
from custlytics.operators.ledger import normalise_txn_type
from custlytics.operators.quality import missing_from, null_check, with_reason
from custlytics.operators.tables import read_clean, read_quarantine, write_checked
from custlytics.sources.schemas import SCHEMAS
from custlytics.sources.tables import read_table
from custlytics.sources.warehouse import output_path, read_written

NODE_COLUMNS = ("customer_id", "region_id", "node_id", "start_date", "end_date")
SUBSCRIPTION_COLUMNS = ("customer_id", "plan_id", "start_date")
LEDGER_COLUMNS = ("customer_id", "txn_date", "txn_type", "txn_amount")
USER_COLUMNS = ("user_id", "cookie_id", "start_date")
#: Parts of the users table, each rewritten whole by a merge that touches it.
USER_PARTS = 64


def _schema(table: str, columns) -> T.StructType:
    return T.StructType([SCHEMAS[table][c] for c in columns])


def _known(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(F.col(key).alias(f"known_{key}")).distinct()


# ---------------------------------------------------------------- checks


def check_customer_nodes(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Stays annotated with the first failed check: a null field, an unknown
    region or an end before the start (the open end 9999-12-31 is valid)."""
    joined = nodes.join(_known(regions, "region_id"), F.col("region_id") == F.col("known_region_id"), "left")
    return with_reason(
        joined,
        [
            ("null_field", null_check(NODE_COLUMNS)),
            ("unknown_region", missing_from(F.col("region_id"), F.col("known_region_id"))),
            ("reversed_dates", F.col("end_date") < F.col("start_date")),
        ],
    ).select(*NODE_COLUMNS, "reason")


def check_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan changes annotated with the first failed check: a null field or an unknown plan."""
    joined = subscriptions.join(_known(plans, "plan_id"), F.col("plan_id") == F.col("known_plan_id"), "left")
    return with_reason(
        joined,
        [
            ("null_field", null_check(SUBSCRIPTION_COLUMNS)),
            ("unknown_plan", missing_from(F.col("plan_id"), F.col("known_plan_id"))),
        ],
    ).select(*SUBSCRIPTION_COLUMNS, "reason")


def check_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger entries with a normalised type, annotated with the first failed
    check: a null date, an unknown type, a missing or a non-positive amount."""
    typed = ledger.withColumn("txn_type", normalise_txn_type(F.col("txn_type")))
    t, amount = F.col("txn_type"), F.col("txn_amount")
    return with_reason(
        typed,
        [
            ("null_date", F.col("txn_date").isNull()),
            ("unknown_type", t.isNull() | ~t.isin(*LEDGER_TYPES)),
            ("missing_amount", amount.isNull()),
            ("non_positive_amount", amount <= 0),
        ],
    ).select(*LEDGER_COLUMNS, "reason")


# ---------------------------------------------------------------- jobs


def ingest_customer_nodes(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean, repeat-free stays table and its quarantine; return the clean table."""
    target = target or output_path(spark, data_dir, "customer_nodes")
    checked = check_customer_nodes(
        read_table(spark, data_dir, "customer_nodes"), read_table(spark, data_dir, "regions")
    )
    write_checked(checked, NODE_COLUMNS, target, fold_repeats=True)
    return read_clean(spark, target, _schema("customer_nodes", NODE_COLUMNS))


def ingest_subscriptions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the clean, repeat-free subscriptions table and its quarantine; return the clean table."""
    target = target or output_path(spark, data_dir, "subscriptions")
    checked = check_subscriptions(
        read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans")
    )
    write_checked(checked, SUBSCRIPTION_COLUMNS, target, fold_repeats=True)
    return read_clean(spark, target, _schema("subscriptions", SUBSCRIPTION_COLUMNS))


def ingest_customer_transactions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the clean ledger (repeats kept: the ledger has no id) and its
    quarantine; return the clean table."""
    target = target or output_path(spark, data_dir, "customer_transactions")
    checked = check_transactions(read_table(spark, data_dir, "customer_transactions"))
    write_checked(checked, LEDGER_COLUMNS, target, fold_repeats=False)
    return read_clean(spark, target, _schema("customer_transactions", LEDGER_COLUMNS))


def quarantine(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The quarantined rows an ingestion job wrote to ``target`` for ``table``."""
    columns = {"customer_nodes": NODE_COLUMNS, "subscriptions": SUBSCRIPTION_COLUMNS,
               "customer_transactions": LEDGER_COLUMNS}[table]
    return read_quarantine(spark, target, _schema(table, columns))


# ---------------------------------------------------------------- users merge


def user_cookie_batch(users: DataFrame) -> DataFrame:
    """A batch of user rows reduced to one row per (user, cookie) with the
    earliest first-seen time; rows without a cookie are left out."""
    return (
        users.where(F.col("cookie_id").isNotNull())
        .groupBy("user_id", "cookie_id")
        .agg(F.min("start_date").alias("start_date"))
    )


def read_users_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the users table stored at ``table``: one row per (user, cookie)."""
    return read_written(spark, table, _users_schema()).select(*USER_COLUMNS)


def _users_schema() -> T.StructType:
    return T.StructType([*_schema("users", USER_COLUMNS).fields, T.StructField("part", T.IntegerType())])


def merge_users(spark: SparkSession, users: DataFrame, table: str) -> DataFrame:
    """Merge a batch of user rows into the users table at ``table``.

    The table is kept in parts by a hash of the user.  A merge rewrites the
    parts that its batch touches with the earliest start per (user, cookie),
    stored rows included, and leaves the others alone.  New files take the
    place of old ones only when all are written, so a merge that fails leaves
    the table as it was, and merging a batch again changes nothing.
    """
    part = F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int")
    batch = user_cookie_batch(users).withColumn("part", part)
    stored = read_written(spark, table, _users_schema())
    touched = stored.join(batch.select("part").distinct(), "part", "left_semi")
    merged = (
        batch.unionByName(touched)
        .groupBy("part", "user_id", "cookie_id")
        .agg(F.min("start_date").alias("start_date"))
    )
    (
        merged.repartition("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(table)
    )
    return read_users_table(spark, table)


def upsert_users(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the ``users`` rows of ``data_dir`` into the site users table."""
    table = table or output_path(spark, data_dir, "site_users_by_part")
    return merge_users(spark, read_table(spark, data_dir, "users"), table)
