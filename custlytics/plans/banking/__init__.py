"""Banking reports: node allocations and the account ledger.

Inputs: ``customer_nodes`` (one row per stay of a customer on a node; the end
date 9999-12-31 marks the open stay), the ``regions`` dimension and
``customer_transactions`` (the ledger; no transaction id, so identical rows
may both be real).  Ledger types are compared exactly as stored unless a
report says otherwise; a withdrawal or purchase takes money out, anything
else, including a null or misspelled type, counts as money in.

At scale: every ledger report is one aggregation per customer (or per
customer and month) that combines map-side, including the closing balances,
which need neither a calendar join nor a window; node reports fold repeated
stays with ``distinct`` before summing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.functions.calendar import date_array, month_ends
from custlytics.functions.codes import DEPOSIT, LEDGER_TYPES, OPEN_END, PURCHASE, WITHDRAWAL
from custlytics.functions.numeric import round_ratio
from custlytics.operators.averages import per_entity_average
from custlytics.operators.intervals import closed_dwell
from custlytics.operators.ledger import (
    active_entities,
    closing_balances,
    month_spine,
    normalise_txn_type,
    signed_amount,
)
from custlytics.operators.ledger import balance_growth as growth_share
from custlytics.sources.tables import read_table
from custlytics.sources.warehouse import output_path, read_written

# The four month ends the balance reports cover.
BALANCE_MONTHS = month_ends(dt.date(2020, 1, 1), 4)


def _signed() -> F.Column:
    return signed_amount(F.col("txn_type"), F.col("txn_amount"))


def _with_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    return nodes.join(regions.select("region_id", "region_name"), "region_id")


# ---------------------------------------------------------------- nodes


def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids over all stays, whatever the region."""
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


def nodes_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct node ids used in each known region."""
    return (
        _with_region(nodes, regions)
        .groupBy("region_name")
        .agg(F.count_distinct("node_id").alias("nodes"))
    )


def allocations_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Allocation rows per known region: every stay counts, repeats included."""
    return (
        _with_region(nodes, regions)
        .groupBy("region_name")
        .agg(F.count("customer_id").alias("allocations"))
    )


def customers_by_region(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct customers allocated to each known region."""
    return (
        _with_region(nodes, regions)
        .groupBy("region_name")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def node_dwell(nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Per customer and node: distinct closed stays and their total days."""
    return closed_dwell(nodes, ["customer_id", "node_id"], "start_date", "end_date", open_end)


def reallocation_days(nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Mean over (customer, node) of the total closed days, to a whole number.

    Separate stays on one node add up before the mean is taken.
    """
    dwell = node_dwell(nodes, open_end)
    return dwell.agg(
        round_ratio(F.sum("total_days"), F.count(F.lit(1)), 0).alias("avg_days")
    )


def reallocation_percentiles(
    nodes: DataFrame,
    regions: DataFrame,
    percentages: tuple[int, ...] = (50, 80, 95),
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Per region: distinct closed stays and the median, 80th and 95th
    percentile of their length in days, by nearest rank.

    Stays are counted per region and length first.  A running sum over these
    counts gives the exact rank of each length, with a row per length instead
    of a row per stay.
    """
    closed = nodes.where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(open_end)))
    stays = closed.select("customer_id", "region_id", "node_id", "start_date", "end_date").distinct()
    lengths = (
        _with_region(stays, regions)
        .groupBy("region_name", F.datediff("end_date", "start_date").alias("days"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    region = Window.partitionBy("region_name")
    ranked = lengths.withColumn("up_to", F.sum("n").over(region.orderBy("days"))).withColumn(
        "stays", F.sum("n").over(region)
    )
    reached = lambda p: F.col("up_to") * 100 >= F.col("stays") * p
    return ranked.groupBy("region_name", "stays").agg(
        *[F.min(F.when(reached(p), F.col("days"))).alias(f"p{p}_days") for p in percentages]
    )


def node_occupancy(nodes: DataFrame) -> DataFrame:
    """Customers on each node over time: one row per longest run of days with the
    same number, and whether it is the node's peak.

    A sweep: each customer's repeated, overlapping and touching stays on a node
    are joined, then every stay adds one customer at its start and takes one at its
    end.  These changes add up per node and day before they are put in order, so
    a node costs a row per day on which its number changes, however many
    customers it holds.
    """
    stays = nodes.where("end_date > start_date").select("region_id", "node_id", "customer_id", "start_date", "end_date")
    so_far = Window.partitionBy("region_id", "node_id", "customer_id").orderBy("start_date")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("end_date").over(before)
    joined = (
        stays.distinct()
        .withColumn("starts", F.when(F.col("start_date") <= reached, 0).otherwise(1))
        .withColumn("stay", F.sum("starts").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("region_id", "node_id", "customer_id", "stay")
        .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    )
    change = lambda day, n: F.struct(F.col(day).alias("day"), F.lit(n).alias("change"))
    changes = (
        joined.select("region_id", "node_id", F.inline(F.array(change("start_date", 1), change("end_date", -1))))
        .groupBy("region_id", "node_id", "day")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    node = Window.partitionBy("region_id", "node_id")
    runs = changes.select(
        "region_id",
        "node_id",
        F.col("day").alias("start_date"),
        F.lead("day").over(node.orderBy("day")).alias("end_date"),
        F.sum("change").over(node.orderBy("day")).alias("customers"),
    )
    return runs.withColumn("is_peak", F.col("customers") == F.max("customers").over(node)).where("customers > 0")


# ---------------------------------------------------------------- ledger


def totals_by_type(ledger: DataFrame) -> DataFrame:
    """Entries and total amount per transaction type exactly as stored."""
    return ledger.groupBy("txn_type").agg(
        F.count("customer_id").alias("txns"), F.sum("txn_amount").cast("long").alias("amount")
    )


def deposit_profile(ledger: DataFrame) -> DataFrame:
    """Mean deposit count per depositor and mean of their rounded mean deposits."""
    deposits = ledger.where(F.col("txn_type") == DEPOSIT)
    return per_entity_average(
        deposits,
        "customer_id",
        {
            "deposits": F.count(F.lit(1)),
            "amount": round_ratio(F.sum("txn_amount"), F.count("txn_amount"), 0),
        },
    )


def monthly_active(ledger: DataFrame) -> DataFrame:
    """Per month of year, customers with over one non-deposit entry and at
    least one non-purchase or withdrawal entry (null types count as neither
    deposit nor purchase)."""
    t = F.col("txn_type")
    counters = {
        "not_deposit": ~t.eqNullSafe(DEPOSIT),
        "not_purchase": ~t.eqNullSafe(PURCHASE),
        "withdrawals": t.eqNullSafe(WITHDRAWAL),
    }
    out = active_entities(
        ledger,
        "customer_id",
        F.month("txn_date"),
        counters,
        lambda g: (g.not_deposit > 1) & ((g.not_purchase >= 1) | (g.withdrawals >= 1)),
    )
    return out.select(F.col("period").alias("month_number"), "customers")


def monthly_active_depositors(ledger: DataFrame) -> DataFrame:
    """Per month of year, customers with more than one deposit and at least
    one purchase or withdrawal, types compared as stored."""
    t = F.col("txn_type")
    counters = {"deposits": t.eqNullSafe(DEPOSIT), "debits": t.isin(PURCHASE, WITHDRAWAL)}
    out = active_entities(
        ledger,
        "customer_id",
        F.month("txn_date"),
        counters,
        lambda g: (g.deposits > 1) & (g.debits >= 1),
    )
    return out.select(F.col("period").alias("month_number"), "customers")


def daily_net(ledger: DataFrame) -> DataFrame:
    """Net signed amount per customer and day, labelled with the month end."""
    return ledger.groupBy("customer_id", "txn_date").agg(
        F.last_day("txn_date").alias("month_end"),
        F.sum(_signed()).cast("long").alias("net_amount"),
    ).select("customer_id", "txn_date", "month_end", "net_amount")


def balance_month_spine(ledger: DataFrame) -> DataFrame:
    """Every ledger customer at each balance month end."""
    return month_spine(ledger, "customer_id", BALANCE_MONTHS)


def closing_balance(ledger: DataFrame) -> DataFrame:
    """Monthly net change and closing balance per customer, idle months included."""
    return closing_balances(ledger, "customer_id", "txn_date", _signed(), BALANCE_MONTHS)


def balance_growth(ledger: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Share of customers whose balance grew by more than ``threshold_pct``
    percent of its size from the first to the last balance month end."""
    return growth_share(
        ledger, "customer_id", "txn_date", _signed(), BALANCE_MONTHS[0], BALANCE_MONTHS[-1], threshold_pct
    )


def monthly_statements(ledger: DataFrame, ends: list[dt.date] = BALANCE_MONTHS) -> DataFrame:
    """Monthly statements of every customer with a valid entry, idle months included:
    opening and closing balance, amounts by type, lowest and mean end-of-day balance.

    ``ends`` are the ends of consecutive months.  Entries fold to one row per
    customer and day before they meet, days outside the months to one row on
    either side, so a customer's window holds at most a row per calendar day.
    Each of these rows starts a stretch of days with one balance, which is
    split among the months it reaches into.
    """
    first, last = ends[0].replace(day=1), ends[-1]
    before, after = first - dt.timedelta(days=1), last + dt.timedelta(days=1)
    t = F.col("txn_type")
    amounts = {"deposits": DEPOSIT, "purchases": PURCHASE, "withdrawals": WITHDRAWAL}
    valid = ledger.withColumn("txn_type", normalise_txn_type(t)).where(
        t.isin(*LEDGER_TYPES) & (F.col("txn_amount") > 0)
    )
    days = valid.groupBy(
        "customer_id", F.least(F.greatest("txn_date", F.lit(before)), F.lit(after)).alias("day")
    ).agg(*[F.sum(F.when(t == kind, F.col("txn_amount")).otherwise(0)).alias(c) for c, kind in amounts.items()])
    by_day = Window.partitionBy("customer_id").orderBy("day")
    net = F.col("deposits") - F.col("purchases") - F.col("withdrawals")
    running = days.select(
        "*",
        F.sum(net).over(by_day).alias("balance"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(after)).alias("until"),
        F.lag("day").over(by_day).isNull().alias("is_first"),
    )
    stretch = lambda start, until, balance, *sums: F.struct(
        start.alias("start"), until.alias("until"), balance.cast("long").alias("balance"),
        *[value.cast("long").alias(c) for c, value in zip(amounts, sums)],
    )
    zero = F.lit(0)
    # Before a customer's first entry the balance is 0.
    opening = F.when(F.col("is_first"), stretch(F.lit(before), F.date_sub("day", 1), zero, zero, zero, zero))
    own = stretch(F.col("day"), F.col("until"), F.col("balance"), *[F.col(c) for c in amounts])
    stretches = running.select("customer_id", F.inline(F.array_compact(F.array(opening, own))))
    reached = F.filter(
        date_array(ends), lambda end: (F.col("start") <= end) & (F.col("until") >= F.trunc(end, "month"))
    )
    month_start = F.trunc("month_end", "month")
    in_month = F.date_diff(F.least("until", "month_end"), F.greatest("start", month_start)) + 1
    months = (
        stretches.withColumn("month_end", F.explode(reached))
        .groupBy("customer_id", "month_end")
        .agg(
            *[F.sum(F.when(F.col("start") >= month_start, F.col(c)).otherwise(0)).alias(c) for c in amounts],
            F.max(F.when(F.col("until") >= F.col("month_end"), F.col("balance"))).alias("closing_balance"),
            F.min("balance").alias("lowest_balance"),
            F.sum(F.col("balance") * in_month).alias("balance_days"),
        )
    )
    return months.select(
        "customer_id",
        "month_end",
        (F.col("closing_balance") - net).alias("opening_balance"),
        *amounts,
        "closing_balance",
        "lowest_balance",
        round_ratio(F.col("balance_days"), F.dayofmonth("month_end"), 2).alias("average_balance"),
    )


def ledger_by_node(ledger: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Entries, customers and amount per node, each entry on the node its customer
    was on at its date; entries before any stay form a row without a node.

    Entries fold to one row per customer and day and stays to distinct ones;
    both are then put in one order per customer, where an entry takes the last
    stay before it.  So no pairs of entries and stays are built, and a customer
    costs as many rows as days, however busy.
    """
    entries = ledger.groupBy("customer_id", F.col("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("txn_amount").alias("amount")
    )
    stays = nodes.select("customer_id", F.col("start_date").alias("day"), "node_id", "region_id").distinct()
    # Stays have no entries, and nulls come first: a day's stays precede its entries.
    so_far = Window.partitionBy("customer_id").orderBy("day", "entries", "node_id", "region_id")
    stay = F.when(F.col("entries").isNull(), F.struct("region_id", "node_id"))
    placed = (
        entries.unionByName(stays, allowMissingColumns=True)
        .withColumn("stay", F.last(stay, ignorenulls=True).over(so_far))
        .where("entries is not null")
    )
    per_customer = placed.groupBy("stay.region_id", "stay.node_id", "customer_id").agg(
        F.sum("entries").alias("entries"), F.sum("amount").alias("amount")
    )
    per_node = per_customer.groupBy("region_id", "node_id").agg(
        F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("customers"), F.sum("amount").alias("amount")
    )
    return per_node.join(regions.select("region_id", "region_name"), "region_id", "left").select(
        "region_id", "node_id", "region_name", "entries", "customers", "amount"
    )


# ---------------------------------------------------------------- jobs


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_nodes")


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regions")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_transactions")


def bank_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node ids over all stays, whatever the region."""
    return node_count(_nodes(spark, data_dir))


def bank_nodes_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct node ids used in each known region."""
    return nodes_by_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def bank_allocations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation rows per known region: every stay counts, repeats included."""
    return allocations_by_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def bank_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers allocated to each known region."""
    return customers_by_region(_nodes(spark, data_dir), _regions(spark, data_dir))


def bank_reallocation_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over (customer, node) of the total closed days, to a whole number."""
    return reallocation_days(_nodes(spark, data_dir))


def bank_node_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and node: distinct closed stays and their total days."""
    return node_dwell(_nodes(spark, data_dir))


def bank_totals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and total amount per transaction type exactly as stored."""
    return totals_by_type(_ledger(spark, data_dir))


def bank_deposit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean deposit count per depositor and mean of their rounded mean deposits."""
    return deposit_profile(_ledger(spark, data_dir))


def bank_monthly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of year, customers with over one non-deposit entry and at least one
    non-purchase or withdrawal entry."""
    return monthly_active(_ledger(spark, data_dir))


def bank_monthly_active_depositors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of year, customers with more than one deposit and at least one purchase or
    withdrawal."""
    return monthly_active_depositors(_ledger(spark, data_dir))


def bank_daily_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net signed amount per customer and day, labelled with the month end."""
    return daily_net(_ledger(spark, data_dir))


def bank_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger customer at each balance month end."""
    return balance_month_spine(_ledger(spark, data_dir))


def bank_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net change and closing balance per customer, idle months included."""
    return closing_balance(_ledger(spark, data_dir))


def bank_balance_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers whose balance grew by more than 5% of its size from January to April
    2020."""
    return balance_growth(_ledger(spark, data_dir))


def bank_reallocation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: distinct closed stays and the median, 80th and 95th percentile of their length in days."""
    return reallocation_percentiles(_nodes(spark, data_dir), _regions(spark, data_dir))


def bank_monthly_statements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every customer's monthly statements for January to April 2020, replacing
    earlier ones, and read them back."""
    target = target or output_path(spark, data_dir, "monthly_statements")
    statements = monthly_statements(_ledger(spark, data_dir))
    statements.write.mode("overwrite").parquet(target)
    return read_written(spark, target, statements.schema)


def bank_ledger_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, customers and amount by the node each customer was on at the entry's date."""
    return ledger_by_node(_ledger(spark, data_dir), _nodes(spark, data_dir), _regions(spark, data_dir))


def bank_node_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers on each node over time, with its peaks."""
    return node_occupancy(_nodes(spark, data_dir))
