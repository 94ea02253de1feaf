"""Subscription lifecycle reports over plan-change rows.

Inputs: ``subscriptions`` (customer_id, plan_id, start_date; one row per plan
change, possibly repeated, with unknown or null plans and null dates) and the
``plans`` dimension (plan_id, plan_name).  Where a report says it joins to
plans, rows with a null or unknown plan are dropped first.  Percentages are
over every distinct customer of the unfiltered table.

At scale: counts, churn, reach, snapshot and days-to-annual are plain
aggregations that combine map-side.  Reports that follow a customer's
history in order fold exact repeats first, so their per-customer window
sorts distinct (date, plan) pairs only; the all-customer denominator is one
scalar subquery per report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.functions.calendar import date_array, month_ends
from custlytics.functions.codes import ANNUAL, BASIC_MONTHLY, CHURN, PRO_MONTHLY, TRIAL
from custlytics.functions.numeric import percent, round_percent, round_ratio
from custlytics.operators.sequences import (
    date_rank_key,
    key_date,
    key_tie,
    latest_state,
    ordered_states,
    pair_gap_mean_parts,
    state_paths,
    transitions,
)
from custlytics.operators.shares import distinct_count, entity_share, with_share
from custlytics.sources.tables import read_table
from custlytics.sources.warehouse import output_path, read_written

YEAR_START = dt.date(2020, 1, 1)
YEAR_END = dt.date(2020, 12, 31)


def _plan_names(plans: DataFrame) -> DataFrame:
    return plans.select("plan_id", "plan_name")


def known_plans(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows whose plan is in ``plans``, with its plan_name."""
    return subscriptions.join(_plan_names(plans), "plan_id")


def _with_all_customers(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``all_customers``: distinct customers over every subscriptions row.

    A scalar subquery bound to one column, so it runs once however often the
    share formula refers to it.
    """
    return df.withColumn("all_customers", distinct_count(subscriptions, "customer_id"))


def _all_customers() -> Column:
    return F.col("all_customers")


def _date(col: str = "start_date") -> Column:
    return F.col(col)


# ---------------------------------------------------------------- counts


def customer_count(subscriptions: DataFrame) -> DataFrame:
    """Distinct customers ever seen, whatever their plan or date."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("customers"))


def trials_by_month(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Trial rows per month of year, years pooled; null dates form a null month."""
    trials = known_plans(subscriptions, plans).where(F.col("plan_id") == TRIAL)
    return (
        trials.groupBy(F.month("start_date").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy(F.asc_nulls_last("month_number"))
    )


def trials_by_month_start(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Trial rows per calendar month, keyed by the month's first day."""
    trials = known_plans(subscriptions, plans).where(F.col("plan_id") == TRIAL)
    return (
        trials.groupBy(F.trunc("start_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("trials"))
        .orderBy(F.asc_nulls_last("month_start"))
    )


def plan_starts_after(subscriptions: DataFrame, plans: DataFrame, after: dt.date = YEAR_END) -> DataFrame:
    """Rows per plan dated after ``after``, repeats counted."""
    later = known_plans(subscriptions, plans).where(_date() > F.lit(after))
    return (
        later.groupBy("plan_id", "plan_name")
        .agg(F.count(F.lit(1)).alias("starts"))
        .orderBy("plan_id")
    )


def annual_upgrades(subscriptions: DataFrame, before: dt.date = YEAR_END) -> DataFrame:
    """Distinct customers with an annual-plan row dated strictly before ``before``."""
    rows = subscriptions.where((F.col("plan_id") == ANNUAL) & (_date() < F.lit(before)))
    return rows.agg(F.count_distinct("customer_id").alias("customers"))


def annual_upgrades_in_year(
    subscriptions: DataFrame, first: dt.date = YEAR_START, last: dt.date = YEAR_END
) -> DataFrame:
    """Distinct customers with an annual-plan row dated from ``first`` to ``last``."""
    rows = subscriptions.where((F.col("plan_id") == ANNUAL) & _date().between(F.lit(first), F.lit(last)))
    return rows.agg(F.count_distinct("customer_id").alias("customers"))


# ---------------------------------------------------------------- churn


def churn_rate(subscriptions: DataFrame) -> DataFrame:
    """Churned customers, and churn *rows* as an unrounded percentage of all customers."""
    per_customer = subscriptions.groupBy("customer_id").agg(
        F.count_if(F.col("plan_id") == CHURN).alias("churn_rows")
    )
    return per_customer.agg(
        F.count_if(F.col("churn_rows") > 0).alias("churned"),
        percent(F.coalesce(F.sum("churn_rows"), F.lit(0)), F.count("customer_id")).alias("churn_pct"),
    )


def churn_rate_rounded(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct churned customers and their share of all customers, 1 decimal place."""
    churn_rows = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(
        F.col("plan_id") == CHURN
    )
    share = entity_share(churn_rows, subscriptions, "customer_id")
    return share.select(
        F.col("entities").alias("churned"),
        round_percent(F.col("entities"), F.col("population"), 1).alias("churn_pct"),
    )


def churn_after_trial(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers whose second row (by date, then plan) is churn; whole-number share."""
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi")
    states = ordered_states(known, "customer_id", ["start_date", "plan_id"])
    last_step = F.col("first_step") + F.col("copies") - 1
    # Exactly one state of a customer covers step 2, so rows count customers.
    second = states.where((F.col("first_step") <= 2) & (last_step >= 2))
    churned = second.where(F.col("plan_id") == CHURN).agg(F.count(F.lit(1)).alias("churned"))
    return _with_all_customers(churned, subscriptions).select(
        "churned", round_percent(F.col("churned"), _all_customers(), 0).alias("churn_pct")
    )


# ---------------------------------------------------------------- sequences


def plan_after_trial(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan that directly follows a trial row: customers and unrounded share.

    All rows take part in the ordering, unknown or null plans included; a
    repeated trial row is followed by itself (plan 0).
    """
    states = ordered_states(subscriptions, "customer_id", ["start_date", "plan_id"])
    trials = states.where(F.col("plan_id") == TRIAL)
    followers = F.array(F.when(F.col("copies") >= 2, F.lit(TRIAL)), F.col("next_plan_id"))
    nexts = (
        trials.select("customer_id", F.explode(followers).alias("plan_id"))
        .where(F.col("plan_id").isNotNull())
        .distinct()
    )
    counts = nexts.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    named = counts.join(_plan_names(plans), "plan_id", "left")
    return _with_all_customers(named, subscriptions).select(
        F.col("plan_id").cast("int"),
        "plan_name",
        "customers",
        percent(F.col("customers"), _all_customers()).alias("pct"),
    )


def downgrades(
    subscriptions: DataFrame,
    plans: DataFrame,
    first: dt.date = YEAR_START,
    last: dt.date = YEAR_END,
    from_plan: int = PRO_MONTHLY,
    to_plan: int = BASIC_MONTHLY,
) -> DataFrame:
    """Steps from ``from_plan`` straight to ``to_plan`` among known-plan rows
    dated ``first``..``last``; the date filter comes before the ordering."""
    rows = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(
        _date().between(F.lit(first), F.lit(last))
    )
    states = ordered_states(rows, "customer_id", ["start_date", "plan_id"])
    steps = states.where((F.col("plan_id") == from_plan) & (F.col("next_plan_id") == to_plan))
    return steps.agg(F.count(F.lit(1)).alias("downgrades"))


def plan_transitions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's dated known-plan rows in order, with step and successor."""
    rows = known_plans(subscriptions, plans).where(_date().isNotNull())
    out = transitions(rows, "customer_id", ["start_date", "plan_id"], carry=["plan_name"])
    return out.select(
        "customer_id",
        "step",
        "plan_id",
        "plan_name",
        "start_date",
        "next_plan_id",
        "next_start_date",
    )


def plan_paths(subscriptions: DataFrame, plans: DataFrame, sep: str = " > ") -> DataFrame:
    """Customers per whole plan path, renewals and repeats collapsed; share to 2 places."""
    rows = known_plans(subscriptions, plans).where(_date().isNotNull())
    paths = state_paths(rows, "customer_id", ["start_date", "plan_id"], "plan_id", "plan_name", sep)
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("customers"))
    return with_share(counts, "customers", scale=2)


def days_to_annual(subscriptions: DataFrame) -> DataFrame:
    """Mean days from a trial row to an annual row of the same customer, over all pairs."""
    parts = pair_gap_mean_parts(subscriptions, "customer_id", "plan_id", "start_date", TRIAL, ANNUAL)
    return parts.select(round_ratio(F.col("gap_days"), F.col("pairs"), 0).alias("avg_days"))


# ---------------------------------------------------------------- plan in force


def plan_reach(subscriptions: DataFrame, plans: DataFrame, until: dt.date = YEAR_END) -> DataFrame:
    """Per non-trial plan, customers who ever started it on or before ``until``."""
    rows = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(
        (_date() <= F.lit(until)) & (F.col("plan_id") != TRIAL)
    )
    share = entity_share(rows, subscriptions, "customer_id", by=["plan_id"])
    return share.select(
        "plan_id",
        F.col("entities").alias("customers"),
        round_percent(F.col("entities"), F.col("population"), 1).alias("pct"),
    )


def plan_snapshot(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date = YEAR_END) -> DataFrame:
    """Customers by the plan in force on ``as_of`` (latest row, larger plan on a tie)."""
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi")
    current = latest_state(known, "customer_id", "start_date", "plan_id", cutoff=F.lit(as_of))
    counts = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    named = counts.join(_plan_names(plans), "plan_id")
    return _with_all_customers(named, subscriptions).select(
        "plan_id",
        "plan_name",
        "customers",
        round_percent(F.col("customers"), _all_customers(), 1).alias("pct"),
    )


def plan_mix_by_month_end(subscriptions: DataFrame, plans: DataFrame, year: int = 2020) -> DataFrame:
    """Customers by plan in force at each month end of ``year``.

    Rows are first reduced to each customer's latest state per month (older
    rows share one bucket), so the window that carries a state forward to
    later month ends sees at most thirteen rows per customer.
    """
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    ends = month_ends(first, 12)
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(
        _date().isNotNull() & (_date() <= F.lit(last))
    )
    bucket = F.when(_date() < F.lit(first), F.lit(first - dt.timedelta(days=1))).otherwise(
        F.last_day("start_date")
    )
    per_month = known.groupBy("customer_id", bucket.alias("bucket")).agg(
        F.max(date_rank_key(F.col("start_date"), F.col("plan_id"))).alias("k")
    )
    w = Window.partitionBy("customer_id").orderBy("bucket")
    spans = per_month.withColumn("next_bucket", F.lead("bucket").over(w))
    in_force = F.filter(
        date_array(ends),
        lambda m: (m >= F.col("bucket")) & (F.col("next_bucket").isNull() | (m < F.col("next_bucket"))),
    )
    exploded = spans.select(key_tie(F.col("k")).alias("plan_id"), F.explode(in_force).alias("month_end"))
    counts = exploded.groupBy("month_end", "plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return counts.join(_plan_names(plans), "plan_id").select(
        "month_end", "plan_id", "plan_name", "customers"
    )


def monthly_revenue(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers and recurring revenue per plan at each month end, from the first
    to the last month with a plan change.  An annual price counts a twelfth a
    month; plans without a price, such as churn, have no rows.

    A customer's last plan of a month adds one to that plan from there on and
    takes one from the plan before, so customers aren't repeated for every
    month; the running sums see one row per plan and month.
    """
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(_date().isNotNull())
    latest = known.groupBy("customer_id", F.last_day("start_date").alias("month_end")).agg(
        F.max(date_rank_key(F.col("start_date"), F.col("plan_id"))).alias("k")
    )
    by_month = Window.partitionBy("customer_id").orderBy("month_end")
    plan = key_tie(F.col("k"))
    steps = latest.select("month_end", plan.alias("now"), F.lag(plan).over(by_month).alias("before"))
    changes = (
        steps.select(
            "month_end",
            F.inline(
                F.array(
                    F.struct(F.col("now").alias("plan_id"), F.lit(1).alias("change")),
                    F.struct(F.col("before").alias("plan_id"), F.lit(-1).alias("change")),
                )
            ),
        )
        .where("plan_id is not null")
        .groupBy("plan_id", "month_end")
        .agg(F.sum("change").alias("change"))
    )
    of_plan = Window.partitionBy("plan_id").orderBy("month_end")
    last_month = changes.agg(F.max("month_end")).scalar()
    until = F.coalesce(F.add_months(F.lead("month_end").over(of_plan), -1), last_month)
    counts = changes.select(
        "plan_id",
        F.trunc("month_end", "month").alias("first"),
        F.last_day(until).alias("until"),
        F.sum("change").over(of_plan).alias("customers"),
    ).where("customers > 0")
    months = F.sequence(F.col("first"), F.col("until"), F.expr("interval 1 month"))
    revenue = F.when(
        F.col("plan_id") == ANNUAL,
        F.round(F.col("customers") * F.col("price") / F.lit(12).cast("decimal(2,0)"), 2),
    ).otherwise(F.col("customers") * F.col("price"))
    return (
        counts.withColumn("month", F.explode(months))
        .join(plans.where("price is not null"), "plan_id")
        .select(
            F.last_day("month").alias("month_end"),
            F.col("plan_id").cast("int").alias("plan_id"),
            "plan_name",
            "customers",
            revenue.cast("decimal(18,2)").alias("revenue"),
        )
    )


def cohort_retention(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month of first plan change: customers not in churn at the end of that
    month and of every later one, up to the table's last month.

    A customer counts only in months in which they leave or come back; running
    sums over one row per cohort and month give the rest.
    """
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(_date().isNotNull())
    latest = known.groupBy("customer_id", F.trunc("start_date", "month").alias("month")).agg(
        F.max(date_rank_key(F.col("start_date"), F.col("plan_id"))).alias("k")
    )
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    stays = F.when(key_tie(F.col("k")) == CHURN, 0).otherwise(1)
    steps = latest.select(
        "month",
        F.first("month").over(of_customer).alias("cohort_month"),
        (stays - F.coalesce(F.lag(stays).over(of_customer), F.lit(0))).alias("change"),
    )
    is_new = F.when(F.col("month") == F.col("cohort_month"), 1).otherwise(0)
    changes = steps.groupBy("cohort_month", "month").agg(
        F.sum("change").alias("change"), F.sum(is_new).alias("new")
    )
    of_cohort = Window.partitionBy("cohort_month").orderBy("month")
    last_month = changes.agg(F.max("month")).scalar()
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    until = F.coalesce(since(F.lead("month").over(of_cohort)) - 1, since(last_month))
    spans = changes.select(
        "cohort_month",
        since(F.col("month")).alias("first"),
        until.alias("until"),
        F.sum("new").over(of_cohort).alias("cohort_size"),
        F.sum("change").over(of_cohort).alias("retained"),
    )
    return spans.select(
        "cohort_month",
        F.explode(F.sequence("first", "until")).alias("months_since"),
        "cohort_size",
        "retained",
        round_percent(F.col("retained"), F.col("cohort_size"), 1).alias("retained_pct"),
    )


def churn_risk(
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: dt.date = YEAR_END,
    horizon: int = 3,
    history: int = 9,
    prior_customers: int = 20,
) -> DataFrame:
    """Chance that each customer on a paid plan churns within ``horizon`` months.

    The risk is how often customers churned who were as long on the same plan
    at one of the ``history`` month ends that lie ``horizon`` months or more
    before ``as_of``.  ``prior_customers`` at the overall rate are added to each
    of these groups, so a small one is near that rate and one never seen has
    it.  Rows after ``as_of`` are not read.
    """
    start = as_of.year * 12 + as_of.month - horizon - history
    snapshots = [*month_ends(dt.date(start // 12, start % 12 + 1, 1), history), as_of]
    known = subscriptions.join(_plan_names(plans), "plan_id", "left_semi").where(_date() <= F.lit(as_of))
    key = date_rank_key(F.col("start_date"), F.col("plan_id"))
    per_customer = known.groupBy("customer_id").agg(
        *[F.max(F.when(_date() <= F.lit(s), key)).alias(f"k{i}") for i, s in enumerate(snapshots)],
        *[
            F.bool_or(
                (F.col("plan_id") == CHURN)
                & (_date() > F.lit(s))
                & (_date() <= F.last_day(F.add_months(F.lit(s), horizon)))
            ).alias(f"churned{i}")
            for i, s in enumerate(snapshots)
        ],
    )
    states = per_customer.select(
        "customer_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("snapshot"),
                        key_tie(F.col(f"k{i}")).alias("plan_id"),
                        F.floor(F.date_diff(F.lit(s), key_date(F.col(f"k{i}"))) / 30).alias("months"),
                        F.col(f"churned{i}").cast("int").alias("churned"),
                    )
                    for i, s in enumerate(snapshots)
                ]
            )
        ),
    ).where(F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, ANNUAL))
    groups = (
        states.where(F.col("snapshot") < F.lit(as_of))
        .groupBy("plan_id", "months")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("churned").alias("churned"))
    )
    overall = F.coalesce(groups.agg(F.sum("churned") / F.sum("n")).scalar(), F.lit(0.0))
    seen = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        states.where(F.col("snapshot") == F.lit(as_of))
        .select("customer_id", "plan_id", "months")
        .join(groups, ["plan_id", "months"], "left")
        .withColumn("overall", overall)
        .select(
            "customer_id",
            "plan_id",
            ((seen("churned") + prior_customers * F.col("overall")) / (seen("n") + prior_customers)).alias(
                "churn_risk"
            ),
        )
    )


# ---------------------------------------------------------------- survival and payments


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def time_to_churn(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of customers still subscribed by months since their first paid plan,
    per plan (a survival curve).

    Customers who haven't churned count as at risk for as long as they were
    observed, up to the latest date in the table.  A customer is one row after the
    first aggregation, and the curve needs one row per plan and month.
    """
    known = known_plans(subscriptions, plans).where(_date().isNotNull())
    latest = known.agg(F.max("start_date").alias("d")).scalar()
    plan, date = F.col("plan_id"), _date()
    paid = F.when(plan.isin(BASIC_MONTHLY, PRO_MONTHLY, ANNUAL), F.struct(date.alias("date"), (-plan).alias("plan")))
    customers = (
        known.groupBy("customer_id")
        .agg(F.min(paid).alias("entry"), F.collect_set(F.when(plan == CHURN, date)).alias("churns"))
        .where("entry is not null")
        .withColumn("churn", F.array_min(F.filter("churns", lambda d: d >= F.col("entry.date"))))
        .withColumn("latest", latest)
    )
    end = F.coalesce("churn", "latest")
    durations = customers.groupBy(
        (-F.col("entry.plan")).alias("plan_id"), (_months(end) - _months(F.col("entry.date"))).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), F.count("churn").alias("churned"))
    months = durations.groupBy("plan_id").agg(
        F.explode(F.sequence(F.lit(0), F.max("months_since"))).alias("months_since")
    )
    from_now = Window.partitionBy("plan_id").orderBy(F.desc("months_since"))
    so_far = Window.partitionBy("plan_id").orderBy("months_since")
    return (
        months.join(durations, ["plan_id", "months_since"], "left")
        .withColumn("at_risk", F.sum("customers").over(from_now))
        .withColumn("churned", F.coalesce("churned", F.lit(0).cast("long")))
        .withColumn("subscribed_pct", 100 * F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
        .join(_plan_names(plans), "plan_id")
        .select("plan_id", "months_since", "plan_name", "at_risk", "churned", "subscribed_pct")
    )


def payments(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every amount each customer is charged: a plan's price on its first day, then
    monthly (yearly for the annual plan) while it is in force.

    Repeats and changes on one day fold first, so a customer's window holds a row
    per day with a change.
    """
    prices = plans.select("plan_id", "plan_name", F.col("price").alias("amount"))
    known = subscriptions.join(prices.select("plan_id"), "plan_id").where(_date().isNotNull())
    latest = known.agg(F.max("start_date").alias("d")).scalar()
    in_order = Window.partitionBy("customer_id").orderBy("start_date")
    held = (
        known.groupBy("customer_id", "start_date")
        .agg(F.max("plan_id").alias("plan_id"))
        .withColumn("until", F.coalesce(F.date_sub(F.lead("start_date").over(in_order), 1), latest))
        .join(prices, "plan_id")
        .where("amount > 0")
    )
    step = F.when(F.col("plan_id") == ANNUAL, 12).otherwise(1)
    after = F.sequence(F.lit(0), _months(F.col("until")) - _months(_date()), step)
    charged = F.filter(F.transform(after, lambda n: F.add_months("start_date", n)), lambda d: d <= F.col("until"))
    return held.select("*", F.explode(charged).alias("payment_date")).select(
        "customer_id",
        "payment_date",
        F.row_number().over(Window.partitionBy("customer_id").orderBy("payment_date")).alias("payment_number"),
        "plan_id",
        "plan_name",
        "amount",
    )


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subscriptions"), read_table(spark, data_dir, "plans")


def sub_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers ever seen, whatever their plan or date."""
    return customer_count(read_table(spark, data_dir, "subscriptions"))


def sub_trials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per month of year, years pooled; null dates form a null month."""
    return trials_by_month(*_inputs(spark, data_dir))


def sub_trials_by_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial rows per calendar month, keyed by the month's first day."""
    return trials_by_month_start(*_inputs(spark, data_dir))


def sub_plan_starts_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per plan dated after 2020, repeats counted."""
    return plan_starts_after(*_inputs(spark, data_dir))


def sub_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned customers, and churn *rows* as an unrounded percentage of all customers."""
    return churn_rate(read_table(spark, data_dir, "subscriptions"))


def sub_churn_rate_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct churned customers and their share of all customers, 1 decimal place."""
    return churn_rate_rounded(*_inputs(spark, data_dir))


def sub_churn_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose second row (by date, then plan) is churn; whole-number share."""
    return churn_after_trial(*_inputs(spark, data_dir))


def sub_plan_after_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan that directly follows a trial row: customers and unrounded share."""
    return plan_after_trial(*_inputs(spark, data_dir))


def sub_plan_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-trial plan, customers who ever started it on or before 2020-12-31, with their
    share."""
    return plan_reach(*_inputs(spark, data_dir))


def sub_annual_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with an annual-plan row dated strictly before 2020-12-31."""
    return annual_upgrades(read_table(spark, data_dir, "subscriptions"))


def sub_annual_upgrades_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers with an annual-plan row dated in 2020."""
    return annual_upgrades_in_year(read_table(spark, data_dir, "subscriptions"))


def sub_days_to_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from a trial row to an annual row of the same customer, over all pairs."""
    return days_to_annual(read_table(spark, data_dir, "subscriptions"))


def sub_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from pro monthly straight to basic monthly among known-plan rows dated in 2020."""
    return downgrades(*_inputs(spark, data_dir))


def sub_plan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the plan in force on 2020-12-31 (latest row, larger plan on a tie), with
    their share."""
    return plan_snapshot(*_inputs(spark, data_dir))


def sub_plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's dated known-plan rows in order, with step and successor."""
    return plan_transitions(*_inputs(spark, data_dir))


def sub_plan_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per whole plan path, renewals and repeats collapsed; share to 2 places."""
    return plan_paths(*_inputs(spark, data_dir))


def sub_plan_mix_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by plan in force at each month end of 2020."""
    return plan_mix_by_month_end(*_inputs(spark, data_dir))


def sub_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue per plan."""
    return monthly_revenue(*_inputs(spark, data_dir))


def sub_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort that has not churned, month by month."""
    return cohort_retention(*_inputs(spark, data_dir))


def sub_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated risk of churn in the first quarter of 2021 for every paying customer."""
    return churn_risk(*_inputs(spark, data_dir))


def sub_time_to_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share still subscribed by months since the first paid plan, per plan."""
    return time_to_churn(*_inputs(spark, data_dir))


def sub_payments(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the payments table, replacing any earlier one, and read it back."""
    target = target or output_path(spark, data_dir, "payments")
    charged = payments(*_inputs(spark, data_dir))
    charged.write.mode("overwrite").parquet(target)
    return read_written(spark, target, charged.schema)
