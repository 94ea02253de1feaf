"""Weekly retail sales reports.

Input: ``weekly_sales``, the raw weekly feed (week_date as text d/m/yy, one
row per report of a region, platform, segment and customer type slice; rows
add up).  Every report reads the feed through :func:`clean_weekly_sales`, so
the week date, calendar columns and segment decoding are defined once and
the optimizer prunes whatever a report does not use.

At scale: each report is one scan of the columns it needs and one
aggregation to a handful of groups (years, weeks, platforms, segments), so
the only shuffle carries partial aggregates; shares are taken over those
aggregated groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlytics.functions.calendar import weekday_name
from custlytics.functions.codes import RETAIL
from custlytics.functions.numeric import round_percent
from custlytics.operators.averages import compare_averages
from custlytics.operators.periods import before_after, missing_periods
from custlytics.operators.sales import clean_weekly_sales
from custlytics.operators.shares import with_share
from custlytics.sources.tables import read_table
from custlytics.sources.warehouse import output_path, read_written

# The date of the change the before-and-after reports measure.
CHANGE_DATE = dt.date(2020, 6, 15)
CHANGE_YEAR = 2020
# Week ranges compared around the change week (week 25 of 2020).
FOUR_WEEKS = ((21, 24), (25, 28))
TWELVE_WEEKS_AS_FILED = ((13, 24), (25, 37))
TWELVE_WEEKS = ((13, 24), (25, 36))
# Business dimensions whose values are compared around the change.
IMPACT_DIMENSIONS = ("region", "platform", "age_band", "demographic", "customer_type")


def weekdays(clean: DataFrame) -> DataFrame:
    """Distinct weekday names of the week dates."""
    return clean.select(weekday_name(F.col("week_date")).alias("week_day")).distinct()


def missing_weeks(clean: DataFrame, first: int = 1, last: int = 52) -> DataFrame:
    """Week numbers ``first``..``last`` that no row carries, in any year."""
    return missing_periods(clean.sparkSession, clean, "week_number", first, last)


def transactions_by_year(clean: DataFrame) -> DataFrame:
    """Total transactions per calendar year."""
    return (
        clean.groupBy("calendar_year")
        .agg(F.sum("transactions").cast("long").alias("transactions"))
        .orderBy(F.asc_nulls_last("calendar_year"))
    )


def region_month_sales(clean: DataFrame) -> DataFrame:
    """Total sales per region and month of year, years pooled."""
    return (
        clean.groupBy("region", "month_number")
        .agg(F.sum("sales").cast("long").alias("sales"))
        .orderBy(F.asc_nulls_last("month_number"), "region")
    )


def rows_by_platform(clean: DataFrame) -> DataFrame:
    """Rows with known transactions per platform."""
    return clean.groupBy("platform").agg(F.count("transactions").alias("records"))


def transactions_by_platform(clean: DataFrame) -> DataFrame:
    """Total transactions per platform."""
    return clean.groupBy("platform").agg(F.sum("transactions").cast("long").alias("transactions"))


def platform_share(clean: DataFrame) -> DataFrame:
    """Each platform's unrounded share of sales per calendar year and month."""
    dated = clean.where(F.col("calendar_year").isNotNull() & F.col("month_number").isNotNull())
    totals = dated.groupBy("calendar_year", "month_number", "platform").agg(
        F.sum("sales").cast("long").alias("sales")
    )
    shared = with_share(totals, "sales", within=["calendar_year", "month_number"])
    return shared.select("calendar_year", "month_number", "platform", "pct").orderBy(
        "calendar_year", "month_number", "platform"
    )


def demographic_share(clean: DataFrame) -> DataFrame:
    """Each demographic's share of a year's sales, one column per demographic."""
    total = F.sum("sales")

    def part(label: str):
        return round_percent(F.sum(F.when(F.col("demographic") == label, F.col("sales"))), total, 2)

    return clean.groupBy("calendar_year").agg(
        part("Couples").alias("couples_pct"),
        part("Families").alias("families_pct"),
        part("Unknown").alias("unknown_pct"),
    )


def retail_share_by_age(clean: DataFrame) -> DataFrame:
    """Each age band's share of Retail sales, to 1 decimal place."""
    retail = clean.where(F.col("platform") == RETAIL)
    totals = retail.groupBy("age_band").agg(F.sum("sales").cast("long").alias("sales"))
    return with_share(totals, "sales", scale=1).select(
        "age_band", F.lit(RETAIL).alias("platform"), "sales", "pct"
    )


def retail_share_by_segment(clean: DataFrame) -> DataFrame:
    """Retail sales share of each age band and demographic pair, largest first."""
    retail = clean.where(F.col("platform") == RETAIL)
    totals = retail.groupBy("age_band", "demographic").agg(F.sum("sales").cast("long").alias("sales"))
    return with_share(totals, "sales", scale=1).orderBy(
        F.desc("sales"), "age_band", "demographic"
    )


def transaction_size(clean: DataFrame) -> DataFrame:
    """Average transaction per year and platform: mean of the rounded row
    averages (whole number) beside total sales over total transactions
    (truncated)."""
    return compare_averages(
        clean, ["calendar_year", "platform"], "avg_transaction", "sales", "transactions"
    )


def anchor_week(clean: DataFrame, change_date: dt.date = CHANGE_DATE) -> DataFrame:
    """Week number of the rows dated on ``change_date``."""
    return clean.where(F.col("week_date") == F.lit(change_date)).select("week_number").distinct()


def change_in_year(
    clean: DataFrame, weeks: tuple[tuple[int, int], tuple[int, int]], year: int = CHANGE_YEAR
) -> DataFrame:
    """Sales change between two week ranges of one calendar year."""
    rows = clean.where(F.col("calendar_year") == year)
    return before_after(rows, "week_number", "sales", weeks[0], weeks[1])


def change_by_year(clean: DataFrame, weeks: tuple[tuple[int, int], tuple[int, int]]) -> DataFrame:
    """Sales change between two week ranges, for every calendar year."""
    return before_after(clean, "week_number", "sales", weeks[0], weeks[1], by=["calendar_year"])


def impact_by_dimension(
    clean: DataFrame,
    weeks: tuple[tuple[int, int], tuple[int, int]] = TWELVE_WEEKS,
    year: int = CHANGE_YEAR,
    dimensions: tuple[str, ...] = IMPACT_DIMENSIONS,
) -> DataFrame:
    """Sales change around the change week for every value of every business
    dimension, most negative first.

    Sales are summed per week and combination of all dimensions first; only
    those few groups are repeated once per dimension as (dimension, value).
    """
    lo, hi = weeks[0][0], weeks[1][1]
    rows = (
        clean.where((F.col("calendar_year") == year) & F.col("week_number").between(lo, hi))
        .groupBy(*dimensions, "week_number")
        .agg(F.sum("sales").alias("sales"))
    )
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions]
    )
    stacked = rows.select(F.inline(pairs), "week_number", "sales")
    change = before_after(stacked, "week_number", "sales", weeks[0], weeks[1], by=["dimension", "value"])
    return change.orderBy(F.asc_nulls_last("change_pct"), "dimension", F.asc_nulls_last("value"))


SUBTOTAL_COLUMNS = ("calendar_year", "region", "platform", "age_band")


def subtotals(clean: DataFrame, columns: tuple[str, ...] = SUBTOTAL_COLUMNS) -> DataFrame:
    """Sales and transactions for every combination of ``columns``, from all of them
    down to none.  ``grouped_by`` names a row's columns, which tells a subtotal
    from a null value.

    The feed is summed once by all columns; only these few sums are added up again
    for each of the combinations.
    """
    sums = [F.sum(c).cast("long").alias(c) for c in ("transactions", "sales")]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in columns])
    cube = clean.groupBy(*columns).agg(*sums).cube(*columns).agg(names.alias("grouped_by"), *sums)
    return cube.select("grouped_by", *columns, "transactions", "sales")


def change_vs_expected(clean: DataFrame, first: int = 13, change: int = 25, last: int = 37) -> DataFrame:
    """Per region: sales from week ``change`` of the change year against what
    earlier weeks predict, with the standard error of the difference.

    The model has a level per week of the year and one slope per calendar year.
    Least squares then have a closed form: the slope comes from deviations from
    each week's means, and a week's level from its means.  Both are plain sums over
    one row per region and week, so no matrix is built.
    """
    year, week, sales = F.col("calendar_year"), F.col("week_number"), F.col("sales")
    weeks = (
        clean.where(week.between(first, last) & (year <= CHANGE_YEAR))
        .groupBy("region", "week_number", "calendar_year")
        .agg(F.sum("sales").cast("long").alias("sales"))
    )
    is_compared = (year == CHANGE_YEAR) & (week >= change)
    same_week = Window.partitionBy("region", "week_number")
    mean = lambda value: F.avg(F.when(~is_compared, value)).over(same_week)
    fitted = (
        weeks.withColumn("is_compared", is_compared)
        .withColumn("mean_year", mean(year))
        .withColumn("mean_sales", mean(sales))
        .withColumn("n", F.count_if(~is_compared).over(same_week))
        .withColumn("x", year - F.col("mean_year"))
        .withColumn("y", sales - F.col("mean_sales"))
    )
    over = lambda rows, value: F.sum(F.when(rows, value))
    fit, compared = ~F.col("is_compared"), F.col("is_compared")
    sums = fitted.groupBy("region").agg(
        F.count_if(compared).alias("compared"),
        F.count_if(compared & (F.col("n") > 0)).alias("known"),
        over(compared, sales).alias("actual_sales"),
        over(compared, F.col("mean_sales")).alias("level"),
        over(compared, F.col("x")).alias("years_ahead"),
        over(compared & (F.col("n") > 0), 1 / F.when(F.col("n") > 0, F.col("n"))).alias("level_variance"),
        over(fit, F.col("x") * F.col("x")).alias("xx"),
        over(fit, F.col("x") * F.col("y")).alias("xy"),
        over(fit, F.col("y") * F.col("y")).alias("yy"),
        (F.count_if(fit) - F.count_distinct(F.when(fit, week)) - 1).alias("freedom"),
    )
    is_known = (F.col("known") == F.col("compared")) & (F.col("xx") > 0)
    slope = F.when(is_known, F.col("xy") / F.when(F.col("xx") > 0, F.col("xx")))
    # greatest() skips nulls, so an unknown slope needs its own condition.
    residuals = F.when(is_known, F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0)))
    errors = residuals / F.when(F.col("freedom") > 0, F.col("freedom"))
    spread = F.col("compared") + F.col("level_variance") + F.col("years_ahead") ** 2 / F.when(F.col("xx") > 0, F.col("xx"))
    return (
        sums.where("compared > 0")
        .withColumn("expected_sales", F.col("level") + slope * F.col("years_ahead"))
        .select(
            "region",
            "actual_sales",
            "expected_sales",
            (F.col("actual_sales") - F.col("expected_sales")).alias("difference"),
            F.sqrt(errors * spread).alias("std_error"),
        )
    )


# ---------------------------------------------------------------- jobs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_weekly_sales(read_table(spark, data_dir, "weekly_sales"))


def sales_clean(
    spark: SparkSession, data_dir: str, target: str | None = None, view: str | None = None
) -> DataFrame:
    """Write the cleaned weekly sales table, replacing any earlier one, and read it back.

    The raw feed is only read.  ``target`` defaults to a folder for this
    source under the session's shared checkpoint folder; with ``view`` the
    cleaned table is also registered as a temporary view of that name, for
    SQL over it in the same session.
    """
    target = target or output_path(spark, data_dir, "weekly_sales_clean")
    cleaned = _clean(spark, data_dir)
    cleaned.write.mode("overwrite").parquet(target)
    result = read_written(spark, target, cleaned.schema)
    if view:
        result.createOrReplaceTempView(view)
    return result


def sales_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekday names of the week dates."""
    return weekdays(_clean(spark, data_dir))


def sales_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week numbers 1 to 52 that no sales row carries, in any year."""
    return missing_weeks(_clean(spark, data_dir))


def sales_transactions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transactions per calendar year."""
    return transactions_by_year(_clean(spark, data_dir))


def sales_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per region and month of year, years pooled."""
    return region_month_sales(_clean(spark, data_dir))


def sales_rows_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with known transactions per platform."""
    return rows_by_platform(_clean(spark, data_dir))


def sales_transactions_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transactions per platform."""
    return transactions_by_platform(_clean(spark, data_dir))


def sales_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's unrounded share of sales per calendar year and month."""
    return platform_share(_clean(spark, data_dir))


def sales_demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demographic's share of a year's sales, one column per demographic."""
    return demographic_share(_clean(spark, data_dir))


def sales_retail_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age band's share of Retail sales, to 1 decimal place."""
    return retail_share_by_age(_clean(spark, data_dir))


def sales_retail_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail sales share of each age band and demographic pair, largest first."""
    return retail_share_by_segment(_clean(spark, data_dir))


def sales_transaction_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average transaction per year and platform: mean of the row averages beside total sales
    over total transactions."""
    return transaction_size(_clean(spark, data_dir))


def sales_anchor_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week number of the rows dated 2020-06-15, the date of the change."""
    return anchor_week(_clean(spark, data_dir))


def sales_before_after_4w(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales change from weeks 21-24 to weeks 25-28, the four weeks either side of the
    change."""
    return change_in_year(_clean(spark, data_dir), FOUR_WEEKS)


def sales_before_after_12w(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales change from weeks 13-24 to weeks 25-37, twelve weeks before against thirteen
    after."""
    return change_in_year(_clean(spark, data_dir), TWELVE_WEEKS_AS_FILED)


def sales_before_after_4w_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales change from weeks 21-24 to weeks 25-28, for every calendar year."""
    return change_by_year(_clean(spark, data_dir), FOUR_WEEKS)


def sales_before_after_12w_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales change from weeks 13-24 to weeks 25-37, for every calendar year."""
    return change_by_year(_clean(spark, data_dir), TWELVE_WEEKS_AS_FILED)


def sales_before_after_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales change from weeks 13-24 to weeks 25-36, twelve weeks either side, for every
    calendar year."""
    return change_by_year(_clean(spark, data_dir), TWELVE_WEEKS)


def sales_impact_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales change from weeks 13-24 to 25-36 for every value of every business dimension,
    most negative first."""
    raw = read_table(spark, data_dir, "weekly_sales")
    return impact_by_dimension(clean_weekly_sales(raw, keep=["customer_type"]))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and subtotals by year, region, platform and age band."""
    return subtotals(_clean(spark, data_dir))


def sales_change_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales after the change against what trend and season predict, per region."""
    return change_vs_expected(_clean(spark, data_dir))
