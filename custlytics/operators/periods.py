"""Period operators: gaps in a numbered calendar, before-and-after comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.functions.numeric import round_percent


def missing_periods(spark: SparkSession, df: DataFrame, period: str, lo: int, hi: int) -> DataFrame:
    """Whole numbers ``lo``..``hi`` that are the ``period`` of no row of ``df``."""
    if hi < lo:
        raise ValueError("hi must not be below lo")
    present = df.select(F.col(period).cast("long").alias("p")).where(F.col("p").isNotNull()).distinct()
    calendar = spark.range(lo, hi + 1).select(F.col("id").alias("p"))
    return calendar.join(present, "p", "left_anti").select(F.col("p").cast("int").alias(period))


def before_after(
    df: DataFrame,
    period: str,
    value: str,
    before: tuple[int, int],
    after: tuple[int, int],
    by: Sequence[str] = (),
    scale: int = 2,
) -> DataFrame:
    """Change of ``value`` between two inclusive ``period`` ranges, per ``by``.

    ``sales_change`` = after - before and ``change_pct`` = 100 * change /
    before rounded to ``scale`` places; a side without rows is null and so are
    both results.  With ``by`` there is one row per group having rows in
    either range; without it, exactly one row.  One pass, two conditional sums.
    """
    p = F.col(period)
    lo, hi = min(before[0], after[0]), max(before[1], after[1])
    rows = df.where(p.between(lo, hi)) if by else df
    in_before, in_after = p.between(*before), p.between(*after)
    sums = [
        F.sum(F.when(in_before, F.col(value))).alias("before"),
        F.sum(F.when(in_after, F.col(value))).alias("after"),
    ]
    agg = rows.groupBy(*by).agg(*sums) if by else rows.agg(*sums)
    change = F.col("after") - F.col("before")
    return agg.select(
        *by,
        change.cast("long").alias("sales_change"),
        round_percent(change, F.col("before"), scale).alias("change_pct"),
    )
