"""Shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlytics.functions.numeric import percent, round_percent


def with_share(
    df: DataFrame, value: str, within: Sequence[str] = (), out: str = "pct", scale: int | None = None
) -> DataFrame:
    """Add ``out`` = 100 * ``value`` / its total within ``within``.

    Meant for already aggregated rows.  Within groups the total is a window
    sum partitioned by ``within``; the grand total (no ``within``) is a scalar
    subquery bound to a column, so no window ever gathers all groups into one
    task.  ``scale=None`` keeps the unrounded double; otherwise the share is
    rounded half away from zero.
    """
    if within:
        shared = df.withColumn("_total", F.sum(value).over(Window.partitionBy(*within)))
    else:
        shared = df.withColumn("_total", df.agg(F.sum(value)).scalar())
    total = F.col("_total")
    share = percent(F.col(value), total) if scale is None else round_percent(F.col(value), total, scale)
    return shared.withColumn(out, share).drop("_total")


def distinct_count(df: DataFrame, col: str) -> Column:
    """A scalar subquery with the number of distinct non-null ``col`` in ``df``."""
    return df.agg(F.count_distinct(col)).scalar()


def entity_share(
    subset: DataFrame, population: DataFrame, entity: str, by: Sequence[str] = ()
) -> DataFrame:
    """Per ``by`` group of ``subset``: its ``rows`` and distinct ``entities``,
    beside ``population``, the distinct entities of ``population``.

    The caller picks the numerator (rows or entities) and the rounding.  The
    population count is a scalar subquery bound to one column, so it runs
    once however often a share formula refers to it.
    """
    counts = [F.count(F.lit(1)).alias("rows"), F.count_distinct(entity).alias("entities")]
    agg = subset.groupBy(*by).agg(*counts) if by else subset.agg(*counts)
    return agg.withColumn("population", distinct_count(population, entity))
