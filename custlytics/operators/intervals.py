"""Validity intervals: stays on a node with a start and an end date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closed_dwell(
    df: DataFrame, keys: Sequence[str], start: str, end: str, open_end: dt.date
) -> DataFrame:
    """Per ``keys``, the number of distinct closed intervals and their total days.

    Intervals ending on ``open_end`` (still open) or with no end are left out;
    an interval repeated in the input counts once.
    """
    closed = df.where(F.col(end).isNotNull() & (F.col(end) != F.lit(open_end)))
    distinct = closed.select(*keys, start, end).distinct()
    return distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(F.datediff(F.col(end), F.col(start))).cast("long").alias("total_days"),
    )
