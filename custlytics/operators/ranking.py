"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller ``tie`` values.

    Planned as a per-partition top-k followed by one small merge, so only
    ``k`` rows per partition move.
    """
    return df.orderBy(F.desc(measure), *[F.asc_nulls_last(t) for t in tie]).limit(k)
