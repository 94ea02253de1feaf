"""Data quality: validate rows, quarantine failures with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN = "clean"
QUARANTINED = "quarantined"


def with_reason(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason``: the name of the first check a row fails, null for a valid row.

    Each check is (reason, condition that holds for a *bad* row); a null
    condition counts as passing, so write null tests explicitly.
    """
    reason = F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in checks], F.lit(None).cast("string"))
    return df.withColumn("reason", reason)


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``: clean or quarantined, from ``reason``."""
    return df.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINED))
    )


def null_check(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def missing_from(df_key: Column, dim_key: Column) -> Column:
    """True when a non-null key found no match in a left-joined dimension."""
    return df_key.isNotNull() & dim_key.isNull()
