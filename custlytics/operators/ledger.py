"""Account ledger operators: signed amounts, month-end calendars, balances."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.functions.calendar import date_array
from custlytics.functions.codes import DEBIT_TYPES
from custlytics.functions.numeric import round_percent


def normalise_txn_type(txn_type: Column) -> Column:
    """Transaction type without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(txn_type, r"^\s+|\s+$", ""))


def signed_amount(txn_type: Column, amount: Column, debit_types: Sequence[str] = DEBIT_TYPES) -> Column:
    """The amount, negated for types that take money out; any other type,
    including null, counts as money in."""
    return F.when(txn_type.isin(*debit_types), -amount).otherwise(amount)


def month_spine(df: DataFrame, entity: str, month_ends: Sequence[dt.date]) -> DataFrame:
    """Every distinct entity of ``df`` at every date of ``month_ends``."""
    return (
        df.select(entity)
        .distinct()
        .select(entity, F.explode(date_array(list(month_ends))).alias("month_end"))
    )


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def closing_balances(
    df: DataFrame,
    entity: str,
    date: str,
    signed: Column,
    month_ends: Sequence[dt.date],
) -> DataFrame:
    """Monthly net change and closing balance per entity, idle months included.

    One row per distinct entity and month end.  ``net_change`` sums the signed
    amounts dated in the month end's calendar month (0 if none);
    ``closing_balance`` sums all signed amounts dated on or before the month
    end, so older entries open the first balance, and any list of month ends
    works, consecutive or not.  The whole calculation is one partially
    aggregated ``groupBy`` on the entity with two conditional sums per month,
    so no window or join is needed and a busy account costs no more than a
    quiet one.
    """
    ends = list(month_ends)
    amount = F.coalesce(signed, F.lit(0))
    d = F.col(date)
    sums = []
    for i, end in enumerate(ends):
        in_month = (d >= F.lit(_month_start(end))) & (d <= F.lit(end))
        sums.append(F.sum(F.when(in_month, amount).otherwise(0)).alias(f"net{i}"))
        sums.append(F.sum(F.when(d <= F.lit(end), amount).otherwise(0)).alias(f"close{i}"))
    per_entity = df.groupBy(entity).agg(*sums)
    rows = [
        F.struct(
            F.lit(end).alias("month_end"),
            F.col(f"net{i}").cast("long").alias("net_change"),
            F.col(f"close{i}").cast("long").alias("closing_balance"),
        )
        for i, end in enumerate(ends)
    ]
    return per_entity.select(entity, F.inline(F.array(*rows)))


def balances_at(
    df: DataFrame, entity: str, date: str, signed: Column, cutoffs: Sequence[dt.date]
) -> DataFrame:
    """Per entity, the signed total of entries on or before each cutoff (``b0``, ``b1``, ...)."""
    amount = F.coalesce(signed, F.lit(0))
    return df.groupBy(entity).agg(
        *[
            F.sum(F.when(F.col(date) <= F.lit(c), amount).otherwise(0)).cast("long").alias(f"b{i}")
            for i, c in enumerate(cutoffs)
        ]
    )


def active_entities(df: DataFrame, entity: str, period: Column, counters: dict[str, Column], rule) -> DataFrame:
    """Per period, the number of entities whose counters pass ``rule``.

    ``counters`` maps names to boolean conditions counted per (entity,
    period); ``rule`` turns the counted columns into a boolean Column.
    """
    groups = df.groupBy(F.col(entity), period.alias("period")).agg(
        *[F.count_if(cond).alias(name) for name, cond in counters.items()]
    )
    passing = groups.where(rule(groups))
    return passing.groupBy("period").agg(F.count(F.lit(1)).alias("customers"))


def balance_growth(
    df: DataFrame,
    entity: str,
    date: str,
    signed: Column,
    start: dt.date,
    end: dt.date,
    threshold_pct: int = 5,
    scale: int = 2,
) -> DataFrame:
    """Share of entities whose balance grew by more than ``threshold_pct``
    percent of its size between the balances at ``start`` and ``end``.

    With ``a`` and ``z`` the signed totals on or before each date, an entity
    has grown when ``a`` is not 0 and ``100 * (z - a) > threshold_pct * |a|``,
    so growth is measured against the size of ``a`` also when it is
    negative.  One row: ``customers``, ``grown`` and ``grown_pct``.
    """
    ends = balances_at(df, entity, date, signed, [start, end])
    a, z = F.col("b0"), F.col("b1")
    grown = (a != 0) & ((z - a) * 100 > F.abs(a) * threshold_pct)
    counts = ends.agg(F.count(F.lit(1)).alias("customers"), F.count_if(grown).alias("grown"))
    return counts.select(
        "customers", "grown", round_percent(F.col("grown"), F.col("customers"), scale).alias("grown_pct")
    )
