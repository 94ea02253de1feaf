"""Cleaning of the raw weekly sales feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlytics.functions.calendar import WEEK_DATE_FORMAT, parse_date
from custlytics.functions.codes import AGE_BANDS, DEMOGRAPHICS, UNKNOWN
from custlytics.functions.numeric import round_ratio_decimal

CLEAN_COLUMNS = (
    "week_date",
    "week_number",
    "month_number",
    "calendar_year",
    "region",
    "platform",
    "segment",
    "age_band",
    "demographic",
    "transactions",
    "avg_transaction",
    "sales",
)


def _decode(code: Column, mapping: dict[str, str]) -> Column:
    out = None
    for key, label in mapping.items():
        out = (F.when(code == key, label) if out is None else out.when(code == key, label))
    return out.otherwise(UNKNOWN)


def age_band(segment: Column) -> Column:
    """Age band from the last character of a segment code; Unknown otherwise."""
    return _decode(F.substring(segment, -1, 1), AGE_BANDS)


def demographic(segment: Column) -> Column:
    """Demographic from the first character of a segment code; Unknown otherwise."""
    return _decode(F.substring(segment, 1, 1), DEMOGRAPHICS)


def clean_weekly_sales(
    raw: DataFrame, date_format: str = WEEK_DATE_FORMAT, keep: Sequence[str] = ()
) -> DataFrame:
    """Row-for-row cleaning of the weekly feed.

    Types the week date, adds its ISO week, month and year, decodes the
    segment into age band and demographic, and adds the average transaction
    (sales / transactions to 2 places, null for 0 or null transactions).
    One narrow projection: no shuffle, and columns a caller does not use are
    pruned from the scan.  ``keep`` names raw columns to carry along at the
    end, such as ``customer_type``.
    """
    week_date = parse_date(F.col("week_date"), date_format)
    typed = raw.withColumn("week_date", week_date)
    return typed.select(
        "week_date",
        F.weekofyear("week_date").alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("calendar_year"),
        "region",
        "platform",
        "segment",
        age_band(F.col("segment")).alias("age_band"),
        demographic(F.col("segment")).alias("demographic"),
        "transactions",
        round_ratio_decimal(F.col("sales"), F.col("transactions"), 2, 23).alias("avg_transaction"),
        "sales",
        *keep,
    )
