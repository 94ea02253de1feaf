"""Calendar helpers built from Spark date functions."""

from __future__ import annotations

import calendar as _pycal
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The weekly sales feed writes its dates as day/month/two-digit year of 20yy.
WEEK_DATE_FORMAT = "d/M/yy"


def parse_date(text: Column, fmt: str = WEEK_DATE_FORMAT) -> Column:
    """Text to DATE with an explicit pattern; null or unreadable text gives null."""
    return F.try_to_date(text, fmt)


def weekday_name(date: Column) -> Column:
    """Lower-case English weekday name right-padded to 9 characters ('monday   ')."""
    return F.rpad(F.lower(F.date_format(date, "EEEE")), 9, " ")


def month_ends(first_month: dt.date, months: int) -> list[dt.date]:
    """Last days of ``months`` consecutive calendar months starting at ``first_month``."""
    if months < 1:
        raise ValueError("months must be at least 1")
    out = []
    year, month = first_month.year, first_month.month
    for _ in range(months):
        out.append(dt.date(year, month, _pycal.monthrange(year, month)[1]))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def date_array(dates: list[dt.date]) -> Column:
    """A literal ARRAY<DATE>, for exploding a small fixed calendar next to each row."""
    return F.array(*[F.lit(d) for d in dates])
