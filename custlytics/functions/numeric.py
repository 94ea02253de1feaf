"""Exact ratios of whole numbers.

Percentages and averages in the reports are ratios of integer counts or sums,
rounded half away from zero.  Rounding a floating point quotient can land on
the wrong side of a half (2.675 is stored as 2.67499...), so the quotient is
computed in whole units instead: for ``n / d`` at ``s`` places the result is
``sign(n * d) * floor((2 * |n| * 10^s + |d|) / (2 * |d|)) / 10^s``.  All of it
is built-in integral arithmetic that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(col: Column) -> Column:
    return col.cast(_WHOLE)


def _signed_units(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` in units of ``10^-scale``, rounded half away from zero."""
    n, d = _whole(num), _whole(den)
    units = F.call_function("div", F.abs(n) * (2 * 10**scale) + F.abs(d), F.abs(d) * 2)
    return F.when((n < 0) != (d < 0), -units).otherwise(units)


def round_ratio(num: Column, den: Column, scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as DOUBLE.

    Both operands must hold whole numbers.  Null when ``den`` is null or 0.
    """
    units = _signed_units(num, den, scale)
    power = F.lit(10**scale).cast(_WHOLE)
    whole = F.call_function("div", units, power)
    # Units above 2^53 would be rounded twice, as double and by the division.
    places = F.lpad((F.abs(units) % power).cast("string"), scale, "0")
    exact = F.concat_ws("", F.when(units < 0, "-"), F.abs(whole), F.lit("."), places)
    value = F.when(F.abs(units) >= 2**53, exact.cast("double")).otherwise(
        units.cast("double") / F.lit(float(10**scale))
    )
    return F.when(_whole(den) != 0, value)


def round_ratio_decimal(num: Column, den: Column, scale: int, precision: int) -> Column:
    """Like :func:`round_ratio`, returned as ``DECIMAL(precision, scale)``."""
    value = _signed_units(num, den, scale).cast(_WHOLE) / F.lit(10**scale)
    return F.when(_whole(den) != 0, value.cast(f"decimal({precision},{scale})"))


def round_percent(part: Column, whole: Column, scale: int) -> Column:
    """``100 * part / whole`` rounded half away from zero to ``scale`` places."""
    return round_ratio(_whole(part) * 100, whole, scale)


def percent(part: Column, whole: Column) -> Column:
    """Unrounded ``100 * part / whole`` as DOUBLE: the whole number ``100 * part``
    is formed exactly (no overflow for large totals), then one float division."""
    return F.when(
        whole != 0, (_whole(part) * 100).cast("double") / whole.cast("double")
    )


def truncated_ratio(num: Column, den: Column) -> Column:
    """``num / den`` truncated toward zero, as BIGINT; null when ``den`` is null or 0."""
    return F.when(den != 0, F.call_function("div", num, den))
