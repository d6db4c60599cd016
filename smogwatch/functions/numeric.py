"""Rounding helpers that give the same digits on every engine.

``round`` of a double mean can differ between engines at ties, because the
mean itself carries binary error. ``exact_mean_rounded`` instead sums the
values as integers in units of 10^-scale (exact for values with at most
``scale`` decimals, as sensor readings have) and rounds the exact quotient
half away from zero with integer division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(col, places)


def nan_to_null(col: Column) -> Column:
    """NULL for NaN and +/-Infinity, the value otherwise."""
    return F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None)).otherwise(col)


def exact_sum_units(col: Column, scale: int = 6) -> Column:
    """Aggregate: exact sum of ``col`` in units of 10^-scale, as DECIMAL(38,0)."""
    units = F.round(col * F.lit(float(10 ** scale))).cast("decimal(38,0)")
    return F.sum(units)


def rounded_mean_from_units(sum_units: Column, n: Column, places: int = 4,
                            scale: int = 6) -> Column:
    """Mean rounded half away from zero to ``places`` from an exact unit sum."""
    step = 10 ** (scale - places)
    s = sum_units.cast("decimal(38,0)")
    num = F.abs(s) * F.lit(2) + n.cast("decimal(38,0)") * F.lit(step)
    den = n.cast("decimal(38,0)") * F.lit(2 * step)
    # Integer division of two non-negative decimals: subtract the remainder
    # so that the quotient is exact.
    whole = F.when(n > 0, ((num - num % den) / den).cast("decimal(38,0)"))
    signed = F.when(s < 0, -whole).otherwise(whole)
    return (signed.cast("double") / F.lit(float(10 ** places)))


def exact_mean_rounded(col: Column, places: int = 4, scale: int = 6) -> Column:
    """Aggregate: mean of the non-NULL values of ``col``, rounded half away from zero."""
    return rounded_mean_from_units(exact_sum_units(col, scale), F.count(col), places, scale)


def ratio_rounded(num: Column, den: Column, places: int = 2, scale_by: int = 1) -> Column:
    """``scale_by * num / den`` rounded half away from zero, for non-negative
    integer counts, computed exactly with integer arithmetic. NULL when den is 0."""
    p = 10 ** places
    a = num.cast("decimal(38,0)") * F.lit(2 * scale_by * p) + den.cast("decimal(38,0)")
    b = den.cast("decimal(38,0)") * F.lit(2)
    whole = F.when(den > 0, ((a - a % b) / b).cast("decimal(38,0)"))
    return whole.cast("double") / F.lit(float(p))
