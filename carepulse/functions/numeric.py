"""Exact rounding and time helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, scale: int, precision: int = 18) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, as a decimal.

    Both arguments are integers.  The quotient is formed with integer division
    as ``(2*|n|*10^k + d) div (2*d)``, so no floating-point or intermediate
    decimal rounding can move a value across the half-way point.  A zero or
    NULL denominator gives NULL.
    """
    whole = "decimal(38,0)"
    factor = F.lit(10**scale).cast(whole)
    n = numerator.cast(whole)
    d = denominator.cast(whole)
    a = F.abs(n) * factor * 2 + d
    b = d * 2
    # (a - a mod b) is a multiple of b, so the division below is exact.
    quotient = ((a - F.pmod(a, b)) / b).cast(whole) * F.signum(n).cast(whole)
    scaled = (quotient / factor).cast(f"decimal({precision},{scale})")
    return F.when(d.isNotNull() & (d != 0), scaled)


def percent(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0."""
    return half_up_ratio(part.cast("long") * 100, whole, scale, precision)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
