"""Exact arithmetic for reported figures.

Sums of money stay ``decimal(18,2)``.  Means and percentages are rounded half
to even from the exact quotient of two integers (never from a binary double),
so a true tie such as 6.25 gives 6.2 and a value just above it gives 6.3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.schemas import MONEY


def _half_even_int(a: Column, b: Column) -> Column:
    """round_half_even(a / b) for integral ``a`` and integral ``b > 0``."""
    r = F.pmod(a, b)
    q = ((a - r) / b).cast("decimal(38,0)")
    bump = (F.when(r * 2 > b, F.lit(1))
            .when((r * 2 == b) & (F.pmod(q, F.lit(2)) == 1), F.lit(1))
            .otherwise(F.lit(0)))
    return q + bump


def money_mean(total: Column, n: Column) -> Column:
    """``total / n`` rounded half to even to cents; 0 when ``n`` is 0.

    ``total`` is an exact decimal sum with two places.
    """
    cents = (total * 100).cast("decimal(38,0)")
    mean = (_half_even_int(cents, n.cast("decimal(38,0)")) / 100).cast(MONEY)
    return F.when(n > 0, mean).otherwise(F.lit(0).cast(MONEY))


def percent_1dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half to even to one place, as a double.

    ``part`` and ``whole`` are integral; the result is 0 when ``whole`` is 0.
    """
    a = (part.cast("decimal(38,0)") * 1000)
    tenths = _half_even_int(a, whole.cast("decimal(38,0)"))
    return F.when(whole > 0, (tenths / 10).cast("double")).otherwise(F.lit(0.0))


def as_money(c: Column) -> Column:
    return c.cast(MONEY)
