"""Exact money arithmetic on integer cents.

Averages and quotients of money are rounded half up from the exact value.  Doing the
division on whole cents avoids the double rounding of decimal division (which first
rounds to six places) and the binary error of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column) -> Column:
    """A money amount with at most two decimals as a long number of cents."""
    return (amount * F.lit(100)).cast("long")


def round_half_up_div(numerator_cents: Column, denominator: Column) -> Column:
    """``numerator_cents / denominator`` rounded half away from zero to whole cents.

    NULL when the denominator is NULL or zero.
    """
    n = F.abs(numerator_cents.cast("long"))
    d = F.abs(denominator.cast("long"))
    d = F.when(d == 0, F.lit(None).cast("long")).otherwise(d)
    remainder = F.pmod(n, d)
    # The difference is an exact multiple of d, so this decimal division is exact.
    quotient = ((n - remainder).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    magnitude = quotient + F.when(remainder * 2 >= d, 1).otherwise(0)
    negative = (numerator_cents < 0) != (denominator < 0)
    return F.when(negative, -magnitude).otherwise(magnitude)


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor of ``numerator / denominator`` for non-negative longs."""
    n = numerator.cast("long")
    d = F.when(denominator == 0, F.lit(None).cast("long")).otherwise(denominator.cast("long"))
    remainder = F.pmod(n, d)
    return ((n - remainder).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")


def cents_to_money(c: Column) -> Column:
    """Whole cents back to a ``decimal(38,2)`` amount."""
    return (c.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def money_text(amount: Column) -> Column:
    """A money amount as text with exactly two decimals, e.g. ``'35.00'``."""
    return amount.cast("decimal(38,2)").cast("string")
