"""Exact rounding helpers.

Averages and shares are rounded half-up (ties away from zero) on their exact
values.  Doubles cannot hold most decimal fractions, so ratios are formed in
decimal arithmetic with 18 fractional digits before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer digits kept for numerators and denominators of exact ratios.
_INT_DIGITS = 20


def half_up(col: Column, places: int) -> Column:
    """Round a decimal or integer column half-up to ``places``, returned as double."""
    return F.round(col, places).cast("double")


def half_up_ratio(numerator: Column, denominator: Column, places: int,
                  scale: int = 0, multiplier: int = 1) -> Column:
    """``round_half_up(multiplier * numerator / denominator, places)`` on exact values.

    ``numerator`` is an integer or a decimal with at most 8 fractional digits;
    ``denominator`` has at most ``scale`` fractional digits.  Spark's decimal
    division then keeps at least 16 fractional digits, so the half-up rounding
    sees the exact quotient.  A zero or null denominator gives null.
    """
    num = numerator if multiplier == 1 else numerator * F.lit(multiplier)
    num = num.cast(f"decimal({_INT_DIGITS + 8},8)")
    den = denominator.cast(f"decimal({_INT_DIGITS},{scale})")
    quotient = F.when(den != 0, num / den)
    return F.round(quotient, places).cast("double")
