"""Exact money and mean arithmetic.

Doubles are read as their shortest decimal form (Spark's double-to-decimal cast
goes through that form), rounded half-up, and summed as decimals, so totals do
not drift.  Means are rounded from the exact sum and count with integer
arithmetic, so 1.125 becomes 1.13 however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"

# Scale used to hold a double's shortest decimal form exactly before rounding.
EXACT_SCALE = 9


def money_cents(amount: Column) -> Column:
    """A double amount rounded half-up to cents, as ``decimal(18,2)``.

    Spark rounds a double from its shortest decimal form, so 1.005 gives 1.01 and
    1.0049999999999 gives 1.00.
    """
    return F.round(amount, 2).cast(CENTS)


def exact_decimal(value: Column, scale: int = EXACT_SCALE) -> Column:
    """A double's shortest decimal form at a fixed scale (exact for short decimals)."""
    return value.cast(f"decimal(38,{scale})")


def round_ratio_half_up(total: Column, count: Column, places: int = 2, scale: int = 0) -> Column:
    """Round ``total / count`` half-up (away from zero) to ``places``, exactly.

    ``total`` is an exact decimal or integer sum holding ``scale`` decimal places,
    ``count`` a positive integer.  With ``T = total * 10**scale`` the result is
    ``floor((2 * |T| * 10**places + n * 10**scale) / (2 * n * 10**scale))`` scaled
    back, which only uses integer arithmetic.  Returns a double; NULL when
    ``count`` is 0 or ``total`` is NULL.
    """
    whole = "decimal(38,0)"
    t = (total * F.lit(10**scale)).cast(whole)
    n = count.cast(whole)
    num = F.abs(t) * F.lit(2 * 10**places) + n * F.lit(10**scale)
    den = n * F.lit(2 * 10**scale)
    q = (num - num % den) / den
    signed = F.when(t < 0, -q).otherwise(q)
    return F.when(count > 0, (signed.cast(whole) / F.lit(10**places)).cast("double"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0 when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator / denominator).otherwise(F.lit(0.0))


def norm_product(sum_xx: Column, sum_yy: Column) -> Column:
    """The product of two vector norms given their sums of squares."""
    return F.sqrt(sum_xx.cast("double")) * F.sqrt(sum_yy.cast("double"))


def cosine(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Uncentred cosine from the three sums; 0 when a norm is 0."""
    return safe_ratio(sum_xy.cast("double"), norm_product(sum_xx, sum_yy))
