"""Exact money and ratio arithmetic.

Money is decimal, so sums do not depend on partition order.  Ratios are
computed on integers and rounded half away from zero, which floating point
cannot do reliably.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
BIG_INT = "decimal(38,0)"


def round_money(col: Column, scale: int = 2, type_: str = MONEY) -> Column:
    """Round a decimal half away from zero (Spark's HALF_UP) and fix its type."""
    return F.round(col, scale).cast(type_)


def line_revenue(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price, rounded to cents; zero and negative kept, NULL beyond the type."""
    return F.round(quantity.cast("decimal(20,0)") * unit_price, 2).try_cast(MONEY)


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integral decimals."""
    return ((a - F.pmod(a, b)) / b).cast(BIG_INT)


def exact_ratio(num: Column, den: Column, scale: int, type_: str,
                num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are exact values with ``num_scale`` and ``den_scale``
    decimals (0 for counts).  NULL when ``den`` is zero or NULL.
    """
    n = (num * F.lit(10**num_scale)).cast(BIG_INT) if num_scale else num.cast(BIG_INT)
    d = (den * F.lit(10**den_scale)).cast(BIG_INT) if den_scale else den.cast(BIG_INT)
    # num/den * 10^scale = (n * 10^(scale + den_scale)) / (d * 10^num_scale)
    top = F.abs(n) * F.lit(10 ** (scale + den_scale)).cast(BIG_INT)
    bottom = F.abs(d) * F.lit(10**num_scale).cast(BIG_INT)
    q = _int_div(top * 2 + bottom, bottom * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1)
    return F.when(d != 0, (signed * unit).cast(type_))


def percent(num: Column, den: Column, scale: int, type_: str) -> Column:
    """``100 * num / den`` for integer counts, rounded half away from zero."""
    return exact_ratio(num * 100, den, scale, type_)
