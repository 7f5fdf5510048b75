"""Exact decimal arithmetic for money columns.

Money is ``decimal(19,4)``. Sums widen to ``decimal(29,4)``; means of decimals are
``decimal(23,8)``. Spark rounds decimals half away from zero (``HALF_UP``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(19, 4)


def money(value) -> Column:
    """A ``decimal(19,4)`` literal."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def round_to(col: Column, scale: int, precision: int = 19) -> Column:
    """Round half away from zero to ``scale`` places, typed ``decimal(precision, scale)``."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def rounded_mean(total: str, count: str, scale: int, input_scale: int = 4,
                 precision: int = 19) -> Column:
    """Exact mean of decimals, rounded once, half away from zero, to ``scale``
    places; NULL when ``count`` is 0. ``total`` and ``count`` name the columns of
    an exact sum (values with ``input_scale`` places) and its count.

    ``avg`` on decimals divides to 13 places and then rounds again, which can
    move a mean lying just below a half-point upward once a group has 100,000
    or more values. Here the remainder is taken off the scaled sum first, in
    decimals, so that the division is exact for any group size and amount.
    """
    units = f"CAST(`{total}` * {10 ** input_scale} AS DECIMAL(38,0))"
    if scale >= input_scale:
        num, den = f"({units} * {10 ** (scale - input_scale)})", f"`{count}`"
    else:
        num, den = units, f"(`{count}` * {10 ** (input_scale - scale)})"
    doubled = f"CAST(2 * abs({num}) + {den} AS DECIMAL(38,0))"
    step_of = f"CAST(2 * {den} AS DECIMAL(20,0))"
    quotient = f"(({doubled} - {doubled} % {step_of}) / {step_of})"
    signed = f"CAST(CASE WHEN `{total}` < 0 THEN -{quotient} ELSE {quotient} END AS DECIMAL(28,0))"
    step = f"CAST(1E-{scale} AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return F.expr(f"CASE WHEN `{count}` > 0 THEN CAST({signed} * {step} "
                  f"AS DECIMAL({precision},{scale})) END")


def rounded_mean_sql(total: str, count: str, scale: int, input_scale: int = 4,
                     precision: int = 19) -> str:
    """DuckDB expression for :func:`rounded_mean`, in exact integer arithmetic
    (DuckDB divides decimals in double precision)."""
    if scale >= input_scale:
        num = f"CAST({total} * {10 ** scale} AS HUGEINT)"
        den = f"({count})"
    else:
        num = f"CAST({total} * {10 ** input_scale} AS HUGEINT)"
        den = f"({count}) * {10 ** (input_scale - scale)}"
    units = f"sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den}))"
    step = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(CAST({units} AS DECIMAL(38,0)) * {step} "
            f"AS DECIMAL({precision},{scale})) END")


def salary_level(amount: Column, lo=30000, hi=50000) -> Column:
    """``Low`` below ``lo``, ``Average`` from ``lo`` to ``hi`` inclusive, ``High``
    above; NULL for NULL (there is no ``else`` branch)."""
    return (F.when(amount < money(lo), "Low")
            .when(amount <= money(hi), "Average")
            .when(amount > money(hi), "High"))


def compound(amount: Column, rate: Decimal | str | float, years: int,
             scale: int, input_scale: int | None = None) -> Column:
    """``amount * (1 + rate) ** years`` computed exactly in decimals and rounded
    half away from zero to ``scale`` places.

    The growth factor ``(1 + rate) ** years`` is an exact decimal computed once on
    the driver (it is a constant), so the only per-row operation is one decimal
    multiplication. ``input_scale`` first rounds the amount and rate, as a
    function declared with two-place decimal arguments does.
    """
    rate_d = Decimal(str(rate))
    if input_scale is not None:
        rate_d = rate_d.quantize(Decimal(1).scaleb(-input_scale), rounding="ROUND_HALF_UP")
        amount = F.round(amount, input_scale)
    factor = (Decimal(1) + rate_d) ** years
    digits = max(-factor.as_tuple().exponent, 0)
    int_digits = max(len(str(int(factor))), 1)
    # Spark decimals hold at most 38 digits; keep the factor exact when it fits.
    if int_digits + digits > 38:
        digits = 38 - int_digits
        factor = factor.quantize(Decimal(1).scaleb(-digits), rounding="ROUND_HALF_UP")
    factor_col = F.lit(factor).cast(DecimalType(int_digits + digits, digits))
    return F.round(amount * factor_col, scale).cast(DecimalType(19, scale))
