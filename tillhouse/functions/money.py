"""Exact decimal arithmetic for monetary values. Arguments are column names or SQL expressions.

Spark silently reduces the scale of a product or quotient whose precision would exceed 38 digits, so each
function first casts its operands to types narrow enough to avoid precision loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model.spec import AMOUNT


def round_to_cents(value: str) -> Column:
    """Round `value` to two decimal places, half away from zero."""
    return F.expr(f"CAST({value} AS {AMOUNT})")


def sum_or_zero(value: str) -> Column:
    """Return an aggregate expression that sums `value`, defaulting to 0 for empty or all-null input."""
    return round_to_cents(f"coalesce(sum({value}), 0)")


def line_amount(quantity: str, price: str) -> Column:
    return round_to_cents(f"({quantity}) * ({price})")


def exact_percent_of(value: str, percent: str) -> Column:
    """Return `percent` percent of `value`, keeping all six decimal places."""
    return F.expr(
        f"CAST(CAST({value} AS {AMOUNT}) * ({percent}) * 0.01 AS decimal(32,6))"
    )


def discount(value: str, percent: str) -> Column:
    """Return `percent` percent of `value`, rounded once to cents, or 0 if either is null."""
    return F.coalesce(exact_percent_of(value, percent), F.lit(0)).cast(AMOUNT)


def mean_in_cents(total: str, count: str) -> Column:
    """Divide `total` (up to six decimal places) by `count`, rounding once to cents. Return null if `count` is 0.

    Rounding is based on the remainder. Plain decimal division would round at its own scale first, and
    that double rounding can be off by one cent.
    """
    cents = f"CAST(CAST({total} AS decimal(32,6)) * 100 AS decimal(32,4))"
    divisor = f"nullif({count}, 0)"
    remainder = f"({cents} % {divisor})"
    quotient = f"CAST(({cents} - {remainder}) / {divisor} AS decimal(28,0))"
    return round_to_cents(
        f"({quotient} + IF(2 * abs({remainder}) >= {divisor}, IF({cents} < 0, -1, 1), 0)) * 0.01"
    )
