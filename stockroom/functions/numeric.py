"""Exact money arithmetic and integer means.

Money stays decimal from scan to result.  Line amounts are rounded per line
half away from zero, the rounding a warehouse load applies; the rounding is
done on an exact integer multiple of a cent so no intermediate step rounds
twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
CENT = Decimal("0.01")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact quantity x price (two decimals); NULL when the price is NULL."""
    return _c(quantity).cast("decimal(10,0)") * _c(price)


def exact_total(amount: Column) -> Column:
    """Exact sum of line amounts as decimal(38,2); NULL when all are NULL."""
    return F.sum(amount).cast(TOTAL)


def priced_total(amount: Column) -> Column:
    """Exact sum of line amounts, 0 when nothing is priced."""
    return F.coalesce(exact_total(amount), F.lit(0).cast(TOTAL))


def tax_amount(quantity: Column | str, price: Column | str, rate: Column | str) -> Column:
    """``q*p*r/100`` rounded half away from zero to cents.

    ``q*p*r`` has at most five decimals and is exact; rounding it to a whole
    number and shifting by two places is the same as rounding ``q*p*r/100``
    to cents, without a division that would cut the scale.
    """
    exact = line_amount(quantity, price) * _c(rate)
    return (F.round(exact, 0) * F.lit(CENT)).cast(MONEY)


def gross_amount(quantity: Column | str, price: Column | str, rate: Column | str) -> Column:
    """``q*p*(1 + r/100)`` rounded half away from zero to cents."""
    exact = line_amount(quantity, price) * (F.lit(100).cast("decimal(3,0)") + _c(rate))
    return (F.round(exact, 0) * F.lit(CENT)).cast(MONEY)


def net_amount(quantity: Column | str, price: Column | str) -> Column:
    return line_amount(quantity, price).cast(MONEY)


def int_mean(values: Column) -> Column:
    """Mean of integer terms truncated toward zero; NULL when no term is set.

    ``div`` truncates toward zero, so -1.5 gives -1 (``floor`` would give -2).
    """
    return F.call_function("div", F.sum(values), F.count(values)).cast("int")
