"""Repair rules for sales amount and unit price.

All arithmetic is integer arithmetic; with ANSI mode on, an overflow fails the query
instead of wrapping around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_quotient(num: str | Column, den: str | Column) -> Column:
    """``num div den`` truncated toward zero, as int.

    NULL when either side is NULL or ``den`` is 0. ``%`` keeps the dividend's sign, so
    ``num - num % den`` is an exact multiple of ``den`` and the division is exact.
    """
    n, d = _c(num).cast("bigint"), _c(den).cast("bigint")
    return F.when(d != 0, ((n - n % d) / d).cast("bigint")).cast("int")


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """quantity * |price| when the amount is NULL, not positive or inconsistent.

    A comparison with a NULL quantity or price is unknown, so a positive amount survives it.
    """
    a, q, p = _c(amount), _c(qty), _c(price)
    expected = q * F.abs(p)
    bad = a.isNull() | (a <= 0) | (a != expected)
    return F.when(bad, expected).otherwise(a)


def repaired_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """The price when positive; else the raw amount divided by quantity, truncated."""
    p = _c(price)
    return F.when(p > 0, p).otherwise(integer_quotient(amount, qty))


def repaired_price_from_amount(repaired: Column, qty: str | Column, price: str | Column) -> Column:
    """Like ``repaired_price`` but divides the already repaired amount."""
    p = _c(price)
    return F.when(p > 0, p).otherwise(integer_quotient(repaired, qty))
