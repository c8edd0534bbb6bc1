"""Date rules: integer yyyyMMdd dates and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def eight_characters(v: Column) -> Column:
    """True when the integer's decimal text (minus sign included) is 8 characters long."""
    return v.between(10_000_000, 99_999_999) | v.between(-9_999_999, -1_000_000)


def int_date_parts(v: Column) -> tuple[Column, Column, Column, Column]:
    """(year, month, day, names a real day) of a positive 8-digit yyyyMMdd integer."""
    year = (v / 10_000).cast("int")
    month = ((v / 100).cast("int") % 100).cast("int")
    day = (v % 100).cast("int")
    month_ok = v.between(10_000_000, 99_999_999) & month.between(1, 12)
    last = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    real = month_ok & F.when(month_ok, day.between(F.lit(1), last))
    return year, month, day, F.coalesce(real, F.lit(False))


def parse_int_date(c: str | Column, strict: bool = False, name: str | None = None) -> Column:
    """Read an integer written as yyyyMMdd as a date.

    NULL, 0, or a value whose decimal text is not 8 characters long gives NULL. An
    8-character value that names no real day (20230231, month 13, -2023011) gives NULL,
    or, when ``strict``, fails the query with an error naming the column. The parts are
    taken arithmetically, without formatting the number as text.
    """
    v = _c(c)
    label = name or (c if isinstance(c, str) else "date")
    year, month, day, real = int_date_parts(v)
    parsed = F.when(real, F.make_date(year, month, day))
    if not strict:
        return parsed
    error = F.raise_error(F.concat(F.lit(f"impossible date in {label}: "), v.cast("string"))).cast("date")
    return F.when(eight_characters(v), F.when(real, parsed).otherwise(error))


def plausible_int_date(c: str | Column, low: int = 19000101, high: int = 20500101) -> Column:
    """True for a positive 8-digit yyyyMMdd integer inside [low, high]; NULL for NULL."""
    col = _c(c)
    return ~((col <= 0) | ~eight_characters(col) | (col > high) | (col < low))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")
