"""Data-quality checks. Each returns the offending rows; an empty result means pass."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import plausible_int_date
from starloom.functions.text import untrimmed


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that repeat, plus NULL if any row lacks the key, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def check_untrimmed(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed column has an ASCII space at the given end(s)."""
    cond = None
    for c in cols:
        if side == "leading":
            bad = F.col(c) != F.ltrim(F.col(c))
        elif side == "trailing":
            bad = F.col(c) != F.rtrim(F.col(c))
        else:
            bad = untrimmed(c)
        bad = F.coalesce(bad, F.lit(False))
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is NULL or below zero."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def check_validity_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose validity ends before it starts; NULL dates pass."""
    return df.where(F.col(end) < F.col(start))


def check_int_dates(df: DataFrame, col: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """Integer dates that are not plausible yyyyMMdd values; 0 is shown as NULL."""
    return df.where(~plausible_int_date(col, low, high)).select(F.nullif(F.col(col), F.lit(0)).alias(col))


def check_date_sequence(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows where ``first`` comes after any of the ``later`` dates."""
    cond = None
    for c in later:
        bad = F.col(first) > F.col(c)
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def check_measure_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) that are missing, not positive or inconsistent.

    The product is computed as bigint so the check itself cannot overflow.
    """
    a, q, p = F.col(amount), F.col(qty), F.col(price)
    bad = (
        a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
        | (a.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )
    return (
        df.where(bad)
        .select(amount, qty, price)
        .distinct()
        .orderBy(F.asc_nulls_first(amount), F.asc_nulls_first(qty), F.asc_nulls_first(price))
    )


def check_date_bounds(df: DataFrame, col: str, low: _dt.date, as_of: _dt.date) -> DataFrame:
    """Distinct dates before ``low`` or after ``as_of``; NULL is not returned."""
    c = F.col(col)
    return df.where((c < F.lit(low)) | (c > F.lit(as_of))).select(col).distinct()
