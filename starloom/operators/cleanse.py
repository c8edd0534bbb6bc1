"""Row-level cleansing operators. None of them shuffles."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import parse_int_date


def split_product_key(key: str | Column) -> tuple[Column, Column]:
    """Category id (first five characters, '-' as '_') and product number (from char 7)."""
    k = F.col(key) if isinstance(key, str) else key
    category = F.replace(F.substring(k, 1, 5), F.lit("-"), F.lit("_"))
    number = F.substr(k, F.lit(7))
    return category, number


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Turn yyyyMMdd integer columns into dates (see ``parse_int_date``)."""
    return df.withColumns({c: parse_int_date(c, strict=strict, name=c) for c in cols})


def strip_key_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def strip_key_separator(c: str | Column, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(sep), F.lit(""))


def null_future_dates(c: str | Column, as_of: _dt.date) -> Column:
    """NULL for dates after ``as_of``; other values, very old ones included, unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col <= F.lit(as_of), col)


def prefer_source(primary: Column, fallback: Column, unknown: str = "Unknown") -> Column:
    """The primary value unless it is ``unknown`` or NULL; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(primary, F.lit(unknown)), fallback, F.lit(unknown))


def filter_range(df: DataFrame, col: str, low: object, high: object) -> DataFrame:
    """Rows with low < col < high, bounds excluded."""
    return df.where((F.col(col) > F.lit(low)) & (F.col(col) < F.lit(high)))


def load_time_literal(at: _dt.datetime | None = None) -> Column:
    """One load timestamp (no zone) for every row written by a run."""
    at = at or _dt.datetime.now()
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
