"""Keyed window operators. Each shuffles once, on its partition keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_starloom_rank"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_rows(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], name: str = _RANK) -> DataFrame:
    """Add the position (row_number) of each row within its key."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order``.

    Catalyst plans the ``row_number() == 1`` shape as a WindowGroupLimit, which already
    discards losers on the map side before the shuffle.
    """
    return rank_rows(df, keys, order).where(F.col(_RANK) == 1).drop(_RANK)


def superseded_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The complement of ``latest_per_key``: every row but the first per key."""
    return rank_rows(df, keys, order).where(F.col(_RANK) > 1).drop(_RANK)


def next_value(keys: Sequence[str | Column], order: Sequence[Column], value: Column) -> Column:
    """The value of the next row within the key."""
    return F.lead(value).over(Window.partitionBy(*_cols(keys)).orderBy(*order))
