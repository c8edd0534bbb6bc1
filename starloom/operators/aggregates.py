"""Grouped counts, domains and top-n. Aggregations combine partially before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir
from starloom.operators.joins import bounded_join
from starloom.operators.keys import measure


def value_counts(df: DataFrame, col: str, count_name: str = "row_count") -> DataFrame:
    """Frequency of each value of ``col``, NULL included."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The domain of a column, NULL included when present."""
    return df.select(col).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row, with their number of rows (NULL is one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Rows that occur more than once, equal in every column, with their number of copies.

    Nearly all rows of a large table differ, and grouping them would hold each one in memory.
    So hashes are grouped first, and then only the rows whose hash occurs more than once.
    """
    spark, cols = df.sparkSession, df.columns
    checkpoint_dir(spark)
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    # Dealt out before they are grouped, so a task holds its share of the hashes and not all it reads.
    dealt = hashed.select("_hash").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_hash")
    repeated = duplicate_keys(dealt, ["_hash"]).select(F.col("_hash").alias("_repeated")).checkpoint()
    candidates = bounded_join(hashed, measure(repeated), [F.col("_hash")], [F.col("_repeated")], how="inner")
    return duplicate_keys(candidates, cols, count_name)


def top_n_per_group(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their position.

    ``row_number() <= n`` is planned as a WindowGroupLimit: every map task keeps only
    its own top ``n`` per group before the shuffle, so a group holding a third of all
    rows still ships only ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def sort_rows(df: DataFrame, cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Sort on one or more columns; NULL sorts lowest (first ascending, last descending)."""
    order = [F.desc_nulls_last(c) if descending else F.asc_nulls_first(c) for c in cols]
    return df.orderBy(*order)


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order``, the first ``n`` in that order (a top-n, no full sort)."""
    return (sort_rows(df, order) if order else df).limit(n)
