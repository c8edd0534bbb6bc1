"""Differences between two versions of a table, value by value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key ranges that are compared by their digests first.
RANGES = 1 << 14


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row. It tells NULL in one column from NULL in another."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def differing_ranges(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> tuple[DataFrame, Column]:
    """Numbers of the key ranges (``_range``) whose rows differ, and the range of a row.

    Digests are added up where the rows are read, so only one short row per range and task
    is shuffled.
    """
    both = old.select(key).unionAll(new.select(key))
    low, high = both.agg(F.min(key), F.max(key)).first()
    low, high = low or 0, high or 0
    range_of = F.floor((F.col(key) - F.lit(low)) / F.lit((high - low) // RANGES + 1)).cast("int")

    def digests(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(range_of.alias("_range"), row_digest([key, *columns]).alias("digest"), F.lit(sign).alias("sign"))

    # Halves of the hashes are summed apart, which no number of rows overflows.
    signed = digests(old, -1).unionAll(digests(new, 1))
    halves = [F.shiftrightunsigned("digest", 32), F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF))]
    sums = signed.groupBy("_range").agg(*[F.sum(h * F.col("sign")).alias(f"h{i}") for i, h in enumerate(halves)])
    return sums.where("h0 != 0 or h1 != 0").select("_range"), range_of


def table_differences(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per added or removed row, and per changed value of rows that both tables hold.

    ``key`` is a whole number, unique and never NULL in either table. Rows correspond by it.
    NULL equals NULL. Only key ranges whose digests differ are compared row by row, so two
    versions with few or neighbouring changes cost little more than reading them. Equal
    tables give no rows.
    """
    ranges, range_of = differing_ranges(old, new, key, columns)
    ranges = F.broadcast(ranges)  # no more than RANGES numbers

    def touched(rows: DataFrame, side: str) -> DataFrame:
        chosen = rows.withColumn("_range", range_of).join(ranges, "_range", "left_semi")
        return chosen.select(F.col(key), F.struct(*columns).alias(side))

    pairs = touched(old, "_old").join(touched(new, "_new"), key, "full")

    def entry(change: str, name: str | None = None) -> Column:
        values = [F.col(f"{side}.{name}").cast("string") if name else F.lit(None).cast("string") for side in ("_old", "_new")]
        return F.struct(F.lit(change).alias("change"), F.lit(name).cast("string").alias("column_name"), values[0].alias("old_value"), values[1].alias("new_value"))

    changed = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), entry("changed", c)) for c in columns]
    found = (
        F.when(F.col("_old").isNull(), F.array(entry("added")))
        .when(F.col("_new").isNull(), F.array(entry("removed")))
        .otherwise(F.filter(F.array(*changed), lambda e: e.isNotNull()))
    )
    return pairs.select(key, F.explode(found).alias("e")).select(key, "e.*")
