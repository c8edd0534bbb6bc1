"""Dense surrogate keys without a single-partition window.

``row_number() OVER (ORDER BY ...)`` without PARTITION BY moves every row into one task.
Instead the rows are range-partitioned and sorted once, materialized to the reliable
checkpoint folder (so the order can never change between the counting and the numbering
pass, even if executors are lost), counted per partition, and numbered as

    key = rows in all earlier partitions + position within the partition + 1

which is exactly 1..N in the requested order under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.config import checkpoint_dir

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the
# position within the partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1

_FIXED_WIDTH = 8  # an UnsafeRow slot per field


@dataclass(frozen=True)
class Sized:
    """A DataFrame with its exact row count and an upper bound of its in-memory size."""

    df: DataFrame
    rows: int
    bytes: int

    def materialized(self) -> "Sized":
        """The same rows written to the reliable checkpoint folder.

        Stream-static joins need a static side without per-row generated ids, and
        re-reading stored rows is also cheaper than recomputing them per micro-batch.
        """
        checkpoint_dir(self.df.sparkSession)
        return Sized(self.df.checkpoint(eager=True), self.rows, self.bytes)


def text_bytes(df: DataFrame) -> Column:
    """Variable-length bytes of one row, rounded up to 8-byte words as UnsafeRow stores them."""
    total = F.lit(0).cast("bigint")
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            total = total + F.ceil(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) / 8) * 8
    return total


def row_overhead(df: DataFrame) -> int:
    fields = len(df.schema.fields)
    return _FIXED_WIDTH * (fields + 1) + 8 * ((fields + 63) // 64)


def measure(df: DataFrame) -> Sized:
    """Count the rows and bound the size of ``df`` with one aggregation job."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(text_bytes(df)).alias("b")).collect()[0]
    rows = int(row["n"])
    return Sized(df, rows, rows * row_overhead(df) + int(row["b"] or 0))


def assign_surrogate_key(df: DataFrame, order: Sequence[Column], name: str) -> Sized:
    """Number the rows 1..N in ``order`` and return them with their count and size.

    Runs of equal sort keys are spread over range partitions by a seeded random
    tie-breaker, so a value held by a third of the rows does not land in one task. Rows
    equal in every sort column are indistinguishable to the caller's order, so their
    relative numbering is free.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    staged = df.orderBy(*order, F.rand(20240101)).checkpoint(eager=True)
    pid = F.spark_partition_id()
    stats = (
        staged.groupBy(pid.alias("pid"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(text_bytes(staged)).alias("b"))
        .collect()
    )
    counts = {int(r["pid"]): int(r["n"]) for r in stats}
    rows = sum(counts.values())
    size = rows * (row_overhead(staged) + _FIXED_WIDTH) + sum(int(r["b"] or 0) for r in stats)
    offsets: list[int] = []
    running = 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
    keyed = staged.select((offset + position + 1).alias(name), *[F.col(f"`{c}`") for c in staged.columns])
    return Sized(keyed, rows, size)
