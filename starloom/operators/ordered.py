"""Running sums within groups over a global order, without one task per group.

A window ``sum(x) OVER (PARTITION BY g ORDER BY o)`` puts every row of a group in one
task, so a group holding a third of all rows is processed by one core. Here the rows are
range-partitioned on (g, o) and materialized, so a large group spans many partitions;
each partition computes its own running sums, and a small table of per-partition group
totals supplies how much of each group lies in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir
from starloom.operators.joins import bounded_join

_PID = "_starloom_pid"


def sum_before(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same group earlier in ``order``.

    Rows must be unique on (group, order); ties would make "earlier" ambiguous.
    """
    checkpoint_dir(df.sparkSession)
    staged = (
        df.orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
        .checkpoint(eager=True)
        .withColumn(_PID, F.spark_partition_id())
    )
    local = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = staged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = staged.groupBy(_PID, *group).agg(F.sum(value).alias("_part_total"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in [_PID, *group]],
        F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"),
    )
    keys_left = [F.col(_PID)] + [F.col(g) for g in group]
    keys_right = [F.col(f"_o_{_PID}")] + [F.col(f"_o_{g}") for g in group]
    conds_left, conds_right = keys_left, keys_right
    joined = bounded_join(with_local, offsets, conds_left[:1], conds_right[:1], how="inner", extra=_null_safe_all(group))
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))


def _null_safe_all(group: Sequence[str], prefix: str = "_o_") -> Column | None:
    cond = None
    for g in group:
        eq = F.col(g).eqNullSafe(F.col(f"{prefix}{g}"))
        cond = eq if cond is None else cond & eq
    return cond


def neighbour_within_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], value: Column, name: str, step: int = 1
) -> DataFrame:
    """Add ``name``: ``value`` of the next (``step=1``) or previous (``step=-1``) row of the group.

    Equivalent to ``lead``/``lag`` over ``PARTITION BY group ORDER BY order``, but the rows
    are range-partitioned on (group, order) and stored first, so one group may span many
    partitions. Each partition takes lead/lag within its own piece of a group; the rows at
    the edge of a piece take their neighbour from the adjacent piece, found in a small
    table holding the first and last value of every (partition, group) piece.
    """
    checkpoint_dir(df.sparkSession)
    cols = df.columns
    staged = (
        df.withColumn("_v", value)
        .orderBy(*[F.col(g).asc_nulls_first() for g in group], *order)
        .checkpoint(eager=True)
        .withColumn(_PID, F.spark_partition_id())
    )
    piece = Window.partitionBy(_PID, *group).orderBy(*order)
    shift = F.lead if step > 0 else F.lag
    marked = staged.select(
        "*",
        shift(F.col("_v")).over(piece).alias("_local"),
        shift(F.lit(1)).over(piece).isNull().alias("_edge"),
    )
    # The row at the far end of each piece, in the direction of the neighbour we need.
    outer = F.lag(F.lit(1)).over(piece).isNull() if step > 0 else F.lead(F.lit(1)).over(piece).isNull()
    ends = staged.select(_PID, *group, "_v", outer.alias("_outer")).where(F.col("_outer"))
    across = Window.partitionBy(*group).orderBy(_PID)
    boundary = ends.select(
        *[F.col(c).alias(f"_b_{c}") for c in [_PID, *group]],
        shift(F.col("_v")).over(across).alias("_from_adjacent"),
    )
    cond = _null_safe_all(group, prefix="_b_")
    joined = bounded_join(marked, boundary, [F.col(_PID)], [F.col(f"_b_{_PID}")], how="left", extra=cond)
    result = F.when(F.col("_edge"), F.col("_from_adjacent")).otherwise(F.col("_local"))
    return joined.select(*cols, result.alias(name))
