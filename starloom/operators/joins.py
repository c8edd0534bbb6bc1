"""Joins of a large table to a dimension-like table.

The smaller side is broadcast only when its measured size is below
``starloom.join.broadcastMaxBytes``. Beyond that the join is a shuffle join in which
keys that hold a large share of the left rows are salted: their left rows are spread
over several salt values and the matching right rows are replicated once per salt, so
no single task receives a hot key. The result is the same as a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.config import broadcast_max_bytes
from starloom.operators.keys import Sized, measure

#: Fraction of the left side sampled to find hot keys.
HOT_SAMPLE_FRACTION = 0.01
#: A key is hot when it holds at least this many left rows (estimated from the sample).
HOT_KEY_ROWS = 1_000_000
#: In very large tables a key is hot only from this share of all left rows. So there are at
#: most 1 / HOT_KEY_SHARE hot keys, and no task gets much more than this share of one.
HOT_KEY_SHARE = 1e-5

_SALT = "_starloom_salt"
_NSALT = "_starloom_nsalt"


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def size_of(right: DataFrame | Sized) -> Sized:
    return right if isinstance(right, Sized) else measure(right)


def bounded_join(
    left: DataFrame,
    right: DataFrame | Sized,
    left_keys: Sequence[Column],
    right_keys: Sequence[Column],
    how: str = "left",
    extra: Column | None = None,
    hot_key_rows: int | None = None,
    searched: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on ``left_keys[i] == right_keys[i]`` (plus ``extra``).

    ``right`` may be a ``Sized`` whose bound is already known; otherwise it is measured
    with one aggregation. Key expressions may be any Column (``rtrim(col)`` and so on).
    ``searched`` names the table in which to look for hot keys where ``left`` itself is
    the result of joins that should not run twice.
    """
    spark = left.sparkSession
    sized = size_of(right)
    rdf = sized.df
    conds = [lk == rk for lk, rk in zip(left_keys, right_keys)]
    if extra is not None:
        conds.append(extra)
    if sized.bytes <= broadcast_max_bytes(spark):
        return left.join(F.broadcast(rdf), _and(conds), how)
    if left.isStreaming:
        # A stream cannot be sampled ahead of time; the stream-static join shuffles and
        # adaptive execution splits skewed partitions of each micro-batch.
        return left.join(rdf, _and(conds), how)
    hot = hot_keys(left if searched is None else searched, left_keys, hot_key_rows)
    return salted_join(left, rdf, left_keys, right_keys, how, extra, hot)


def referenced_rows(right: Sized, right_key: Column, left: DataFrame, left_key: Column) -> Sized:
    """The rows of a dimension that ``left`` refers to, where the whole one is too big to broadcast.

    A join of few rows to a large dimension then need not shuffle the dimension. ``left`` is read
    twice, so it should be stored. With too many keys to broadcast, the dimension stays as it is.
    """
    limit = broadcast_max_bytes(left.sparkSession)
    if right.bytes <= limit:
        return right
    keys = measure(left.select(left_key.alias("_starloom_key")).distinct())
    if keys.bytes > limit:
        return right
    return measure(right.df.join(F.broadcast(keys.df), right_key == F.col("_starloom_key"), "left_semi"))


def hot_keys(left: DataFrame, keys: Sequence[Column], hot_key_rows: int | None = None) -> list[tuple]:
    """Keys whose estimated left row count reaches ``hot_key_rows``, with a salt count each.

    The number of sampled rows is summed up from the counts per key, so ``left`` is read once.
    """
    names = [f"_starloom_k{i}" for i in range(len(keys))]
    sampled = left.select(*[k.alias(n) for k, n in zip(keys, names)]).sample(fraction=HOT_SAMPLE_FRACTION, seed=11)
    counts = sampled.groupBy(*names).count()
    share = F.floor(F.sum("count") * HOT_KEY_SHARE)
    least = counts.agg(F.greatest(F.lit(max(2, int((hot_key_rows or HOT_KEY_ROWS) * HOT_SAMPLE_FRACTION))), share).alias("least"))
    rows = counts.crossJoin(F.broadcast(least)).where("count >= least").collect()
    return [tuple(r[n] for n in names) + (max(2, math.ceil(r["count"] / r["least"])),) for r in rows]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[Column],
    right_keys: Sequence[Column],
    how: str = "left",
    extra: Column | None = None,
    hot: Sequence[tuple] = (),
) -> DataFrame:
    """Shuffle join that splits the left keys in ``hot`` over several tasks."""
    spark = left.sparkSession
    if not hot:
        conds = [lk == rk for lk, rk in zip(left_keys, right_keys)]
        if extra is not None:
            conds.append(extra)
        return left.join(right, _and(conds), how)
    lnames = [f"_starloom_lk{i}" for i in range(len(left_keys))]
    rnames = [f"_starloom_rk{i}" for i in range(len(right_keys))]
    lcols = left.columns
    rcols = right.columns
    key_types = left.select(*[k.alias(n) for k, n in zip(left_keys, lnames)]).schema
    hot_df = spark.createDataFrame(hot, schema=T.StructType([*key_types.fields, T.StructField(_NSALT, T.IntegerType())]))
    lk = left.select("*", *[k.alias(n) for k, n in zip(left_keys, lnames)])
    lk = lk.join(F.broadcast(hot_df), lnames, "left")
    # Deterministic salt: a hash of the row, so a retried task salts its rows identically.
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in lcols]), F.coalesce(F.col(_NSALT), F.lit(1)))
    lk = lk.withColumn(_SALT, salt.cast("int")).drop(_NSALT)
    rk = right.select("*", *[k.alias(n) for k, n in zip(right_keys, rnames)])
    hot_r = hot_df.select(*[F.col(a).alias(b) for a, b in zip(lnames, rnames)], _NSALT)
    rk = rk.join(F.broadcast(hot_r), rnames, "left")
    rk = rk.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_NSALT), F.lit(1)) - 1))).drop(_NSALT)
    lk = lk.alias("_l")
    rk = rk.alias("_r")
    conds = [F.col(f"_l.{a}") == F.col(f"_r.{b}") for a, b in zip(lnames, rnames)]
    conds.append(F.col(f"_l.{_SALT}") == F.col(f"_r.{_SALT}"))
    if extra is not None:
        conds.append(extra)
    joined = lk.join(rk, _and(conds), how)
    return joined.select(*[F.col(f"_l.`{c}`") for c in lcols], *[F.col(f"_r.`{c}`") for c in rcols])


def bounded_left_join_many(
    left: DataFrame,
    right: DataFrame | Sized,
    left_keys: Sequence[Column],
    right_keys: Sequence[Column],
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Left join to a right side that may repeat one key very many times.

    A left join cannot be split on its right side, so a right key holding a third of
    the right rows would land in one task. The join is computed instead as

    * an inner join in which hot right keys are salted (their right rows spread over
      several salt values, the matching left rows replicated once per salt), plus
    * the left rows with no match at all, found by an anti join against the distinct
      right keys, with NULLs for the right columns,

    which is exactly the left join. A right side within the broadcast budget is
    broadcast as usual.
    """
    spark = left.sparkSession
    sized = size_of(right)
    rdf = sized.df
    conds = [lk == rk for lk, rk in zip(left_keys, right_keys)]
    if sized.bytes <= broadcast_max_bytes(spark):
        return left.join(F.broadcast(rdf), _and(conds), "left")
    hot = hot_keys(rdf, right_keys, hot_key_rows)
    if not hot:
        return left.join(rdf, _and(conds), "left")
    matched = salted_join(rdf, left, right_keys, left_keys, "inner", hot=hot)
    distinct_keys = rdf.select(*[k.alias(f"_starloom_dk{i}") for i, k in enumerate(right_keys)]).distinct()
    anti = [lk == F.col(f"_starloom_dk{i}") for i, lk in enumerate(left_keys)]
    unmatched = left.join(distinct_keys, _and(anti), "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in rdf.schema.fields]
    return matched.select(*left.columns, *rdf.columns).unionByName(unmatched.select(*left.columns, *nulls))
