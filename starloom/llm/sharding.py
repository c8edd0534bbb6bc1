"""Split a table into shards of near equal bytes by a histogram sort.

Rows are ordered by a hash of their text, so equal texts lie together. Each round counts
the bytes between candidate boundaries over all partitions and narrows the range in which
each splitter lies, until it is within tolerance. Only those counts reach the driver. A
group of equal texts too large for the tolerance is split by a second hash, of the key.
The rows themselves are exchanged once, to be numbered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 16
#: How far a splitter may lie from its exact place, as a share of a shard.
TOLERANCE = 0.005
#: Candidate boundaries per splitter and round: 2 to this power.
PROBE_BITS = 8
#: Rows numbered by one task.
ROWS_PER_TASK = 1_000_000

_HALF, _ALL = 1 << 63, 1 << 64


def text_bytes(text: str = "text") -> Column:
    """Bytes of the text, and one more for the row itself."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Boundaries (text hash, key hash): a shard starts at each. ``rows`` has high, low, size."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    targets = [total * i / shards for i in range(1, shards)]
    found: dict[int, tuple[int, int]] = {}
    # Splitters by the range they lie in: (group or None, range start, bits known, bytes before it).
    open_ranges = {i: (None, 0, 0, 0) for i in range(len(targets))} if total else {}
    while open_ranges:
        counts: dict[tuple, list] = {}
        for group, bits in {(r[0] is not None, r[2]) for r in open_ranges.values()}:
            ranges = {(r[0], r[1]) for r in open_ranges.values() if (r[0] is not None, r[2]) == (group, bits)}
            key = F.col("low" if group else "high")
            inside = rows.where(F.col("high").isin([g for g, _ in ranges])) if group else rows
            if bits:
                starts = [(s - _HALF) >> (64 - bits) for _, s in ranges]
                inside = inside.where(F.shiftright(key, 64 - bits).isin(starts))
            owner = F.col("high") if group else F.lit(None).cast("bigint")
            cell = F.shiftright(key, 64 - bits - PROBE_BITS)
            for r in inside.groupBy(owner.alias("owner"), cell.alias("cell")).agg(F.sum("size").alias("n"), F.min(key).alias("a"), F.max(key).alias("b")).collect():
                start = (r["cell"] << (64 - bits - PROBE_BITS)) + _HALF
                counts.setdefault((r["owner"], start >> (64 - bits) if bits else 0, bits), []).append((start, r["n"], r["a"], r["b"]))
        for i, (group, start, bits, before) in list(open_ranges.items()):
            cells = sorted(counts[group, start >> (64 - bits) if bits else 0, bits])
            for cell, n, least, most in cells:
                if before + n >= targets[i] or cell == cells[-1][0]:
                    break
                before += n
            width = 1 << (64 - bits - PROBE_BITS)
            below, above = targets[i] - before, before + n - targets[i]
            alone = least == most
            if min(below, above) <= slack or alone and group is not None:
                edge = cell if below <= above else cell + width
                found[i] = (edge - _HALF, -_HALF) if group is None else (group, edge - _HALF)
                del open_ranges[i]
            elif alone:  # one group of equal texts: go on by the second hash
                open_ranges[i] = (least, 0, 0, before)
            else:
                open_ranges[i] = (group, cell, bits + PROBE_BITS, before)
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    A null text counts as an empty one. Rows equal in text and key take any order among
    themselves. An empty table stays empty.
    """
    hashed = docs.withColumns({
        "_high": F.xxhash64(F.coalesce(text, F.lit(""))),
        "_low": F.xxhash64(F.col(key), F.lit(1)),
        "_size": text_bytes(text),
    })
    splitters = find_splitters(hashed.select(F.col("_high").alias("high"), F.col("_low").alias("low"), F.col("_size").alias("size")), shards, tolerance)
    high, low = F.col("_high"), F.col("_low")
    reached = [
        (F.lit(False) if h >= _HALF else (high > h) | ((high == h) & (low >= min(x, _HALF - 1)))).cast("int")
        for h, x in splitters
    ]
    placed = hashed.withColumn("shard", reduce(lambda a, b: a + b, reached, F.lit(0)))
    tasks = max(1, -(-docs.count() // (shards * ROWS_PER_TASK)))
    placed = placed.withColumn("_part", F.pmod("_low", F.lit(tasks)))
    counts = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_high", "_low"))
    numbered = placed.withColumn("_place", within).join(offsets, ["shard", "_part"])
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))
