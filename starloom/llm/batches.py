"""Shared plumbing: Arrow batches through Python functions, and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.config import broadcast_max_bytes, scratch_path

#: Text handed to a Python function at once. A longer single text still goes whole.
SLICE_BYTES = 8 << 20

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "float": pa.float32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of ``column``."""
    start, held = 0, 0
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_text(
    df: DataFrame,
    fields: dict[str, str],
    start: Callable[[], Callable[[list], Sequence]],
    text: str = "text",
    binary: bool = False,
) -> DataFrame:
    """Add one column per entry of ``fields`` (name to type), computed from whole texts.

    ``start`` runs once per task and returns a function from a list of texts (None for
    null; bytes when ``binary``) to one list or array per field. Every other column
    passes through; a column that has the name of a new field is replaced by it.
    """
    kept = [f for f in df.schema.fields if f.name not in fields]
    names = [f.name for f in kept] + list(fields)
    schema = T.StructType(kept + list(T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))))
    types = [ARROW_TYPES[t] for t in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                made = work((texts.cast(pa.binary()) if binary else texts).to_pylist())
                columns = [part.column(f.name) for f in kept]
                columns += [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return df.mapInArrow(run, schema)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs its running tasks, not the steps before.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Store ``df``, and mark it for broadcast if its counted rows stay within the session's bound."""
    stored = staged(df, "small")
    return F.broadcast(stored) if stored.count() * row_bytes <= broadcast_max_bytes(df.sparkSession) else stored


def remainder(key: Column, n: int) -> Column:
    """crc32 of a key's text, modulo ``n``: splits rows the same way on every run."""
    return F.crc32(key.cast("string")) % n


def bounded_sample(df: DataFrame, key: Column, most: int, by: Sequence[str] = ()) -> DataFrame:
    """At most ``most`` rows per value of ``by``, chosen by a hash of ``key``.

    Rows are counted first and thinned by the hash, so that only about ``most`` rows
    per group are shuffled to be ranked.
    """
    group = [F.col(c) for c in by] or [F.lit(0)]
    names = [f"_group{i}" for i in range(len(group))]
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    counts = df.groupBy(*[g.alias(n) for g, n in zip(group, names)]).agg(F.count("*").alias("_rows"))
    drawn = df.select("*", *[g.alias(n) for g, n in zip(group, names)], draw.alias("_draw"))
    thinned = drawn.join(counts, names).where(F.col("_draw") * F.col("_rows") <= 1.3 * most + 20)
    rank = F.row_number().over(Window.partitionBy(*names).orderBy("_draw"))
    return thinned.withColumn("_rank", rank).where(F.col("_rank") <= most).select(*df.columns)


def distinct_sample(df: DataFrame, text: str, most: int, by: Sequence[str] = ()) -> DataFrame:
    """At most ``most`` distinct values of ``text`` per value of ``by``, chosen by their hash.

    Copies of a text count once, however many there are. They are counted by their hash,
    and only texts that the thinning leaves are shuffled.
    """
    group = [F.col(c) for c in by] or [F.lit(0)]
    names = [f"_group{i}" for i in range(len(group))]
    groups = [g.alias(n) for g, n in zip(group, names)]
    hashed = F.xxhash64(text, F.lit(17)).alias("_hash")
    counts = df.select(*groups, hashed).distinct().groupBy(*names).agg(F.count("*").alias("_texts"))
    drawn = df.select(text, *by, *groups, hashed).join(F.broadcast(counts), names)
    draw = F.pmod("_hash", F.lit(1 << 40)) / float(1 << 40)
    thinned = drawn.where(draw * F.col("_texts") <= 1.3 * most + 20).drop("_texts").distinct()
    rank = F.row_number().over(Window.partitionBy(*names).orderBy(draw, "_hash", text))
    return thinned.withColumn("_rank", rank).where(F.col("_rank") <= most).select(text, *by)
