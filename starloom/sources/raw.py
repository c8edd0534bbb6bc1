"""Read the six raw extracts stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RAW_SCHEMAS


SPREAD_KEY = "starloom.read.spread"
#: Reference tables that stay a short fixed list however much the others grow.
FIXED_TABLES = {"erp_px_cat_g1v2"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """One Parquet table of ``folder`` by name (``<folder>/<name>.parquet``).

    With ``starloom.read.spread=true``, a table stored as few large row groups (so it
    scans in fewer tasks than the cluster has cores) is spread once by a round-robin
    repartition so the work after it runs in parallel. Large tables stored over many
    files or row groups scan in many tasks anyway and need no spreading.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(table_path(folder, name))
    return spread(df) if spark.conf.get(SPREAD_KEY, "false") == "true" and name not in FIXED_TABLES else df


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin when ``df`` has fewer partitions than half the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw table read with the raw layer's declared column types.

    Passing the schema skips reading file footers to infer it; Parquet converts
    compatible physical types (an int32 column read as bigint) while scanning.
    """
    return read_table(spark, folder, name, RAW_SCHEMAS[name])
