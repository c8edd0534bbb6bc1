"""Column profiles: nulls, distinct counts, untrimmed text and text lengths.

The exact profile counts the values of each column by itself, so Parquet reads one column
at a time and every figure comes from the counts. The approximate profile takes all
columns in one pass with HyperLogLog++ sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.aggregates import value_counts

# Distinct counts at or below this bound are reported exactly by the approximate profile.
EXACT_DISTINCT_BELOW = 100


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df`` with its profile figures."""
    return reduce(DataFrame.unionByName, [_profile_column(df, table_name, f) for f in df.schema.fields])


def _profile_column(df: DataFrame, table_name: str, field: T.StructField) -> DataFrame:
    value, rows = F.col("value"), F.col("n")
    counted = df.groupBy(F.col(f"`{field.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    text = isinstance(field.dataType, T.StringType)
    length = F.char_length(value) if text else F.lit(None)
    return counted.agg(
        total(rows).alias("row_count"),
        total(F.when(value.isNull(), rows)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        (total(F.when(value != F.trim(value), rows)) if text else F.max(F.lit(None)).cast("bigint")).alias("untrimmed_count"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def approx_profile_table(df: DataFrame, table_name: str, rsd: float) -> DataFrame:
    """Rows, nulls and about how many distinct values each column of ``df`` has.

    Columns that the sketch finds small are counted exactly in a second pass over them.
    """
    names = df.columns
    cols = [F.col(f"`{c}`") for c in names]
    nulls = [F.count_if(c.isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    sketches = [F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)]
    found = df.agg(F.count(F.lit(1)).alias("rows"), *nulls, *sketches).first()
    small = [i for i in range(len(names)) if found[f"d{i}"] <= 2 * EXACT_DISTINCT_BELOW]
    exact = df.agg(*[F.countDistinct(cols[i]).alias(f"d{i}") for i in small]).first().asDict() if small else {}
    rows = []
    for i, name in enumerate(names):
        counted = exact.get(f"d{i}", EXACT_DISTINCT_BELOW + 1)
        distinct = counted if counted <= EXACT_DISTINCT_BELOW else found[f"d{i}"]
        rows.append((table_name, name, found["rows"], found[f"n{i}"], float(distinct)))
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, row_count bigint, null_count bigint, approx_distinct double")


def value_frequencies(columns: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Every value of the given (table name, column, rows) with its row count and dense rank (1 = most frequent).

    Only the distinct row counts are ranked. Few exist, however many values there are: k
    different counts need k * (k + 1) / 2 rows.
    """
    parts = [
        value_counts(df, column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(f"`{column}`").cast("string").alias("value"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        for table, column, df in columns
    ]
    counts = reduce(DataFrame.unionByName, parts)
    level = ["table_name", "column_name", "row_count"]
    order = Window.partitionBy("table_name", "column_name").orderBy(F.desc("row_count"))
    ranks = counts.select(*level).distinct().withColumn("rank", F.dense_rank().over(order).cast("int"))
    return counts.join(ranks, level).select("table_name", "column_name", "value", "row_count", "rank")
