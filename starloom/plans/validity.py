"""Where the validity dates of the source contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_validity_conflicts(raw: DataFrame) -> DataFrame:
    """Periods in which a product has several versions at once, or none between two others.

    A sweep over the days on which the number of valid versions changes. These are counted
    per product and day before any row is sent to its product, so even a product with very
    many versions brings no more rows than there are days.
    """
    start, end = F.col("prd_start_dt").cast("date"), F.col("prd_end_dt").cast("date")
    versions = raw.where("prd_key is not null").distinct().where(start.isNotNull() & (end.isNull() | (end >= start)))
    opened = F.struct(start.alias("day"), F.lit(1).alias("change"))
    closed = F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("change"))
    changes = versions.select("prd_key", F.explode(F.array(opened, closed)).alias("e")).where("e.day is not null")
    days = changes.groupBy("prd_key", F.col("e.day").alias("day")).agg(F.sum("e.change").alias("change"))

    product = Window.partitionBy("prd_key").orderBy("day")
    valid = days.withColumn("versions", F.sum("change").over(product))
    kind = F.when(F.col("versions") > 1, "overlap").when(F.col("versions") == 0, "gap").otherwise("single")
    spans = valid.select("prd_key", "day", "versions", kind.alias("kind"), F.lead("day").over(product).alias("next"))
    begins = F.coalesce(F.lag("kind").over(product) != F.col("kind"), F.lit(True)).cast("int")
    runs = spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(product))
    found = runs.where("kind != 'single'").groupBy("prd_key", "run", "kind").agg(
        F.min("day").alias("from_date"),
        F.when(F.count("next") == F.count("*"), F.date_sub(F.max("next"), 1)).alias("to_date"),
        F.max("versions").cast("int").alias("max_versions"),
    )
    # After the last version ends there is nothing more, which is no gap.
    return found.where("kind = 'overlap' or to_date is not null").select("prd_key", "kind", "from_date", "to_date", "max_versions")
