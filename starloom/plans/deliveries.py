"""Deliveries of sales lines judged against those before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.parts import PartedTable
from starloom.sources.warehouse import Warehouse, WriteResult

#: Deliveries that the next one is compared with, and how many spreads away is unusual.
BEFORE = 12
UNUSUAL_SPREADS = 5

#: Columns whose values are counted per delivery.
WATCHED = ("sls_prd_key", "sls_cust_id", "sls_quantity", "sls_price")
SUMMARY = "delivered_on date, column_name string, value string, line_count bigint"


def median(values: Column) -> Column:
    """Median of an array without NULLs; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    middle = [F.element_at(ordered, F.floor((n + i) / 2).cast("int")) for i in (1, 2)]
    return (middle[0] + middle[1]) / F.lit(2.0)


def flag_unusual_deliveries(lines: DataFrame) -> DataFrame:
    """Lines and revenue of each delivery, with what the twelve deliveries before it lead to expect.

    ``lines`` are clean sales lines with ``raw_delivered_on``. A measure is unusual when it
    differs from the median of those before by more than five times their median deviation.
    """
    deliveries = lines.groupBy(F.col("raw_delivered_on").alias("delivered_on")).agg(
        F.count(F.lit(1)).alias("line_count"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("sales_amount")
    )
    measures = deliveries.unpivot("delivered_on", ["line_count", "sales_amount"], "measure", "value")
    # One row per delivery is left to order.
    earlier = Window.partitionBy("measure").orderBy("delivered_on").rowsBetween(-BEFORE, -1)
    known = measures.withColumn("_before", F.collect_list("value").over(earlier))
    enough = F.size("_before") == BEFORE
    judged = known.withColumn("expected", F.when(enough, median(F.col("_before"))))
    judged = judged.withColumn("spread", F.when(enough, median(F.transform("_before", lambda v: F.abs(v - F.col("expected"))))))
    unusual = F.abs(F.col("value") - F.col("expected")) > UNUSUAL_SPREADS * F.col("spread")
    return judged.select("delivered_on", "measure", "value", "expected", "spread", unusual.alias("unusual"))


def delivery_summaries(wh: Warehouse) -> PartedTable:
    return PartedTable(wh, "audit", "delivery_values", SUMMARY)


def summarize_deliveries(wh: Warehouse, delivered: DataFrame) -> WriteResult:
    """Store how many lines of each delivery hold each value of the watched columns.

    Summaries of other deliveries stay as they are and are not read.
    """
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in WATCHED]))
    counts = delivered.select("delivered_on", held.alias("v")).groupBy("delivered_on", "v.column_name", "v.value")
    rows = counts.agg(F.count(F.lit(1)).alias("line_count"))
    return delivery_summaries(wh).replace(rows, F.date_format("delivered_on", "yyyy-MM-dd"))


def delivery_value_shifts(wh: Warehouse) -> DataFrame:
    """How far the values of each delivery stray from those of all earlier ones, from stored summaries.

    ``shift`` is half the summed difference of the values' shares, 0 for an equal mix and 1 if
    no value is shared. Shares add up to one on both sides, so it is also one less what both
    have in common, and values that a delivery lacks need not be looked at. The earliest
    delivery has nothing to be compared with and no rows.
    """
    stored = delivery_summaries(wh).read()
    totals = stored.groupBy("delivered_on", "column_name").agg(F.sum("line_count").alias("lines"))
    # A window holds one row per delivery at most.
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("lines_before", F.sum("lines").over(earlier("column_name"))).where("lines_before is not null")
    counts = stored.withColumn("before", F.coalesce(F.sum("line_count").over(earlier("column_name", "value")), F.lit(0)))
    common = F.least(F.col("line_count") / F.col("lines"), F.col("before") / F.col("lines_before"))
    joined = counts.join(F.broadcast(totals), ["delivered_on", "column_name"])
    shift = F.greatest(F.lit(0.0), F.lit(1.0) - F.sum(common))
    return joined.groupBy("delivered_on", "column_name").agg(F.first("lines").alias("line_count"), shift.alias("shift"))
