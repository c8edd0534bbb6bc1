"""Streaming jobs over arriving raw sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import join_key
from starloom.operators.joins import bounded_join
from starloom.operators.keys import Sized, measure
from starloom.plans import clean as C
from starloom.plans import star as S
from starloom.schemas import CLEAN_SCHEMAS
from starloom.sources.raw import read_raw
from starloom.sources.warehouse import Warehouse, conform
from starloom.streaming.common import latest_per_key, read_stream, run_to_end, stream_folder

QUALITY_CHECKS = [
    "order_date_missing",
    "shipped_before_order",
    "amount_repaired",
    "price_repaired",
    "unknown_customer",
    "unknown_product",
]


def clean_sales_stream(lines: DataFrame) -> DataFrame:
    """Cleanse streamed lines exactly like the batch job; the load time is the batch time."""
    return C.clean_sales(lines, F.localtimestamp())


def stream_clean_sales(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Append cleansed lines to the clean sales table as they arrive; returns the table.

    The stream's sink keeps its own record of finished batches, so no line is lost or doubled.
    Its folder becomes the current version of ``clean.crm_sales_details`` after each run.
    """
    base, ddl = stream_folder(spark, "clean_sales", folder), CLEAN_SCHEMAS["crm_sales_details"]
    cleaned = conform(clean_sales_stream(read_stream(spark, folder, "crm_sales_details", files_per_batch)), ddl, "clean")
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .option("path", f"{base}/table")
        .outputMode("append")
    )
    run_to_end(writer)
    wh = Warehouse(spark)
    wh.adopt("clean", "crm_sales_details", f"{base}/table", ddl)
    return wh.table("clean", "crm_sales_details")


def _dimensions(spark: SparkSession, folder: str) -> tuple[Sized, Sized]:
    """Natural and surrogate keys of both dimensions, built from the tables of ``folder``.

    Only these columns are stored for the stream, because every batch reads them again.
    """
    at = F.localtimestamp()
    clean = {
        "crm_cust_info": C.clean_customers(read_raw(spark, folder, "crm_cust_info"), at),
        "erp_cust_az12": C.clean_demographics(read_raw(spark, folder, "erp_cust_az12"), at),
        "erp_loc_a101": C.clean_locations(read_raw(spark, folder, "erp_loc_a101"), at),
        "crm_prd_info": C.clean_products(read_raw(spark, folder, "crm_prd_info"), at),
        "erp_px_cat_g1v2": C.clean_categories(read_raw(spark, folder, "erp_px_cat_g1v2"), at),
    }
    star = S.build_star(clean)
    customers = star.dim_customers.df.select("customer_id", "customer_key").checkpoint()
    products = star.dim_products.df.select("product_number", "product_key").checkpoint()
    return measure(customers), measure(products)


def stream_fact_sales(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Key arriving lines against dimensions built beforehand; returns the fact table.

    Each batch is joined like a stored table, so that the lines of a customer who holds a large
    share of them are spread over many tasks.
    """
    base = stream_folder(spark, "fact_sales_batches", folder)
    customers, products = _dimensions(spark, folder)

    def append(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        fact = S.fact_sales(clean_sales_stream(batch), customers, products)
        fact.write.mode("overwrite").parquet(f"{base}/table/batch_id={batch_id}")

    lines = read_stream(spark, folder, "crm_sales_details", files_per_batch)
    run_to_end(lines.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(append))
    return spark.read.parquet(f"{base}/table").select(*S.FACT_COLUMNS)


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch harmless.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def stream_daily_sales_totals(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running totals per order date; late lines update their own day.

    No watermark is set, so no day is ever closed: the state holds one row per order
    date, a few thousand rows for decades of sales.
    """
    base = stream_folder(spark, "daily_sales_totals", folder)
    cleaned = clean_sales_stream(read_stream(spark, folder, "crm_sales_details", files_per_batch))
    totals = cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_sales").cast("bigint")).alias("sales_amount"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("quantity"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_write_batch(f"{base}/updates"))
    )
    run_to_end(writer)
    updates = spark.read.parquet(f"{base}/updates")
    return latest_per_key(updates, ["order_date"], ["line_count", "sales_amount", "quantity"])


def quality_flags(lines: DataFrame, customers: Sized, products: Sized) -> DataFrame:
    """One row per line with a 0/1 column per quality problem."""
    cleaned = C.clean_sales(lines, F.localtimestamp(), carry_raw=["sls_sales", "sls_price"])
    known_c = Sized(customers.df.select(F.col("customer_id").alias("_known_c")).distinct(), customers.rows, customers.bytes)
    known_p = Sized(products.df.select(join_key("product_number").alias("_known_p")).distinct(), products.rows, products.bytes)
    keyed = bounded_join(cleaned, known_c, [F.col("sls_cust_id")], [F.col("_known_c")])
    keyed = bounded_join(keyed, known_p, [join_key("sls_prd_key")], [F.col("_known_p")])

    def flag(cond):
        return F.coalesce(cond, F.lit(False)).cast("int")

    return keyed.select(
        flag(F.col("sls_order_dt").isNull()).alias("order_date_missing"),
        flag(F.col("sls_order_dt") > F.col("sls_ship_dt")).alias("shipped_before_order"),
        flag(~F.col("sls_sales").eqNullSafe(F.col("raw_sls_sales"))).alias("amount_repaired"),
        flag(~F.col("sls_price").eqNullSafe(F.col("raw_sls_price"))).alias("price_repaired"),
        flag(F.col("_known_c").isNull()).alias("unknown_customer"),
        flag(F.col("_known_p").isNull()).alias("unknown_product"),
    )


def stream_sales_quality_counts(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Running counts of quality problems in arriving lines, one row per check."""
    base = stream_folder(spark, "sales_quality_counts", folder)
    customers, products = _dimensions(spark, folder)
    flags = quality_flags(read_stream(spark, folder, "crm_sales_details", files_per_batch), customers, products)
    counts = flags.agg(*[F.sum(c).cast("bigint").alias(c) for c in QUALITY_CHECKS])
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_write_batch(f"{base}/updates"))
    )
    run_to_end(writer)
    updates = spark.read.parquet(f"{base}/updates").withColumn("_k", F.lit(1))
    latest = latest_per_key(updates, ["_k"], QUALITY_CHECKS)
    pairs = F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations")) for c in QUALITY_CHECKS])
    return latest.select(F.inline(pairs))
