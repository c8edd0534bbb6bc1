"""Streaming jobs against their batch equivalents, over sales split into arrival files."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.schemas import TABLE_ORDER
from starloom.streaming import ingest, sales

from row_checks import rows_of


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory, sf001):
    """The sample tables, with sales lines cut into four files that arrive one by one."""
    folder = tmp_path_factory.mktemp("arrivals")
    for name in TABLE_ORDER + ["extract_lines"]:
        if name != "crm_sales_details":
            shutil.copy(f"{sf001}/{name}.parquet", folder / f"{name}.parquet")
    table = pq.read_table(f"{sf001}/crm_sales_details.parquet")
    step = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"crm_sales_details-{i}.parquet")
    return str(folder)


def test_stream_clean_sales_equals_batch_and_resumes(spark, arrivals, sf001):
    want = rows_of(jobs.clean_sales(spark, sf001).drop("dwh_create_date"))
    first = sales.stream_clean_sales(spark, arrivals, files_per_batch=1)
    assert first.select("dwh_create_date").distinct().count() >= 2
    assert rows_of(first.drop("dwh_create_date")) == want
    again = sales.stream_clean_sales(spark, arrivals, files_per_batch=1)
    assert rows_of(again.drop("dwh_create_date")) == want
    assert rows_of(spark.table("clean.crm_sales_details").drop("dwh_create_date")) == want


def test_stream_fact_sales_equals_batch(spark, arrivals, sf001):
    got = sales.stream_fact_sales(spark, arrivals, files_per_batch=2)
    assert rows_of(got) == rows_of(jobs.fact_sales(spark, sf001))


def test_stream_fact_sales_spreads_frequent_customers(spark, sf001, tmp_path, monkeypatch):
    from starloom.operators import joins

    for name in TABLE_ORDER:
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spread = []
    found = joins.hot_keys
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
    monkeypatch.setattr(joins, "hot_keys", lambda *args: spread.append(found(*args)) or spread[-1])
    want = rows_of(jobs.fact_sales(spark, sf001))
    spark.conf.set("starloom.join.broadcastMaxBytes", "0")
    try:
        spread.clear()
        got = sales.stream_fact_sales(spark, str(tmp_path))
    finally:
        spark.conf.unset("starloom.join.broadcastMaxBytes")
    assert rows_of(got) == want
    assert 11000 in [key[0] for keys in spread for key in keys]


def test_stream_daily_totals_equal_batch(spark, arrivals, sf001):
    got = sales.stream_daily_sales_totals(spark, arrivals, files_per_batch=1)
    batch = jobs.clean_sales(spark, sf001).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_sales").cast("bigint")).alias("sales_amount"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("quantity"),
    )
    assert rows_of(got) == rows_of(batch)


def test_stream_quality_counts_equal_batch(spark, arrivals, sf001):
    got = {r.check_name: r.violations for r in sales.stream_sales_quality_counts(spark, arrivals, files_per_batch=1).collect()}
    assert set(got) == set(sales.QUALITY_CHECKS)
    star = jobs.build_star(spark, sf001)
    flags = sales.quality_flags(jobs.read_raw(spark, sf001, "crm_sales_details"), star.dim_customers, star.dim_products)
    want = flags.agg(*[F.sum(c).alias(c) for c in sales.QUALITY_CHECKS]).first().asDict()
    assert got == want
    clean = jobs.clean_sales(spark, sf001)
    assert got["order_date_missing"] == clean.where(F.col("sls_order_dt").isNull()).count()


def test_stream_extract_ingest_loads_each_delivery_once(spark, arrivals):
    first = rows_of(ingest.stream_extract_ingest(spark, arrivals))
    assert {r[0] for r in first} == {"drop_000", "drop_001"}
    assert len(first) == 12
    assert rows_of(ingest.stream_extract_ingest(spark, arrivals)) == first


def test_deliveries_load_whole_once_and_in_order(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    def arrive(rows):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/extract_lines-1.parquet")
    whole = ingest.L.raw_report(spark, ingest.L.load_raw_layer(ingest.Warehouse(spark), jobs._lines(spark, sf001), "drop_000", by_header=True))
    newer = lines.withColumn("file_path", F.replace("file_path", F.lit("drop_000"), F.lit("drop_007"))).where("file_path like 'drop_007%'")
    # All headers come first, and the other lines in later files of the same run.
    arrive(newer.where("line_no < 4"))
    arrive(newer.where("line_no >= 4"))
    first = ingest.stream_extract_ingest(spark, str(tmp_path), files_per_batch=1)
    assert rows_of(first.drop("delivery")) == rows_of(whole)
    stored = rows_of(spark.table("raw.crm_cust_info"))
    # An older delivery that comes late is reported, but the newer rows stay.
    arrive(lines.where("file_path like 'drop_001%' and line_no > 1"))
    assert ingest.stream_extract_ingest(spark, str(tmp_path)).count() == 6
    arrive(lines.where("file_path like 'drop_001%' and line_no = 1"))
    assert {r.delivery for r in ingest.stream_extract_ingest(spark, str(tmp_path)).collect()} == {"drop_001", "drop_007"}
    assert rows_of(spark.table("raw.crm_cust_info")) == stored


def test_many_deliveries_need_no_more_jobs_than_one(spark, sf001, tmp_path):
    one = spark.read.parquet(f"{sf001}/extract_lines.parquet").where("file_path like 'drop_001%'")
    names = F.concat(F.lit("drop_"), F.col("i"), F.substring("file_path", 9, 100))
    jobs_of = {}
    for copies in (1, 4):
        many = one.crossJoin(spark.range(copies).select(F.col("id").alias("i"))).withColumn("file_path", names).drop("i")
        base, wh = f"{tmp_path}/{copies}", ingest.Warehouse(spark, f"{tmp_path}/wh{copies}", f"many{copies}_")
        ingest.keep_lines(base)(many, 0)
        spark.sparkContext.setJobGroup(f"deliveries-{copies}", "")
        ingest.load_deliveries(wh, base)
        jobs_of[copies] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"deliveries-{copies}"))
        spark.sparkContext.setJobGroup("other", "")
    reports = spark.read.schema(ingest.REPORT_SCHEMA).parquet(f"{tmp_path}/4/reports").collect()
    alone = ingest.L.load_raw_layer(ingest.Warehouse(spark, f"{tmp_path}/alone", "alone_"), many, "drop_2", by_header=True)
    want = [(s.order, s.result.rows, s.status) for s in alone]
    for i in range(4):
        assert sorted((r.load_order, r.rows_loaded, r.status) for r in reports if r.delivery == f"drop_{i}") == want
    assert rows_of(wh.table("raw", "erp_cust_az12")) == rows_of(spark.table("alone_raw.erp_cust_az12"))
    assert jobs_of[4] < 1.5 * jobs_of[1]
