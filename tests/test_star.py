"""Clean layer and star schema jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import hot_keys
from starloom.plans import jobs
from starloom.plans import reference_sql as R

from row_checks import assert_same_rows

CASES = [
    ("clean_customers", R.CLEAN_CUSTOMERS_SQL, ("dwh_create_date",)),
    ("clean_customers_flag_unmapped", R.CLEAN_CUSTOMERS_FLAG_UNMAPPED_SQL, ("dwh_create_date",)),
    ("customer_records_discarded", R.CUSTOMER_RECORDS_DISCARDED_SQL, ()),
    ("clean_products", R.CLEAN_PRODUCTS_SQL, ("dwh_create_date",)),
    ("clean_sales", R.CLEAN_SALES_SQL, ("dwh_create_date",)),
    ("clean_sales_chained_repair", R.CLEAN_SALES_CHAINED_REPAIR_SQL, ("dwh_create_date",)),
    ("clean_demographics", R.CLEAN_DEMOGRAPHICS_SQL, ("dwh_create_date",)),
    ("clean_locations", R.CLEAN_LOCATIONS_SQL, ("dwh_create_date",)),
    ("clean_categories", R.CLEAN_CATEGORIES_SQL, ("dwh_create_date",)),
    ("dim_customers", R.DIM_CUSTOMERS_SQL, ()),
    ("dim_products", R.DIM_PRODUCTS_SQL, ()),
    ("dim_products_history", R.DIM_PRODUCTS_HISTORY_SQL, ()),
    ("fact_sales", R.FACT_SALES_SQL, ()),
    ("fact_sales_as_of_version", R.FACT_SALES_AS_OF_VERSION_SQL, ()),
]


@pytest.mark.parametrize("name,sql,drop", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, name, sql, drop, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), sql, path, drop)


def test_only_lines_without_a_match_are_keyed_for_the_orphan_audit(spark, sf001):
    from starloom.plans import star as S

    star = jobs.build_star(spark, sf001)
    lines = S.unmatched_lines(star.clean["crm_sales_details"], star.dim_customers, star.dim_products)
    orphans = star.fact_sales().where("customer_key is null or product_key is null")
    found = S.fact_sales(lines, star.dim_customers, star.dim_products)
    assert sorted(map(str, found.collect())) == sorted(map(str, orphans.collect()))
    assert 0 < lines.count() < star.clean["crm_sales_details"].count() / 10


@pytest.mark.parametrize("name,sql", [
    ("dim_customers", R.DIM_CUSTOMERS_SQL),
    ("fact_sales", R.FACT_SALES_SQL),
    ("audit_orphan_sales", R.AUDIT_ORPHAN_SALES_SQL),
])
def test_shuffle_path_with_salting_matches_reference(spark, odd, monkeypatch, name, sql):
    """With no broadcast budget and a low hot-key bar, every join salts and still agrees."""
    from starloom.operators import joins

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 300)
    spark.conf.set("starloom.join.broadcastMaxBytes", "0")
    try:
        assert_same_rows(getattr(jobs, name)(spark, odd), sql, odd)
    finally:
        spark.conf.unset("starloom.join.broadcastMaxBytes")


def test_search_for_frequent_keys_reads_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)
    keys = lambda i: ("often" if i % 3 else None if i % 2 else str(i),)
    rows = spark.sparkContext.parallelize(range(30000), 4).map(lambda i: read.add(1) or keys(i))
    found = hot_keys(spark.createDataFrame(rows, "k string"), [F.col("k")], 3000)
    assert read.value == 30000
    assert {key for key, _ in found} == {"often", None}
    assert hot_keys(spark.createDataFrame([], "k string"), [F.col("k")]) == []
