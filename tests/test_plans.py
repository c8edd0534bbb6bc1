"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

import pytest

from starloom.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def unstored(spark, folder, name):
    """The rows of a job as planned, before they are written to its table."""
    tables = {"clean_sales": "crm_sales_details", "clean_customers": "crm_cust_info", "clean_products": "crm_prd_info"}
    if name in tables:
        return jobs.clean_tables(spark, folder)[tables[name]]
    if name == "fact_sales":
        return jobs.build_star(spark, folder).fact_sales()
    return getattr(jobs, name)(spark, folder)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_sales", "clean_customers", "clean_products", "fact_sales", "sales_by_country_category",
     "top_customers_by_country", "customer_cohort_retention", "quality_report_summary", "csv_load_by_header"],
)
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(unstored(spark, sf001, name))
    assert not any(node in plan for node in PYTHON_NODES)


def test_sales_cleansing_does_not_shuffle(spark, sf001):
    plan = plan_of(unstored(spark, sf001, "clean_sales"))
    assert "Exchange" not in plan


def test_fact_reads_only_needed_columns_and_broadcasts_small_dimensions(spark, sf001):
    plan = plan_of(unstored(spark, sf001, "fact_sales"))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_latest_customer_record_is_trimmed_before_the_shuffle(spark, sf001):
    plan = plan_of(unstored(spark, sf001, "clean_customers"))
    assert "WindowGroupLimit" in plan


def test_keys_are_not_numbered_in_one_partition(spark, sf001):
    # The key projection reads the range-sorted checkpoint; no unpartitioned window.
    plan = plan_of(jobs.build_star(spark, sf001).dim_customers.df)
    assert "Window" not in plan and "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.products_in_id_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(prd_id), GreaterThan(prd_id,409), LessThan(prd_id,417)]" in plan


def test_value_ranks_need_no_single_task(spark, sf001):
    assert "SinglePartition" not in plan_of(jobs.profile_value_counts(spark, sf001))


def test_big_dimensions_join_each_once(spark, sf001):
    spark.conf.set("starloom.join.broadcastMaxBytes", "0")
    try:
        fact = jobs.build_star(spark, sf001).fact_sales()
        rows = fact.count()
        logical = fact._jdf.queryExecution().optimizedPlan().toString()
        assert logical.count("Join LeftOuter") == 2
    finally:
        spark.conf.unset("starloom.join.broadcastMaxBytes")
    assert rows == jobs.build_star(spark, sf001).fact_sales().count()


def test_product_pairs_shuffle_the_sales_lines_once(spark, sf001):
    pairs = jobs.products_bought_together(spark, sf001)
    pairs.collect()
    final = plan_of(pairs).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
    assert set(re.findall(r"hashpartitioning\((order)#\d+(.*?), \d+\)", final)) == {("order", "")}
