"""Approximate queries against exact counts, within the error they promise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starloom.plans import jobs


def test_approx_distinct_customers_by_month(spark, sf01):
    got = {r.month: (r.line_count, r.approx_customers) for r in jobs.approx_distinct_customers_by_month(spark, sf01).collect()}
    exact = (
        jobs.clean_sales(spark, sf01)
        .where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sls_cust_id").alias("d"))
        .collect()
    )
    assert len(got) == len(exact)
    within = 0
    for r in exact:
        lines, approx = got[r.month]
        assert lines == r.n
        within += abs(approx - r.d) <= 0.05 * r.d
    assert within >= 0.95 * len(exact)


def test_approx_quantiles_rank_within_one_percent(spark, sf01):
    lines = jobs.build_star(spark, sf01).fact((), ["category"]).where(F.col("sales_amount").isNotNull())
    values = {}
    for r in lines.select(F.col("p_category").alias("category"), "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    for r in jobs.approx_amount_quantiles_by_category(spark, sf01).collect():
        data = sorted(values[r.category])
        n = len(data)
        assert r.line_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(data) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0 if n <= 100 else 1)


def test_heavy_hitters(spark, sf01):
    raw = jobs.read_raw(spark, sf01, "crm_sales_details")
    total = raw.count()
    exact = {r.sls_prd_key: r["count"] for r in raw.groupBy("sls_prd_key").count().collect()}
    got = {r.sls_prd_key: r.approx_lines for r in jobs.approx_top_products(spark, sf01).collect()}
    for key, n in exact.items():
        if n > 0.005 * total:
            assert key in got and abs(got[key] - n) <= 0.05 * n
        if n < 0.0025 * total:
            assert key not in got


def test_approx_profile_matches_exact_where_small(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, sf001).collect()}
    for r in jobs.approx_profile_columns(spark, sf001).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.row_count, r.null_count) == (e.row_count, e.null_count)
        if e.distinct_count <= 100:
            assert r.approx_distinct == e.distinct_count
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count
