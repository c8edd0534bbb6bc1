"""Grouping operators on made-up rows."""

from __future__ import annotations

from collections import Counter

from starloom.operators.aggregates import repeated_rows
from starloom.plans.analytics import products_bought_together


def test_repeated_rows_compares_every_column(spark):
    rows = [(None, "a", 1), ("a", None, 1), ("a ", None, 1)] + [("b", None, 2)] * 3 + [(None, None, None)] * 2 + [("c", "d", i) for i in range(500)]
    found = repeated_rows(spark.createDataFrame(rows, "x string, y string, z int").repartition(3))
    assert {tuple(r)[:3]: r.copies for r in found.collect()} == {k: n for k, n in Counter(rows).items() if n > 1}


def test_repeated_rows_deals_out_hashes_before_grouping_them(spark, monkeypatch):
    from starloom.operators import aggregates

    plans = []
    measured = aggregates.duplicate_keys
    monkeypatch.setattr(aggregates, "duplicate_keys", lambda df, keys, *name: plans.append((df, keys)) or measured(df, keys, *name))
    repeated_rows(spark.range(1000).selectExpr("id % 990 a", "'x' b")).collect()
    (hashes, _), (candidates, keys) = plans
    assert hashes.columns == ["_hash"] and keys == ["a", "b"]
    assert hashes.count() == 1000 and candidates.count() == 20


def test_products_bought_together_counts_an_order_once_per_product(spark):
    rows = [("1", "a"), ("1", "b "), ("1", "b"), ("1", "a"), ("2", "b"), ("2", "a  "), ("2", ""), ("3", "b"), ("4", "A"), ("1 ", "c"), (None, "a"), (None, "c"), ("5", None)]
    found = products_bought_together(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string").repartition(3))
    assert sorted(tuple(r)[:4] for r in found.collect()) == [("", 1, "a", 1), ("", 2, "b", 1), ("a", 1, "b", 2), ("a", 2, "", 1), ("b", 1, "a", 2), ("b", 2, "", 1)]
    lift = {(r.product_number, r.companion): (r.confidence, r.lift) for r in found.collect()}
    assert lift["b", "a"] == (2 / 3, 2 / 3 / (2 / 5))


def test_products_bought_together_of_no_lines(spark):
    assert products_bought_together(spark.createDataFrame([(None, "a")], "sls_ord_num string, sls_prd_key string")).collect() == []
