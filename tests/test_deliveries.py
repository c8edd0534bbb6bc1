"""Unusual deliveries and differences of table versions, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from starloom.operators.table_diff import differing_ranges, table_differences
from starloom.plans import deliveries
from starloom.sources.warehouse import Warehouse


def day(i: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=i)


def test_a_delivery_with_odd_revenue_is_flagged(spark):
    rows = [(day(i), (500 if i == 14 else 10) + i % 3) for i in range(18) for _ in range(5 + i % 2)]
    lines = spark.createDataFrame(rows, "raw_delivered_on date, sls_sales int")
    found = deliveries.flag_unusual_deliveries(lines).collect()
    assert [(r.delivered_on, r.measure) for r in found if r.unusual] == [(day(14), "sales_amount")]
    early = [r for r in found if r.delivered_on < day(12)]
    assert len(early) == 24 and all(r.expected is r.spread is r.unusual is None for r in early)


def test_shifts_come_from_stored_summaries(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), "shifts_")
    schema = "delivered_on date, sls_prd_key string, sls_cust_id bigint, sls_quantity int, sls_price int"
    first = [(day(0), "a", 1, 1, None), (day(0), "b", 1, 1, 5)]
    assert deliveries.summarize_deliveries(wh, spark.createDataFrame(first, schema)).ok
    assert deliveries.delivery_value_shifts(wh).count() == 0
    second = [(day(1), "a", 2, 1, None), (day(1), "a", 2, 1, None)]
    assert deliveries.summarize_deliveries(wh, spark.createDataFrame(second, schema)).ok
    found = {r.column_name: (r.line_count, r["shift"]) for r in deliveries.delivery_value_shifts(wh).collect()}
    assert found == {"sls_prd_key": (2, 0.5), "sls_cust_id": (2, 1.0), "sls_quantity": (2, 0.0), "sls_price": (2, 0.5)}


def test_table_differences(spark):
    schema = "id bigint, a int, b int, c string"
    rows = [(i, i % 7, None, f"t{i}") for i in range(100_000)]
    old = spark.createDataFrame(rows, schema)
    assert table_differences(old, old, "id", ["a", "b", "c"]).count() == 0
    moved = [*rows[:50_000], (50_000, None, 50_000 % 7, "t50000"), *rows[50_002:], (100_000, 1, 1, None)]
    new = spark.createDataFrame(moved, schema)
    ranges, _ = differing_ranges(old, new, "id", ["a", "b", "c"])
    assert ranges.count() <= 3
    found = {tuple(r) for r in table_differences(old, new, "id", ["a", "b", "c"]).collect()}
    value = str(50_000 % 7)
    assert found == {
        (50_000, "changed", "a", value, None),
        (50_000, "changed", "b", None, value),
        (50_001, "removed", None, None, None),
        (100_000, "added", None, None, None),
    }
    none = old.limit(0)
    assert table_differences(none, none, "id", ["a"]).count() == 0
