"""Tables stored in parts: monthly sales and sales that wait for their customers."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs, keyed_sales, sales_months
from starloom.plans.clean import clean_customers, clean_sales
from starloom.plans.customer_keys import refresh_customers
from starloom.sources.parts import PartedTable
from starloom.sources.raw import read_raw
from starloom.sources.warehouse import Warehouse

from row_checks import rows_of


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"), f"t{uuid.uuid4().hex[:8]}_")


def test_only_named_parts_change(spark, wh):
    table = PartedTable(wh, "clean", "notes", "id int, note string")
    assert table.read().collect() == []
    year = F.col("id").cast("string")
    assert table.replace(spark.createDataFrame([(2023, "a"), (2024, "b"), (2024, "c")], "id int, note string"), year).rows == 3
    before = table.parts()
    assert set(before) == {"2023", "2024"}
    assert table.replace(spark.createDataFrame([(2024, "d"), (2025, None)], "id int, note string"), year).ok
    assert rows_of(table.read()) == [(2023, "a"), (2024, "d"), (2025, None)]
    assert table.parts()["2023"] == before["2023"]
    assert rows_of(table.read(["2025", "1999"])) == [(2025, None)]
    # A failed load changes nothing: the second row's text is too long for the clean layer.
    failed = table.replace(spark.createDataFrame([(2023, "x"), (2024, "y" * 51)], "id int, note string"), year)
    assert not failed.ok and "longer than 50" in failed.error
    assert rows_of(table.read()) == [(2023, "a"), (2024, "d"), (2025, None)]
    assert table.replace(table.read([]), year, emptied=["2024"]).rows == 0
    assert rows_of(table.read()) == [(2023, "a"), (2025, None)]
    # Another session finds the table by its folder.
    spark.sql(f"DROP TABLE {wh.name('audit', table.index)}")
    assert rows_of(PartedTable(Warehouse(spark, wh.root, wh.prefix), "clean", "notes", table.ddl).read()) == [(2023, "a"), (2025, None)]


def plain_months(arrivals, first):
    """The day that last brought lines for each month, from all deliveries at once."""
    cleaned = clean_sales(arrivals, carry_raw=["line_id", "delivered_on"]).drop("dwh_create_date")
    month = sales_months.month_of()
    last = cleaned.groupBy(month.alias("m")).agg(F.max(F.when(F.col("raw_delivered_on") >= F.lit(first), F.col("raw_delivered_on"))).alias("month_loaded_on"))
    rows = cleaned.withColumn("m", month).join(last, "m").drop("m")
    return rows.select("raw_line_id", "raw_delivered_on", *[c for c in rows.columns if not c.startswith("raw_")])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changed_months_equal_a_rebuild(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = jobs.refresh_changed_sales_months(spark, path)
    assert got.columns[0] == "line_id" and got.columns[-1] == "month_loaded_on"
    assert rows_of(got) == rows_of(plain_months(jobs._arrivals(spark, path), jobs.AS_OF))


def test_a_delivery_leaves_other_months_and_can_be_repeated(spark, wh, sf001):
    arrivals = jobs._arrivals(spark, sf001)
    sales_months.load_deliveries(wh, arrivals.where("delivered_on < '2020-03-01'"), dt.date(2020, 1, 1))
    table = sales_months.stored_sales(wh)
    before, rows = table.parts(), rows_of(table.read())
    day = dt.date(2020, 2, 1)
    assert sales_months.load_delivery(wh, arrivals.where(F.col("delivered_on") == F.lit(day)), day).ok
    after = table.parts()
    changed = {p for p in after if after[p] != before.get(p)}
    months = {r.m for r in clean_sales(arrivals.where(F.col("delivered_on") == F.lit(day))).select(sales_months.month_of().alias("m")).collect()}
    assert changed == months and 0 < len(changed) < len(after)
    assert rows_of(table.read()) == rows


def test_late_customers_key_only_their_lines(spark, wh, sf001):
    customers, lines = read_raw(spark, sf001, "crm_cust_info"), jobs._arrivals(spark, sf001)
    assert keyed_sales.store_lines(wh, lines).ok
    table, folders = keyed_sales.stored_lines(wh), []
    for load, rows in enumerate([customers.where("cst_id % 3 > 0"), customers, customers], start=1):
        assert refresh_customers(wh, clean_customers(rows)).ok
        assert keyed_sales.key_waiting_lines(wh, min(load, 2)).ok
        folders.append({p: at for p, at in table.parts().items() if p != keyed_sales.WAITING})
    assert folders[0].items() < folders[1].items() and folders[1] == folders[2]
    keys = {r.customer_id: r.customer_key for r in wh.table("report", "keyed_customers").collect()}
    want = sorted((r.line_id, r.sls_ord_num, r.sls_cust_id, keys.get(r.sls_cust_id)) for r in lines.collect())
    got = sorted(table.read().collect())
    assert [tuple(r)[:4] for r in got] == want
    for r in got:
        assert r.keyed_in == (None if r.customer_key is None else 1 if r.customer_id % 3 else 2)
    assert len({r.keyed_in for r in got}) == 3
