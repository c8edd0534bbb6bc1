"""Cleansed sales kept by order month, so that a late delivery rewrites only its months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.clean import clean_sales
from starloom.sources.parts import PartedTable
from starloom.sources.warehouse import Warehouse, WriteResult

TABLE = "sales_by_month"
DDL = (
    "line_id bigint, delivered_on date, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, month_loaded_on date"
)
#: Part of lines without a usable order date.
UNDATED = "undated"


def month_of(date: str = "sls_order_dt"):
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def stored_sales(wh: Warehouse) -> PartedTable:
    return PartedTable(wh, "clean", TABLE, DDL)


def load_delivery(wh: Warehouse, delivered: DataFrame, loaded_on: _dt.date | None = None) -> WriteResult:
    """Add raw sales lines (with ``line_id`` and ``delivered_on``) to the stored months.

    Only months for which the delivery brings lines are read and written; each is written as
    a whole and stamped with ``loaded_on``. Lines that are stored already give way to the
    delivered ones, so loading a delivery again changes nothing. If the load fails, every
    month keeps its rows.
    """
    sales = stored_sales(wh)
    cleaned = clean_sales(delivered, carry_raw=["line_id", "delivered_on"])
    cleaned = cleaned.withColumnsRenamed({"raw_line_id": "line_id", "raw_delivered_on": "delivered_on"})
    touched = [r["month"] for r in cleaned.select(month_of().alias("month")).distinct().collect()]
    columns = [c for c in sales.read([]).columns if c != "month_loaded_on"]
    kept = sales.read(touched).join(cleaned.select("line_id"), "line_id", "left_anti")
    rows = kept.select(columns).unionByName(cleaned.select(columns))
    return sales.replace(rows.withColumn("month_loaded_on", F.lit(loaded_on).cast("date")), month_of())


def load_deliveries(wh: Warehouse, arrivals: DataFrame, first_load_before: _dt.date) -> DataFrame:
    """Store all lines delivered before a day at once, then each later delivery by itself.

    Returns the stored table. Stops at the first delivery that fails.
    """
    later = arrivals.where(F.col("delivered_on") >= F.lit(first_load_before))
    days = sorted(r["delivered_on"] for r in later.select("delivered_on").distinct().collect())
    loads = [(arrivals.where(F.col("delivered_on") < F.lit(first_load_before)), None)]
    loads += [(arrivals.where(F.col("delivered_on") == F.lit(day)), day) for day in days]
    for delivered, day in loads:
        result = load_delivery(wh, delivered, day)
        if not result.ok:
            raise ValueError(result.error)
    return stored_sales(wh).read()
