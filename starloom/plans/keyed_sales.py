"""Sales lines with customer keys, where customers may arrive after their sales.

Lines that have their key and lines that wait for one are stored apart. A load of customers
reads only the waiting lines; those that find their customer move over, all others stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import bounded_join
from starloom.plans.customer_keys import TABLE as CUSTOMERS
from starloom.sources.parts import PartedTable
from starloom.sources.warehouse import Warehouse, WriteResult

TABLE = "keyed_sales"
DDL = "line_id bigint, order_number string, customer_id bigint, customer_key bigint, keyed_in int"
WAITING = "waiting"


def stored_lines(wh: Warehouse) -> PartedTable:
    return PartedTable(wh, "report", TABLE, DDL)


def store_lines(wh: Warehouse, lines: DataFrame) -> WriteResult:
    """Start the table: all lines (``line_id``, ``sls_ord_num``, ``sls_cust_id``) wait for their key."""
    lines = lines.select(
        "line_id", F.col("sls_ord_num").alias("order_number"), F.col("sls_cust_id").alias("customer_id"),
        F.lit(None).cast("bigint").alias("customer_key"), F.lit(None).cast("int").alias("keyed_in"),
    )
    table = stored_lines(wh)
    return table.replace(lines, F.lit(WAITING), emptied=table.parts())


def key_waiting_lines(wh: Warehouse, load: int) -> WriteResult:
    """Key the waiting lines whose customer is stored by now, noting the number of the load.

    Lines with a key are neither read nor written. Running a load again changes nothing.
    """
    table = stored_lines(wh)
    waiting = table.read([WAITING]).drop("customer_key", "keyed_in")
    customers = wh.table("report", CUSTOMERS).select(F.col("customer_id").alias("_id"), "customer_key")
    keyed = bounded_join(waiting, customers, [F.col("customer_id")], [F.col("_id")], how="left").drop("_id")
    found = F.col("customer_key").isNotNull()
    rows = keyed.withColumn("keyed_in", F.when(found, F.lit(load)))
    # Each load's lines go into a part of their own; a repeated load finds none and adds none.
    before = [p for p in table.parts() if p.startswith(f"load-{load}-")]
    return table.replace(rows, F.when(found, F.lit(f"load-{load}-{len(before)}")).otherwise(WAITING), emptied=[WAITING])
