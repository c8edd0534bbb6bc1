"""Customers whose surrogate keys stay the same from load to load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_key
from starloom.sources.warehouse import Warehouse, WriteResult

TABLE = "keyed_customers"
DDL = (
    "customer_key bigint, customer_id bigint, customer_number string, first_name string, last_name string, "
    "marital_status string, gender string, create_date date, change string"
)
#: Column of the clean customer table -> column of the keyed one.
COLUMNS = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "cst_create_date": "create_date",
}


def refresh_customers(wh: Warehouse, cleaned: DataFrame) -> WriteResult:
    """Load clean customers into the keyed table; known ones keep their key.

    New customers get the next keys in order of their id. ``change`` tells a customer of
    this load apart as new, changed or unchanged; customers that the load lacks stay as
    they are. A failed load leaves the table as it was.
    """
    wh.ensure("report", TABLE, DDL)
    stored = wh.table("report", TABLE)
    rows = cleaned.select(*[F.col(c).alias(n) for c, n in COLUMNS.items()])
    before = stored.select("customer_id", "customer_key", *[F.col(n).alias(f"_{n}") for n in rows.columns[1:]])
    same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in rows.columns[1:]])
    known = rows.join(before, "customer_id").select("customer_key", *rows.columns, F.when(same, "unchanged").otherwise("changed").alias("change"))
    last = stored.agg(F.max("customer_key")).first()[0] or 0
    added = assign_surrogate_key(rows.join(before, "customer_id", "left_anti"), [F.asc("customer_id")], "position").df
    added = added.select((F.col("position") + last).alias("customer_key"), *rows.columns, F.lit("new").alias("change"))
    absent = stored.join(rows, "customer_id", "left_anti").withColumn("change", F.lit("unchanged"))
    return wh.safe_refresh(known.unionByName(added).unionByName(absent), "report", TABLE, DDL)
