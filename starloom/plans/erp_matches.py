"""Suggestions for ERP records whose customer number is no customer's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.config import checkpoint_dir
from starloom.functions.text import join_key
from starloom.operators.near_keys import nearest_texts

#: Characters by which a mistyped number may differ.
MOST_SLIPS = 3


def suggest_customers(records: DataFrame, customers: DataFrame, most: int = MOST_SLIPS) -> DataFrame:
    """Customers without a record whose number is nearest to that of a record without a customer.

    ``records`` are cleansed records of one ERP source (``cid``), ``customers`` the cleansed
    customers. Returns ``cid``, ``customer_id``, ``customer_number`` and ``distance``, the
    number of characters inserted, deleted or replaced; trailing spaces don't count.
    """
    ids = records.where("cid is not null").select("cid", join_key("cid").alias("text")).distinct()
    numbers = customers.where("cst_key is not null").select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("customer_number"), join_key("cst_key").alias("text"))
    # Few of all rows remain, and they are read several times.
    checkpoint_dir(records.sparkSession)
    unmatched = ids.join(numbers, "text", "left_anti").checkpoint()
    free = numbers.join(ids.select("text").distinct(), "text", "left_anti").checkpoint()
    near = nearest_texts(unmatched, free, most)
    found = unmatched.join(near, "text").drop("text").join(free.withColumnRenamed("text", "match"), "match")
    return found.select("cid", "customer_id", "customer_number", "distance")
