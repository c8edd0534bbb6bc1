"""Newest customer records from a stream, against cleansing the whole table at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans.clean import clean_customers
from starloom.schemas import RAW_SCHEMAS
from starloom.sources.raw import read_raw
from starloom.streaming.customers import stream_latest_customers

from row_checks import rows_of


def deliver(rows, folder, files):
    """Write ``rows`` as files that arrive one after the other."""
    for i in range(files):
        part = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(files)) == i)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/crm_cust_info-1.parquet")


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_equals_cleansing_at_once_in_any_order(spark, request, tmp_path, source):
    raw = read_raw(spark, request.getfixturevalue(source), "crm_cust_info")
    want = rows_of(clean_customers(raw).drop("dwh_create_date"))
    old, new = raw.where("cst_create_date < '2022-01-01' or cst_create_date is null"), raw.where("cst_create_date >= '2022-01-01'")
    deliver(new, tmp_path, 3)
    first = stream_latest_customers(spark, str(tmp_path), files_per_batch=1)
    assert rows_of(first.drop("dwh_create_date")) == rows_of(clean_customers(new).drop("dwh_create_date"))
    # Older records follow after a stop, and some newer ones come once more.
    deliver(old.union(new.where("cst_id % 9 = 0")), tmp_path, 2)
    got = stream_latest_customers(spark, str(tmp_path), files_per_batch=1)
    assert rows_of(got.drop("dwh_create_date")) == want
    assert got.where("dwh_create_date is null").isEmpty()


def test_only_newer_records_are_written(spark, tmp_path):
    # Made-up records of two customers.
    record = lambda i, name, day: (i, f"CS{i}", name, "B", "M", "F", day)
    def arrive(*rows):
        df = spark.createDataFrame(list(rows), RAW_SCHEMAS["crm_cust_info"].replace(" date", " string"))
        df.withColumn("cst_create_date", F.to_date("cst_create_date")).coalesce(1).write.mode("append").parquet(f"{tmp_path}/crm_cust_info-1.parquet")
        return {r.cst_id: (r.cst_firstname, r.dwh_create_date) for r in stream_latest_customers(spark, str(tmp_path)).collect()}

    one = arrive(record(1, "Ann", "2024-01-02"), record(2, "Bo", None))
    two = arrive(record(1, "Old", "2023-12-31"), record(2, "Bob", "2020-01-01"), record(1, "Ann", "2024-01-02"))
    assert two[1] == one[1]
    assert two[2][0] == "Bob" and two[2][1] > one[2][1]
