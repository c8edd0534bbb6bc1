"""The newest record of every customer, kept current while records arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.clean import customer_record_order, latest_customer_records, standardize_customers
from starloom.schemas import CLEAN_SCHEMAS, RAW_SCHEMAS
from starloom.sources.parts import PartedTable
from starloom.sources.warehouse import Warehouse
from starloom.operators.windows import latest_per_key
from starloom.streaming.common import read_stream, run_to_end, stream_folder

#: Groups of customers stored together: a batch rewrites those in which a record changed.
GROUPS = 64
RECORD = RAW_SCHEMAS["crm_cust_info"]
DDL = f"{RECORD}, written_at timestamp_ntz"


def stored_records(wh: Warehouse, table: str) -> PartedTable:
    """The newest raw record of each customer and the time it was stored."""
    return PartedTable(wh, "raw", table, DDL)


def keep_latest(records: PartedTable, arrived: DataFrame, groups: int = GROUPS) -> None:
    """Let newer records replace stored ones; older ones and repeated ones change nothing.

    Which of two records is the newer one is decided on the raw values, as for a table that
    is cleansed at once, so it does not matter in which batches records come.
    """
    group = F.pmod(F.xxhash64("cst_id"), F.lit(groups)).cast("string")
    newest = latest_customer_records(arrived).withColumn("written_at", F.lit(None).cast("timestamp_ntz"))
    touched = [r["part"] for r in newest.select(group.alias("part")).distinct().collect()]
    stored = records.read(touched)
    # Of equal records the stored one wins.
    order = [*customer_record_order(), F.col("written_at").asc_nulls_last()]
    merged = latest_per_key(stored.unionByName(newest), ["cst_id"], order)
    changed = [r["part"] for r in merged.where("written_at is null").select(group.alias("part")).distinct().collect()]
    if changed:
        rows = merged.where(group.isin(changed)).withColumn("written_at", F.coalesce("written_at", F.localtimestamp()))
        result = records.replace(rows, group)
        if not result.ok:
            raise ValueError(result.error)


def stream_latest_customers(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Process the records that arrived since the last run; returns the cleansed customers.

    A batch that is repeated after a stop finds its records stored and changes nothing.
    """
    base = stream_folder(spark, "latest_customers", folder)
    records = stored_records(Warehouse(spark), f"latest_{base.rsplit('-', 1)[-1]}")
    stream = read_stream(spark, folder, "crm_cust_info", files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", f"{base}/checkpoint")
    run_to_end(writer.foreachBatch(lambda batch, _: keep_latest(records, batch)))
    cleaned = standardize_customers(records.read(), F.col("written_at"))
    return cleaned.select(*[c.split()[0] for c in CLEAN_SCHEMAS["crm_cust_info"].split(", ")])
