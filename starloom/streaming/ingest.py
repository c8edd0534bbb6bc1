"""Streaming ingest of CSV deliveries into the raw layer, each delivery exactly once."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.plans import loads as L
from starloom.schemas import EXTRACT_FILES
from starloom.sources.extracts import delivery_of
from starloom.sources.warehouse import Warehouse
from starloom.streaming.common import run_to_end, stream_folder

REPORT_SCHEMA = "delivery string, load_order int, table_name string, rows_loaded bigint, status string"
LINES_SCHEMA = "file_path string, line_no bigint, line string"


def _arrived(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(f"{LINES_SCHEMA}, part string").parquet(f"{base}/lines").withColumn("delivery", delivery_of(F.col("file_path")))


def keep_lines(base: str):
    """foreachBatch handler: store arriving lines by delivery. A repeated batch overwrites its own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The prefix keeps names like 001 from being read back as numbers.
        placed = batch.withColumn("part", F.concat(F.lit("d-"), delivery_of(F.col("file_path"))))
        placed.write.mode("overwrite").partitionBy("part").parquet(f"{base}/lines/batch={batch_id}")

    return handle


def complete_deliveries(lines: DataFrame, loaded: set[str]) -> list[str]:
    """Deliveries that hold all six files from the first line on without a gap, in folder order."""
    files = lines.where(~F.col("delivery").isin(list(loaded))).groupBy("delivery", "file_path")
    whole = files.agg(F.max("line_no").alias("last"), F.countDistinct("line_no").alias("n")).where("last = n")
    found = whole.groupBy("delivery").agg(F.collect_set("file_path").alias("files")).collect()
    return sorted(r["delivery"] for r in found if {f"{r['delivery']}/{name}" for name, _ in EXTRACT_FILES} <= set(r["files"]))


def load_deliveries(wh: Warehouse, base: str) -> None:
    """Load every complete delivery that has no report yet, in folder order.

    A delivery older than one that is loaded already gets its report and is stored, but the raw
    tables keep the newer rows.
    """
    spark = wh.spark
    try:
        loaded = {r["delivery"] for r in spark.read.schema(REPORT_SCHEMA).parquet(f"{base}/reports").select("delivery").distinct().collect()}
    except AnalysisException:  # nothing is loaded yet
        loaded = set()
    lines = _arrived(spark, base)
    new = complete_deliveries(lines, loaded)
    if not new:
        return
    late = {d for d in new if loaded and d < max(loaded)}
    own = lines.where(F.col("part").isin([f"d-{d}" for d in new])).select("file_path", "line_no", "line")
    steps = L.load_raw_deliveries(wh, own, new, late)
    rows = [(d, s.order, f"{wh.schema_name('raw')}.{s.table}", s.result.rows, s.status) for d in new for s in steps[d]]
    digest = hashlib.sha1("/".join(new).encode()).hexdigest()[:16]
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{base}/reports/report={digest}")


def stream_extract_ingest(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Load every delivery arriving as extract lines; returns the per-file load reports.

    Lines are only stored while they arrive. Deliveries are loaded once everything that is
    there has been read, so one that is spread over several batches is loaded whole, and once.
    """
    base = stream_folder(spark, "extract_ingest", folder)
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(f"{folder.rstrip('/')}/extract_lines*.parquet")
    run_to_end(lines.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(keep_lines(base)))
    load_deliveries(Warehouse(spark), base)
    reports = spark.read.schema(REPORT_SCHEMA).parquet(f"{base}/reports")
    return reports.select("delivery", "load_order", "table_name", "rows_loaded", "status")
