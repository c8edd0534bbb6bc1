"""Layer loads: CSV deliveries into the raw layer, raw into clean, clean into the report.

Each table is written with ``Warehouse.safe_refresh`` (or, where the raw layer asks for
a plain truncate-and-load, ``full_refresh``), and each load returns one report row per
table attempted. Loads are idempotent: running one again, after a stop at any point,
ends in the same state as one uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.cleanse import load_time_literal
from starloom.plans import audit as A
from starloom.plans import clean as C
from starloom.plans import star as S
from starloom.schemas import CLEAN_SCHEMAS, EXTRACT_FILES, RAW_SCHEMAS, REPORT_SCHEMAS, TABLE_ORDER, struct
from starloom.sources.csv_files import read_csv
from starloom.sources.extracts import delivery_of, files_named, parse_by_header, parse_positional
from starloom.sources.warehouse import Warehouse, WriteResult, conform

LOAD_REPORT = "load_order int, table_name string, rows_loaded bigint, status string"
CLEAN_REPORT = "load_order int, table_name string, rows_written bigint, status string"
LOG_SCHEMA = "layer string, table_name string, rows bigint, seconds double, status string, error string"
QUALITY_SCHEMA = "check_no int, check_name string, relation string, rows bigint, passed boolean"


@dataclass
class Step:
    """One table of a load run."""

    order: int
    table: str
    result: WriteResult

    @property
    def status(self) -> str:
        return "loaded" if self.result.ok else "failed"


# Raw layer -----------------------------------------------------------------------------------

def load_raw_layer(
    wh: Warehouse, lines: DataFrame, delivery: str, by_header: bool = False, stop_on_error: bool | None = None
) -> list[Step]:
    """Load one delivery's six extract files into the raw tables, in fixed order.

    Positional reads stop at the first failing file; header reads continue past it
    (``stop_on_error`` overrides). A failing or missing file leaves its table as it was.
    An empty ``delivery`` stands for lines that hold just one delivery.
    """
    stop = (not by_header) if stop_on_error is None else stop_on_error
    parse = parse_by_header if by_header else parse_positional
    steps: list[Step] = []
    for order, (file_name, table) in enumerate(EXTRACT_FILES, start=1):
        started = _dt.datetime.now()
        ddl = RAW_SCHEMAS[table]
        path = f"{delivery}/{file_name}" if delivery else file_name
        if files_named(lines, path).isEmpty():
            missing = f"{wh.name('raw', table)}: {path} is not in the delivery"
            steps.append(Step(order, table, WriteResult(wh.name("raw", table), None, (_dt.datetime.now() - started).total_seconds(), missing)))
            if stop:
                break
            continue
        parsed = parse(lines, ddl, path)
        failed = parsed.failures.limit(1).collect()
        if failed:
            bad = failed[0]
            error = f"{wh.name('raw', table)}: {bad['file_path']} line {bad['first_bad_line']} is malformed"
            result = WriteResult(wh.name("raw", table), None, (_dt.datetime.now() - started).total_seconds(), error)
        else:
            result = wh.safe_refresh(parsed.rows.drop("file_path", "line_no"), "raw", table, ddl)
        steps.append(Step(order, table, result))
        if stop and not result.ok:
            break
    return steps


def load_raw_deliveries(wh: Warehouse, lines: DataFrame, deliveries: list[str], late: Collection[str] = ()) -> dict[str, list[Step]]:
    """Load complete deliveries by header, one after the other; returns the steps of each.

    The outcome is that of ``load_raw_layer`` for every delivery in the given order. Each file's
    table is parsed and written for all deliveries at once, every delivery as a version of its
    own, so the number of Spark jobs does not grow with that of deliveries. Those in ``late``
    are stored too, but never become a table's current version.
    """
    spark = wh.spark
    steps: dict[str, list[Step]] = {d: [] for d in deliveries}
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(deliveries)), "_delivery int, _name string"))
    for order, (file_name, table) in enumerate(EXTRACT_FILES, start=1):
        started, ddl, full = _dt.datetime.now(), RAW_SCHEMAS[table], wh.name("raw", table)
        own = F.concat("file_path", F.lit("/")).startswith(F.concat(delivery_of(F.col("file_path")), F.lit(f"/{file_name}/")))
        parsed = parse_by_header(lines.where(own), ddl, file_name)
        bad = {r["file_path"].split("/", 1)[0]: r for r in parsed.failures.collect()}
        rows = parsed.rows.join(numbers, delivery_of(F.col("file_path")) == F.col("_name"))
        versions = wh.new_version("raw", table, started)
        conform(rows, f"{ddl}, _delivery int", "raw").write.partitionBy("_delivery").parquet(versions)
        written = spark.read.schema(struct(f"{ddl}, _delivery int")).parquet(versions)
        counts = {r["_delivery"]: r["count"] for r in written.groupBy("_delivery").count().collect()}
        good = [(i, d) for i, d in enumerate(deliveries) if d not in bad and d not in late]
        wh.adopt("raw", table, [f"{versions}/_delivery={i}" for i, _ in good], ddl)
        seconds = (_dt.datetime.now() - started).total_seconds()
        for i, d in enumerate(deliveries):
            error = f"{full}: {bad[d]['file_path']} line {bad[d]['first_bad_line']} is malformed" if d in bad else None
            steps[d].append(Step(order, table, WriteResult(full, None if error else counts.get(i, 0), seconds, error)))
    return steps


def load_csv_files(wh: Warehouse, folder: str) -> list[Step]:
    """Load the CSV files of one delivery folder into the raw tables by header, in fixed order.

    Each file may be a folder of parts. A failing or missing file leaves its table as it was.
    """
    steps: list[Step] = []
    for order, (file_name, table) in enumerate(EXTRACT_FILES, start=1):
        started, path = _dt.datetime.now(), f"{folder.rstrip('/')}/{file_name}"
        rows = read_csv(wh.spark, path, RAW_SCHEMAS[table])
        if rows is None:
            name = wh.name("raw", table)
            result = WriteResult(name, None, (_dt.datetime.now() - started).total_seconds(), f"{name}: {path} is missing")
        else:
            result = wh.safe_refresh(rows, "raw", table, RAW_SCHEMAS[table])
        steps.append(Step(order, table, result))
    return steps


def seed_raw_layer(wh: Warehouse, raw: Mapping[str, DataFrame]) -> list[Step]:
    """Truncate and fill the raw tables from already typed extracts."""
    return [
        Step(i, t, wh.full_refresh(raw[t], "raw", t, RAW_SCHEMAS[t])) for i, t in enumerate(TABLE_ORDER, start=1)
    ]


def raw_report(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    rows = [(s.order, s.result.table, s.result.rows, s.status) for s in steps]
    return spark.createDataFrame(rows, LOAD_REPORT)


# Clean layer ---------------------------------------------------------------------------------

def load_clean_layer(
    wh: Warehouse,
    raw: Mapping[str, DataFrame],
    load_time: _dt.datetime | None = None,
    as_of: _dt.date = C.DEFAULT_AS_OF,
    tables: Iterable[str] = TABLE_ORDER,
    strict_dates: bool = False,
) -> list[Step]:
    """Replace the clean tables from the raw ones, CRM first; stop at the first failure.

    Every row of the run carries one load time. Raw tables are only read.
    """
    at = load_time_literal(load_time or _dt.datetime.now())
    steps: list[Step] = []
    for order, table in enumerate(TABLE_ORDER, start=1):
        if table not in set(tables):
            continue
        if table == "erp_cust_az12":
            df = C.clean_demographics(raw[table], at, as_of)
        elif table == "crm_sales_details":
            df = C.clean_sales(raw[table], at, strict_dates=strict_dates)
        else:
            df = C.CLEANERS[table](raw[table], at)
        result = wh.safe_refresh(df, "clean", table, CLEAN_SCHEMAS[table])
        steps.append(Step(order, table, result))
        if not result.ok:
            break
    return steps


def clean_report(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    rows = [(s.order, s.result.table, s.result.rows, s.status) for s in steps]
    return spark.createDataFrame(rows, CLEAN_REPORT)


def clean_layer(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.table("clean", t) for t in TABLE_ORDER}


# Report layer --------------------------------------------------------------------------------

def publish_report_layer(wh: Warehouse) -> tuple[list[WriteResult], S.Star]:
    """Build the star schema from the stored clean layer and store its three relations."""
    star = S.build_star(clean_layer(wh))
    results = [
        wh.safe_refresh(star.dim_customers.df, "report", "dim_customers", REPORT_SCHEMAS["dim_customers"]),
        wh.safe_refresh(star.dim_products.df, "report", "dim_products", REPORT_SCHEMAS["dim_products"]),
        wh.safe_refresh(star.fact_sales(), "report", "fact_sales", REPORT_SCHEMAS["fact_sales"]),
    ]
    return results, star


def write_quality_report(wh: Warehouse, inputs: A.AuditInputs) -> WriteResult:
    return wh.safe_refresh(A.quality_report(inputs), "audit", "quality_report", QUALITY_SCHEMA)


def build_warehouse(wh: Warehouse, folder: str, as_of: _dt.date = C.DEFAULT_AS_OF) -> list[Step]:
    """From a folder of CSV files to a published star schema; returns the outcome per file.

    ``folder`` holds the files of one delivery, each a single file or a folder of parts.
    A failed file leaves its raw table as it was, and the run goes on without it.
    """
    spark = wh.spark
    files = load_csv_files(wh, folder)
    append_log(wh, spark, log_rows("raw", files))
    cleaned = load_clean_layer(wh, {t: wh.table("raw", t) for t in TABLE_ORDER}, as_of=as_of)
    append_log(wh, spark, log_rows("clean", cleaned))
    published = publish_report_layer(wh)[0] if all(s.result.ok for s in cleaned) else []
    for result in [s.result for s in cleaned] + published:
        if not result.ok:
            raise ValueError(result.error)
    return files


# Load log ------------------------------------------------------------------------------------

def log_rows(layer: str, steps: list[Step]) -> list[tuple]:
    """Per-table rows plus one total row for the layer."""
    rows = [(layer, s.result.table, s.result.rows, float(s.result.seconds), s.status, s.result.error) for s in steps]
    loaded = [s.result.rows or 0 for s in steps if s.result.ok]
    failed = any(not s.result.ok for s in steps)
    total_seconds = float(sum(s.result.seconds for s in steps))
    rows.append((layer, None, int(sum(loaded)), total_seconds, "stopped" if failed else "completed", None))
    return rows


def append_log(wh: Warehouse, spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Append log rows to ``audit.load_log`` and return them as a DataFrame."""
    log = spark.createDataFrame(rows, LOG_SCHEMA).withColumn("logged_at", F.localtimestamp())
    wh.ensure("audit", "load_log", LOG_SCHEMA + ", logged_at timestamp_ntz")
    stored = wh.append_by_name(log, "audit", "load_log")
    if not stored.ok:
        raise ValueError(stored.error)
    return log.drop("logged_at")
