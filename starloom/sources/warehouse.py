"""The warehouse: catalog schemas per layer, and the ways a table is written.

Tables are external Parquet tables under ``<root>/<layer>/<table>/``. Every replacement
writes a new version folder, and only after that write has succeeded does the catalog
table point at it (``ALTER TABLE ... SET LOCATION``), so a reader sees either all old
rows or all new rows, never an empty or partial table. Each successful replacement is
also recorded in ``<root>/_commits`` (one small JSON file per commit, written by Spark),
from which a new session re-attaches the current version of every table.

Old versions are kept: nothing here deletes data, and removing superseded versions is
left to the operator's retention policy.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starloom.config import warehouse_dir
from starloom.schemas import CLEAN_SCHEMAS, MAX_TEXT_LENGTH, RAW_SCHEMAS, struct

LAYERS = ("raw", "clean", "report", "audit")

#: One stored version of a table.
COMMIT = "layer string, tbl string, location string, committed_at string, ddl string"


@dataclass
class WriteResult:
    """Outcome of one table write."""

    table: str
    rows: int | None
    seconds: float
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.error is None


class Warehouse:
    """Layers and tables of one warehouse folder, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")
        self.prefix = prefix
        self.define_schemas()
        self.attach()
        self.define_tables()

    # Names and layout ------------------------------------------------------------------

    def schema_name(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.schema_name(layer)}.{table}"

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.prefix}{layer}/{table}"

    @property
    def commits(self) -> str:
        return f"{self.root}/{self.prefix}_commits"

    def define_schemas(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema_name(layer)}")

    def define_tables(self) -> None:
        """Create the typed raw and clean tables that do not exist yet, empty."""
        for layer, schemas in (("raw", RAW_SCHEMAS), ("clean", CLEAN_SCHEMAS)):
            for table, ddl in schemas.items():
                self.ensure(layer, table, ddl)

    def define_layers(self, reset: bool = False) -> None:
        """Create the layers and their typed tables; with ``reset``, start all over from empty ones.

        Files of earlier versions stay where they are.
        """
        if reset:
            for layer in LAYERS:
                self.spark.sql(f"DROP SCHEMA IF EXISTS {self.schema_name(layer)} CASCADE")
        self.define_schemas()
        if reset:
            for layer, schemas in (("raw", RAW_SCHEMAS), ("clean", CLEAN_SCHEMAS)):
                for table, ddl in schemas.items():
                    at = _dt.datetime.now()
                    location = self.new_version(layer, table, at)
                    self._register(layer, table, location, ddl)
                    self._record(layer, table, location, at, ddl)
        self.define_tables()

    def new_version(self, layer: str, table: str, at: _dt.datetime) -> str:
        return f"{self.folder(layer, table)}/v-{at.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def list_tables(self, layer: str) -> list[str]:
        """Base tables of a layer, views excluded, sorted by name."""
        tables = self.spark.catalog.listTables(self.schema_name(layer))
        return sorted(t.name for t in tables if t.tableType != "VIEW" and not t.isTemporary)

    # Registration ------------------------------------------------------------------------

    def _register(self, layer: str, table: str, location: str, ddl: str | None = None) -> None:
        full = self.name(layer, table)
        if self.exists(layer, table) and ddl and not _same_columns(self.spark.table(full), ddl):
            # The declared layout changed: recreate the table over the new version.
            self.spark.sql(f"DROP TABLE {full}")
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
            self.spark.sql(f"REFRESH TABLE {full}")
        else:
            cols = f"({_table_ddl(ddl, layer)})" if ddl else ""
            self.spark.sql(f"CREATE TABLE {full} {cols} USING parquet LOCATION '{location}'")

    def ensure(self, layer: str, table: str, ddl: str) -> None:
        """Create an empty table with the declared columns if it does not exist."""
        if not self.exists(layer, table):
            location = f"{self.folder(layer, table)}/base"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} ({_table_ddl(ddl, layer)}) USING parquet LOCATION '{location}'"
            )

    def attach(self) -> None:
        """Point every committed table at its latest version (for a new session)."""
        try:
            log = self.spark.read.schema(COMMIT).json(f"{self.commits}/*")
        except AnalysisException:
            return
        latest = (
            log.groupBy("layer", "tbl")
            .agg(F.max_by(F.struct("location", "ddl"), F.struct("committed_at", "location")).alias("last"))
            .collect()
        )
        for r in latest:
            if not self.exists(r["layer"], r["tbl"]):
                self._register(r["layer"], r["tbl"], r["last"]["location"], r["last"]["ddl"])

    # Writes ------------------------------------------------------------------------------

    def safe_refresh(self, df: DataFrame, layer: str, table: str, ddl: str) -> WriteResult:
        """Replace a table's rows atomically; on any failure the old rows stay.

        Text longer than the column limit fails the write before the table is touched.
        The rows written are counted while writing, not by a second pass.
        """
        started = _dt.datetime.now()
        full = self.name(layer, table)
        location = self.new_version(layer, table, started)
        counter = Observation(f"rows-{uuid.uuid4().hex}")
        try:
            checked = conform(df, ddl, layer).observe(counter, F.count(F.lit(1)).alias("rows"))
            checked.write.mode("errorifexists").parquet(location)
            rows = int(counter.get["rows"])
            self._register(layer, table, location, ddl)
            # Only a version that the catalog has taken is found again by a later session.
            self._record(layer, table, location, started, ddl)
        except Exception as exc:  # a failed write leaves the table as it was
            return WriteResult(full, None, _seconds(started), f"{full}: {_first_line(exc)}")
        return WriteResult(full, rows, _seconds(started))

    def adopt(self, layer: str, table: str, locations: str | Sequence[str], ddl: str) -> None:
        """Make a folder that something else writes, such as a stream, the table's current version.

        Of several folders each is noted as a version, in their order, and the last one is current.
        """
        locations = [locations] if isinstance(locations, str) else locations
        if locations:
            self._register(layer, table, locations[-1], ddl)
            self._record(layer, table, locations, _dt.datetime.now(), ddl)

    def full_refresh(self, df: DataFrame, layer: str, table: str, ddl: str) -> WriteResult:
        """Empty the table and fill it from ``df`` (INSERT OVERWRITE), so reruns add nothing."""
        started = _dt.datetime.now()
        self.ensure(layer, table, ddl)
        full = self.name(layer, table)
        counter = Observation(f"rows-{uuid.uuid4().hex}")
        try:
            conform(df, ddl, layer).observe(counter, F.count(F.lit(1)).alias("rows")).write.insertInto(full, overwrite=True)
            rows = int(counter.get["rows"])
        except Exception as exc:
            return WriteResult(full, None, _seconds(started), f"{full}: {_first_line(exc)}")
        return WriteResult(full, rows, _seconds(started))

    def append_by_name(self, df: DataFrame, layer: str, table: str) -> WriteResult:
        """Append rows binding columns by name; omitted columns take their default."""
        started = _dt.datetime.now()
        full = self.name(layer, table)
        view = f"_append_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            cols = ", ".join(f"`{c}`" for c in df.columns)
            self.spark.sql(f"INSERT INTO {full} ({cols}) SELECT {cols} FROM {view}")
        except Exception as exc:
            return WriteResult(full, None, _seconds(started), f"{full}: {_first_line(exc)}")
        finally:
            self.spark.catalog.dropTempView(view)
        return WriteResult(full, None, _seconds(started))

    def publish_view(self, layer: str, name: str, sql: str) -> str:
        """Replace a named view, evaluated on each read."""
        full = self.name(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS {sql}")
        return full

    def _record(self, layer: str, table: str, locations: str | Sequence[str], at: _dt.datetime, ddl: str) -> None:
        """Note versions in a folder of their own, so that writers never share one."""
        locations = [locations] if isinstance(locations, str) else locations
        # A microsecond apart, so that the last one is the latest.
        times = [at - _dt.timedelta(microseconds=i) for i in reversed(range(len(locations)))]
        rec = self.spark.createDataFrame([(layer, table, place, t.isoformat(), ddl) for place, t in zip(locations, times)], COMMIT)
        rec.coalesce(1).write.json(f"{self.commits}/{layer}-{table}-{uuid.uuid4().hex}")


def conform(df: DataFrame, ddl: str, layer: str) -> DataFrame:
    """Select the declared columns by name, cast them, and fail on over-long text.

    Text of the audit layer, such as error messages and paths, may have any length.
    """
    schema = struct(ddl)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`").cast(f.dataType)
        if isinstance(f.dataType, T.StringType) and layer != "audit":
            too_long = F.char_length(c) > MAX_TEXT_LENGTH
            message = F.concat(F.lit(f"text longer than {MAX_TEXT_LENGTH} characters in {f.name}: "), c)
            c = F.when(too_long, F.raise_error(message).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _same_columns(df: DataFrame, ddl: str) -> bool:
    declared = [(f.name, f.dataType.simpleString()) for f in struct(ddl).fields]
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == declared


def _table_ddl(ddl: str, layer: str) -> str:
    parts = []
    for f in struct(ddl).fields:
        typ = f"VARCHAR({MAX_TEXT_LENGTH})" if isinstance(f.dataType, T.StringType) and layer != "audit" else f.dataType.simpleString().upper()
        default = " DEFAULT localtimestamp()" if f.name == "dwh_create_date" else ""
        parts.append(f"`{f.name}` {typ}{default}")
    return ", ".join(parts)


def _seconds(started: _dt.datetime) -> float:
    return max(0.0, (_dt.datetime.now() - started).total_seconds())


def _first_line(exc: Exception) -> str:
    """The line that names the cause: errors from the JVM start with the call that failed."""
    lines = str(exc).strip().splitlines() or [type(exc).__name__]
    if lines[0].startswith("An error occurred while calling") and len(lines) > 1:
        causes = [x for x in lines[1:] if x.startswith("Caused by: ")]
        return (causes[-1] if causes else lines[1]).removeprefix("Caused by: ").removeprefix(": ")[:500]
    return lines[0][:500]
