"""Stored tables made of named parts, of which a load rewrites only some.

Every part lives in a folder of its own. A small table, one row per part, says which folders
make up the table. A load writes new folders for the parts it changes and then replaces that
small table in one step, so readers see either all changes of a load or none, and a load that
fails leaves every part as it was. Parts that a load does not name are not even read.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.schemas import struct
from starloom.sources.warehouse import Warehouse, WriteResult, conform

PARTS = "part string, location string"
_PART = "_starloom_part"


class PartedTable:
    """A table of one warehouse layer, stored in parts."""

    def __init__(self, wh: Warehouse, layer: str, table: str, ddl: str):
        self.wh, self.layer, self.table, self.ddl = wh, layer, table, ddl
        self.index = f"{layer}_{table}_parts"
        wh.ensure("audit", self.index, PARTS)

    def parts(self) -> dict[str, str]:
        """Names of the stored parts and their folders."""
        return {r["part"]: r["location"] for r in self.wh.table("audit", self.index).collect()}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """All rows, or those of the named parts; parts that are not stored hold none."""
        stored, spark = self.parts(), self.wh.spark
        chosen = stored.values() if parts is None else [stored[p] for p in set(parts) if p in stored]
        schema = struct(self.ddl)
        return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, part: Column, emptied: Iterable[str] = ()) -> WriteResult:
        """Write ``rows`` as new versions of the parts that ``part`` puts them in.

        ``part`` is text. Parts without rows keep their stored ones, but those named in
        ``emptied`` are gone afterwards. A part of any size is written by several tasks.
        """
        started = _dt.datetime.now()
        name = f"{self.wh.name(self.layer, self.table)}"
        location = f"{self.wh.folder(self.layer, self.table)}/parts-{uuid.uuid4().hex}"
        try:
            # The prefix keeps names like 2024 from being read back as numbers.
            named = rows.withColumn(_PART, F.concat(F.lit("p-"), part))
            placed = conform(named, f"{self.ddl}, {_PART} string", self.layer)
            placed.hint("rebalance", F.col(_PART)).write.partitionBy(_PART).parquet(location)
            written = self._written(location)
            index = {p: at for p, at in self.parts().items() if p not in set(emptied)}
            index |= {p: f"{location}/{_PART}=p-{p}" for p, _ in written}
            table = self.wh.spark.createDataFrame(list(index.items()), PARTS)
            done = self.wh.safe_refresh(table.coalesce(1), "audit", self.index, PARTS)
        except Exception as exc:
            return WriteResult(name, None, (_dt.datetime.now() - started).total_seconds(), f"{name}: {str(exc).strip().splitlines()[0][:500]}")
        return WriteResult(name, sum(n for _, n in written), (_dt.datetime.now() - started).total_seconds(), done.error)

    def _written(self, location: str) -> list[tuple[str, int]]:
        """Parts found in a new folder, with their rows."""
        found = self.wh.spark.read.schema(struct(f"{self.ddl}, {_PART} string")).parquet(location)
        return [(r[_PART].removeprefix("p-"), r["count"]) for r in found.groupBy(_PART).count().collect()]
