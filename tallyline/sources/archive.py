"""An archive of tables that readers see change together, all at once.

Nothing in an archive is overwritten.  A run writes each table, or those partitions of it that changed, to
folders of its own, and then commits: it publishes a small list of the folders that now make up each table.
Until then, and after a stop at any point, readers keep the state before, of all tables.

The list has a row for each stored day or period of a table, so it stays small however many lines these hold.
Folders that no list names any more are left for the owner of the store to expire.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyline.sources import versions
from tallyline.sources.store import OPTIONS, folder_names

LISTING = "name string, fmt string, schema string, part string, folder string"


@dataclass
class Stored:
    """A table of an archive: its type, and the folder that holds each of its partitions ('' for a whole table)."""

    fmt: str
    schema: T.StructType
    parts: dict[str, str] = field(default_factory=dict)


class Archive:
    """The newest committed state of the archive at ``path``, and what this run has changed since.

    Of two runs that start from the same state, only the first to commit succeeds; the other has to be run again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.states = os.path.join(path, "states")
        self.number = versions.next_version(spark, self.states)
        self.tables: dict[str, Stored] = {}
        listing = versions.published(spark, self.states)
        for row in listing.collect() if listing is not None else []:  # one row for each stored day or period
            table = self.tables.setdefault(row.name, Stored(row.fmt, T.StructType.fromJson(json.loads(row.schema))))
            if row.part is not None:
                table.parts[row.part] = row.folder

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def _load(self, name: str, table: Stored, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        base = os.path.join(self.path, "data", name)
        reader = self.spark.read.options(**OPTIONS.get(table.fmt, {})).format(table.fmt).schema(table.schema)
        return reader.option("basePath", base).load([os.path.join(base, p) for p in paths]).select(table.schema.names)

    def read(self, name: str) -> DataFrame:
        """A table as it stands in this run; it keeps its columns and types when it has no rows."""
        if name not in self.tables:
            raise KeyError(f"{self.path} holds no table {name}")
        table = self.tables[name]
        return self._load(name, table, [os.path.join(folder, part) for part, folder in sorted(table.parts.items())])

    def write(self, df: DataFrame, name: str, by: str | None = None, values: Iterable | None = None, fmt: str = "parquet") -> DataFrame:
        """Store ``df`` as the table ``name``; returns all of ``df``, read back.

        With a partition column ``by`` and ``values`` of it, only their partitions are replaced, those that ``df``
        has no rows for by nothing.
        """
        folder = f"write={uuid.uuid4().hex}"
        target = os.path.join(self.path, "data", name, folder)
        writer = df.write.options(**OPTIONS.get(fmt, {})).format(fmt)
        (writer.partitionBy(by) if by else writer).save(target)
        table, before = Stored(fmt, df.schema), self.tables.get(name)
        if by is None:
            table.parts[""] = folder
            written = [folder]
        else:
            found = [part for part in folder_names(self.spark, target) if part.startswith(f"{by}=")]
            replaced = found if values is None else {f"{by}={value}" for value in values}
            if before and values is not None:
                table.parts = {part: old for part, old in before.parts.items() if part not in replaced}
            if table.parts and before.fmt != fmt:
                raise ValueError(f"{name} is stored as {before.fmt}; other periods of it cannot be {fmt}")
            table.parts |= {part: folder for part in found if part in replaced}
            written = [os.path.join(folder, part) for part in found]
        self.tables[name] = table
        return self._load(name, table, written)

    def commit(self) -> None:
        """Show readers everything that this run has written."""
        rows = [
            (name, table.fmt, table.schema.json(), part, folder)
            for name, table in self.tables.items()
            for part, folder in (table.parts or {None: None}).items()
        ]
        versions.publish(self.spark.createDataFrame(rows, LISTING).coalesce(1), self.states, self.number)
        self.number += 1
