"""The input tables of one seller, loaded from a folder of Parquet files."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas

EXPORT_NAMES = tuple(s.name for s in schemas.EXPORTS)
CONFIG_NAMES = ("price_cells", "link_config", "fake_trades", "manifest", "order_buyers")
ALL_NAMES = EXPORT_NAMES + CONFIG_NAMES

_CONFIG_SCHEMAS = {
    "price_cells": schemas.PRICE_CELLS,
    "link_config": schemas.LINK_CONFIG,
    "fake_trades": schemas.FAKE_TRADES,
    "manifest": schemas.MANIFEST,
    "order_buyers": schemas.ORDER_BUYERS,
}


def declared_schema(name: str):
    spec = schemas.SPEC_BY_NAME.get(name)
    return spec.schema if spec is not None else _CONFIG_SCHEMAS[name]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet`` with its declared columns and types.

    A column that the files lack fails by name.  Exports in another layout (portal
    headers, CSV) go through ``exports.read_export`` instead.
    """
    path = os.path.join(folder, f"{name}.parquet")
    schema = declared_schema(name)
    missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


class Tables(Mapping):
    """Lazy, typed access to the seller's tables; a mapping from table name to DataFrame.

    Entries can be replaced (``with_tables``) to run a job on windowed or altered inputs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in ALL_NAMES or self.folder is None:
                raise KeyError(name)
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __iter__(self):
        return iter(ALL_NAMES)

    def __len__(self) -> int:
        return len(ALL_NAMES)

    def with_tables(self, **replacements: DataFrame) -> "Tables":
        merged = dict(self._cache)
        merged.update(replacements)
        return Tables(self.spark, self.folder, merged)
