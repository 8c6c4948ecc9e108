"""Ingesting the eight raw exports into typed tables.

Each export is selected by its spec (a missing column fails the job, extra
columns are ignored), written whole as a typed Parquet table, and counted from
the written files.  An export that came back empty still yields its typed
table with no rows; one that was not delivered fails by name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyline import schemas
from tallyline.sources import exports, store


def ingest_export(spark: SparkSession, src: str, spec: schemas.ExportSpec, dest: str, fmt: str = "parquet") -> int:
    if not store.path_exists(spark, src):
        raise FileNotFoundError(f"export {spec.name} was not delivered: {src}")
    store.write_table(exports.read_export(spark, src, spec, fmt), dest)
    return store.read_table(spark, dest).count()


def ingest_folder(spark: SparkSession, folder: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Ingest ``folder/<source>.<fmt>`` for every export; one row per source with rows written."""
    written = []
    for spec in schemas.EXPORTS:
        src = os.path.join(folder, f"{spec.name}.{fmt}")
        written.append((spec.name, ingest_export(spark, src, spec, os.path.join(out, spec.name), fmt)))
    return spark.createDataFrame(written, "source string, rows_written bigint")
