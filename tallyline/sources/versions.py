"""Tables that readers see change all at once.

Every write of a table goes to a folder of its own.  Spark adds a success marker when, and only when, all of its
files are complete; readers take the newest folder that has one.  So during a rewrite, and after a stop at
any point of it, they go on seeing the version before.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.store import folder_names, path_exists

_VERSION = re.compile(r"version=(\d+)$")
COMPLETE = "_SUCCESS"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m[1]) for m in map(_VERSION.search, folder_names(spark, path)) if m)


def next_version(spark: SparkSession, path: str) -> int:
    return max(_versions(spark, path), default=0) + 1


def publish(df: DataFrame, path: str, number: int | None = None) -> None:
    """Write ``df`` as the newest version of the table at ``path``; fails if its ``number`` is taken by now."""
    df.write.parquet(os.path.join(path, f"version={number or next_version(df.sparkSession, path)}"), compression="zstd")


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None where there is none yet."""
    for version in reversed(_versions(spark, path)):
        folder = os.path.join(path, f"version={version}")
        if path_exists(spark, os.path.join(folder, COMPLETE)):
            return spark.read.parquet(folder)
    return None
