"""Writing and reading back the tables jobs produce.

Stores are plain Parquet folders.  Partitioned tables are written with dynamic
partition overwrite, so a rerun replaces exactly the partitions it writes and a
job stopped midway is repaired by running it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Written and read alike, so that text with quotes or line breaks survives in CSV files.
OPTIONS = {"parquet": {"compression": "zstd"}, "csv": {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write (replace) a whole table."""
    df.write.mode("overwrite").options(**OPTIONS.get(fmt, {})).format(fmt).save(path)
    return path


def write_partitions(df: DataFrame, path: str, column: str, fmt: str = "parquet") -> str:
    """Replace only the partitions of ``column`` present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **OPTIONS.get(fmt, {}))
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in ``path``; none where it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(s.getPath().getName() for s in found)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; files that do not hold their types, such as CSV, need the ``schema``."""
    reader = spark.read.options(**OPTIONS.get(fmt, {})).format(fmt)
    return (reader.schema(schema) if schema else reader).load(path)
