"""Session helpers: where jobs keep their stores and checkpoints.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting (a test or a laptop run) gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.tallyline.store.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; created only for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and stores"
        )
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def store_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: ``spark.tallyline.store.dir`` or the checkpoint folder."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "tallyline-store")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the store root for one run of job ``name``."""
    return os.path.join(store_root(spark), name, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) like ``checkpoint()``, but the stored table is columnar:
    later reads prune columns and push filters down to it.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Settings every job relies on: adaptive execution with skew splitting and a fixed zone."""
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
