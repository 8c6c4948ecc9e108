"""Structured Streaming jobs that keep per-line totals current as bill rows arrive.

Every job follows one pattern:

* the source is read as a file stream (any number of files, any arrival order);
* repeats are removed with stateful ``dropDuplicates`` on the record id, with no
  watermark, so a copy delivered weeks later, or again after a restart, counts once
  and no row is ever dropped as late;
* a stateful aggregate runs in update mode, so each micro-batch emits only the
  keys it changed;
* ``foreachBatch`` writes those rows into the stored table's ``batch_id``
  partition with dynamic overwrite, so a replayed batch after a restart rewrites
  the same partition instead of appending twice;
* readers see the merged table: for every key, the row of its latest batch.

State and progress live in the checkpoint folder given to the job, under the
shared checkpoint root, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyline import schemas
from tallyline.functions.measures import sum_money
from tallyline.session import fresh_store
from tallyline.sources import store
from tallyline.sources.exports import select_spec


def read_stream(spark: SparkSession, path: str, spec: schemas.ExportSpec, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one export: ``path`` is a folder of Parquet files or a single Parquet file."""
    one_file = path.endswith(".parquet") and not store.is_folder(spark, path)
    folder, pattern = os.path.split(path) if one_file else (path, "*.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return select_spec(reader.parquet(folder), spec)


def upsert_sink(table_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: the batch's changed rows into partition ``batch_id``, idempotent on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.write_partitions(rows, table_path, "batch_id")

    return write


def stored_rows(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """The rows of all batches; with ``schema`` (that of the stream) also where no row has been stored yet."""
    if schema is None:
        return spark.read.parquet(table_path)
    whole = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not store.path_exists(spark, table_path):
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).parquet(table_path)


def latest_rows(spark: SparkSession, table_path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The merged view of an upserted table: per key, the row written by its latest batch."""
    stored = stored_rows(spark, table_path, schema)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start(df: DataFrame, table_path: str, checkpoint: str, output_mode: str = "update",
          available_now: bool = True) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_sink(table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run(df: DataFrame, table_path: str, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, then stop."""
    query = start(df, table_path, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- the streaming computations --------------------------------------------------------------


def settlement_totals(settlements: DataFrame) -> DataFrame:
    rows = settlements.dropDuplicates(["settle_id"])
    return rows.groupBy("sub_trade_id").agg(
        sum_money(F.sum("settled")).alias("settled"),
        F.count("*").alias("rows"),
        F.count_if(F.col("settled").isNull()).alias("null_rows"),
    )


FEE_SOURCES = {
    "marketing": "plan_fee",
    "insurance": "insurance_fee",
    "promotion": "promotion_fee",
    "credit": "credit_fee",
}


def fee_totals(streams: dict[str, DataFrame]) -> DataFrame:
    parts = [
        streams[name].select(
            F.lit(name).alias("source"),
            "bill_id",
            "sub_trade_id",
            F.col(amount).cast(schemas.MONEY).alias("amount"),
        )
        for name, amount in FEE_SOURCES.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.dropDuplicates(["source", "bill_id"])

    def fee(name: str) -> Column:
        return sum_money(F.sum(F.when(F.col("source") == name, F.col("amount")))).alias(FEE_SOURCES[name])

    return rows.groupBy("sub_trade_id").agg(*[fee(n) for n in FEE_SOURCES], F.count("*").alias("bills"))


def paid_intake(order_lines: DataFrame) -> DataFrame:
    """Distinct paid export rows, whole (identical rows once, across batches and restarts)."""
    return order_lines.filter(F.col("payment_id").isNotNull()).dropDuplicates(order_lines.columns)


def refund_state(refunds: DataFrame) -> DataFrame:
    ok = refunds.filter(
        (F.col("refund_status") == F.lit(schemas.REFUND_OK))
        & F.col("sub_trade_id").isNotNull()
        & F.col("shipping_status").isNotNull()
    )
    return ok.dropDuplicates(["sub_trade_id", "shipping_status"]).select("sub_trade_id", "shipping_status", "refund_status")


def ad_debits_daily(ad_charges: DataFrame) -> DataFrame:
    debits = ad_charges.dropDuplicates(["charge_id"]).filter(F.col("direction") == F.lit(schemas.AD_DEBIT))
    day = F.window(F.col("charge_time"), "1 day")
    return debits.groupBy(day.alias("w")).agg(
        F.count("*").alias("debits"),
        F.coalesce(sum_money(F.sum("amount")), F.lit(0).cast(schemas.SUM_MONEY)).alias("spend"),
    ).select(F.to_date(F.col("w.start")).alias("charge_date"), "debits", "spend")


# --- jobs: run over a folder of tables and return the stored result --------------------------------


def _paths(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    """Table and checkpoint of a job: in ``out``, where a later call goes on, or in a new store."""
    root = out or fresh_store(spark, name)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def _table(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def settlement_stream_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "settlement_stream_totals", out)
    totals = settlement_totals(read_stream(spark, _table(data_dir, "settlements"), schemas.SETTLEMENTS))
    run(totals, table, ck)
    return latest_rows(spark, table, ["sub_trade_id"], totals.schema)


def fee_stream_totals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "fee_stream_totals", out)
    streams = {n: read_stream(spark, _table(data_dir, n), schemas.SPEC_BY_NAME[n]) for n in FEE_SOURCES}
    totals = fee_totals(streams)
    run(totals, table, ck)
    return latest_rows(spark, table, ["sub_trade_id"], totals.schema)


def order_stream_intake(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "order_stream_intake", out)
    paid = paid_intake(read_stream(spark, _table(data_dir, "order_lines"), schemas.ORDER_LINES))
    run(paid, table, ck, "append")
    return intake_view(spark, table, paid.schema)


def intake_view(spark: SparkSession, table_path: str, schema: StructType | None = None) -> DataFrame:
    """Stored paid lines with ``conflicted``: the sub-order has more than one distinct paid row.

    Whole export rows are stored, so two re-exports that differ only in columns
    not shown here still count as two rows.
    """
    rows = stored_rows(spark, table_path, schema).drop("batch_id").distinct()
    counts = rows.groupBy("sub_trade_id").agg((F.count("*") > 1).alias("conflicted"))
    return rows.join(counts, "sub_trade_id").select(
        "sub_trade_id",
        "trade_id",
        "paid",
        F.coalesce(F.col("refund"), F.lit(0).cast(schemas.MONEY)).alias("refund"),
        "order_status",
        F.coalesce(F.col("tracking_no"), F.lit("")).alias("tracking_no"),
        "created_time",
        "conflicted",
    )


def refund_stream_state(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "refund_stream_state", out)
    state = refund_state(read_stream(spark, _table(data_dir, "refunds"), schemas.REFUNDS))
    run(state, table, ck, "append")
    return stored_rows(spark, table, state.schema).drop("batch_id").distinct()


def ad_spend_stream_daily(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    table, ck = _paths(spark, "ad_spend_stream_daily", out)
    daily = ad_debits_daily(read_stream(spark, _table(data_dir, "ad_charges"), schemas.AD_CHARGES))
    run(daily, table, ck)
    return latest_rows(spark, table, ["charge_date"], daily.schema)
