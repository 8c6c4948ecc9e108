"""Payable and profit of every ledger line, kept current while orders, refunds and bills arrive.

One streaming query reads all seven exports.  Each batch of rows is first added to the
intake store.  Then only what it can have changed is worked out again, by the rules of the batch run:

* a bill or refund changes its own line;
* an order row changes its line, whether its parent order balances, and so all lines of that order;
* any of these lines can move the postage of the others in its parcel.

The lines found this way are recomputed from their stored rows and written as their newest
version.  A line that no longer belongs in the ledger gets a version that says so, and can come
back later.  As every result follows from all rows stored so far, it does not matter in what
order they came, how they were cut into batches, or how often one was delivered.

Both stores are written by batch, and a batch that runs again after a stop replaces what it
had written, so a restarted query goes on as if it had never stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources import store
from tallyline.sources.tables import Tables
from tallyline.streaming import jobs

SOURCES = ("order_lines", "refunds", "settlements", "marketing", "insurance", "promotion", "credit")
RESULT = "sub_trade_id string, order_date date, payable decimal(28,2), done boolean, profit decimal(28,2)"


def arriving_rows(streams: dict[str, DataFrame]) -> DataFrame:
    """All exports as one stream, so that a batch is stored and worked out as a whole; ``source`` names the export."""
    named = [streams[name].withColumn("source", F.lit(name)) for name in SOURCES]
    rows = named[0]
    for more in named[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows


class LiveProfit:
    """The stores of one running job: ``intake`` (every row that arrived) and ``lines`` (versions of results)."""

    def __init__(self, fixed: Tables, out: str):
        self.fixed = fixed  # prices, listing settings and fake orders, which do not arrive as streams
        self.spark = fixed.spark
        self.intake = os.path.join(out, "intake")
        self.lines = os.path.join(out, "lines")
        self.checkpoint = os.path.join(out, "checkpoint")

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's rows, then revise the lines that they bear on; running it again changes nothing."""
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "batch_id").parquet(self.intake)
        self.revise(batch_id)

    def arrived(self, source: str) -> DataFrame:
        """Every stored row of an export, with the batch it came in."""
        columns = schemas.SPEC_BY_NAME[source].columns
        return self.spark.read.parquet(self.intake).filter(F.col("source") == source).select(*columns, "batch_id")

    def affected(self, batch_id: int) -> DataFrame:
        """The sub-orders whose results the batch's rows can change."""
        stored = self.spark.read.parquet(self.intake)
        named = stored.filter((F.col("batch_id") == batch_id) & F.col("sub_trade_id").isNotNull()).select("sub_trade_id").distinct()
        orders = self.arrived("order_lines").select("sub_trade_id", "trade_id", "tracking_no")
        parents = orders.join(named, "sub_trade_id", "semi").select("trade_id").distinct()
        family = materialize(orders.join(parents, "trade_id", "semi"), "family")
        parcels = family.filter("tracking_no <> ''").select("tracking_no").distinct()
        beside = orders.join(parcels, "tracking_no", "semi")
        return materialize(family.union(beside.select(family.columns)).select("sub_trade_id").distinct(), "affected")

    def inputs_of(self, lines: DataFrame) -> Tables:
        """The stored rows that the results of ``lines`` follow from: their bills, refunds and whole parent orders."""
        orders = self.arrived("order_lines").drop("batch_id")
        parents = orders.join(lines, "sub_trade_id", "semi").select("trade_id").distinct()
        inputs = {name: self.arrived(name).drop("batch_id").join(lines, "sub_trade_id", "semi") for name in SOURCES[1:]}
        return self.fixed.with_tables(order_lines=orders.join(parents, "trade_id", "semi"), **inputs)

    def revise(self, batch_id: int) -> None:
        """Write the newest version of every line that the batch can have changed."""
        lines = self.affected(batch_id)
        detail = Pipeline(self.inputs_of(lines)).wide_detail.select("sub_trade_id", "order_date", "payable", "done", "profit")
        revised = lines.join(detail.withColumn("in_ledger", F.lit(True)), "sub_trade_id", "left")
        revised = revised.withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False))).withColumn("batch_id", F.lit(batch_id).cast("long"))
        store.write_partitions(revised, self.lines, "batch_id")

    def run(self, streams: dict[str, DataFrame]) -> None:
        """Take in everything available now, going on where an earlier run ended."""
        query = (
            arriving_rows(streams).writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.take_batch).trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        """The newest version of each line that belongs in the ledger."""
        if not store.path_exists(self.spark, self.lines):
            return self.spark.createDataFrame([], RESULT)
        values = ["order_date", "payable", "done", "profit", "in_ledger"]
        latest = jobs.latest_rows(self.spark, self.lines, ["sub_trade_id"])
        return latest.select("sub_trade_id", *values).filter("in_ledger").drop("in_ledger")


def live_profit(spark: SparkSession, data_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in the exports in ``data_dir`` as streams and return the stored results; ``out`` lets a later call go on."""
    job = LiveProfit(Tables(spark, data_dir), out or jobs.fresh_store(spark, "live_profit"))
    paths = {name: os.path.join(data_dir, f"{name}.parquet") for name in SOURCES}
    job.run({name: jobs.read_stream(spark, path, schemas.SPEC_BY_NAME[name], files_per_batch) for name, path in paths.items()})
    return job.current()
