"""What waits in the warehouse, and what left it although the buyer had asked for the money back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import sum_money
from tallyline.operators.reports import check_range
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables


def order_waits(detail: DataFrame, manifest: DataFrame) -> DataFrame:
    """(started, shipped) of each genuine order that the manifest holds or that still owes goods; shipped null if it has not left."""
    orders = detail.filter("not is_fake").groupBy("trade_id").agg(F.min("created_time").alias("started"), F.bool_or("pending").alias("owes"))
    sent = manifest.groupBy("trade_id").agg(F.min("shipped_time").alias("sent"))
    known = orders.join(sent, "trade_id", "left").filter("sent is not null or owes")
    return known.select("started", F.when(F.col("sent").isNotNull(), F.greatest("sent", "started")).alias("shipped"))


def backlog_by_day(waits: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders that started, shipped and were waiting at the end of each day, and how long the oldest had waited.

    Orders are first put together by the days they started and shipped on, so that only pairs of days are spread over
    the days between, not orders.
    """
    check_range(first, last)
    far = F.lit(last + dt.timedelta(days=1))
    spans = waits.groupBy(F.to_date("started").alias("start_day"), F.coalesce(F.to_date("shipped"), far).alias("ship_day")).agg(
        F.count("*").alias("orders"), F.min("started").alias("oldest")
    )
    spans = materialize(spans, "waiting-spans")
    days = waits.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    until = F.date_sub(F.least("ship_day", far), 1)
    open_days = spans.filter("start_day < ship_day").select("orders", "oldest", F.greatest("start_day", F.lit(first)).alias("a"), until.alias("b"))
    waiting = open_days.filter("a <= b").select("orders", "oldest", F.explode(F.sequence("a", "b")).alias("day")).groupBy("day").agg(
        F.sum("orders").alias("waiting"), F.min("oldest").alias("oldest")
    )
    ordered = spans.groupBy(F.col("start_day").alias("day")).agg(F.sum("orders").alias("ordered"))
    shipped = spans.groupBy(F.col("ship_day").alias("day")).agg(F.sum("orders").alias("shipped"))
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    return days.join(ordered, "day", "left").join(shipped, "day", "left").join(waiting, "day", "left").select(
        "day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ordered", "shipped", "waiting")],
        F.timestamp_diff("HOUR", F.col("oldest"), midnight).alias("oldest_hours"),
    )


def dispatch_backlog(spark: SparkSession, data_dir: str, first: str = schemas.PERIOD_START, last: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    tables = Tables(spark, data_dir)
    waits = order_waits(Pipeline(tables).wide_detail, tables["manifest"])
    return backlog_by_day(waits, dt.date.fromisoformat(first), dt.date.fromisoformat(last))


def sent_after_refund(detail: DataFrame, refunds: DataFrame, manifest: DataFrame) -> DataFrame:
    """Genuine lines whose parcel left after the request for the refund that was granted, with what the goods cost."""
    asked = refunds.filter(F.col("refund_status") == schemas.REFUND_OK).groupBy("sub_trade_id").agg(F.min("applied_time").alias("refund_time"))
    sent = manifest.filter("tracking_no <> ''").groupBy("trade_id", "tracking_no").agg(F.min("shipped_time").alias("shipped_time"))
    late = detail.filter("not is_fake").join(asked, "sub_trade_id").join(sent, ["trade_id", "tracking_no"]).filter("refund_time < shipped_time")
    return late.select(
        "sub_trade_id", "trade_id", "tracking_no", "factory", "refund_time", "shipped_time",
        F.timestamp_diff("HOUR", F.col("refund_time"), F.col("shipped_time")).alias("hours_between"),
        "paid", "refund", sum_money(F.col("cost") * F.col("qty")).alias("goods_cost"),
    )


def sent_despite_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return sent_after_refund(Pipeline(tables).wide_detail, tables["refunds"], tables["manifest"])
