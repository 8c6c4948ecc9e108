"""Buyers over time: who comes back, and what they bring in after refunds and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.measures import sum_money
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables


def buyer_cohorts_of(detail: DataFrame, order_buyers: DataFrame) -> DataFrame:
    """Buyers, orders, sales, refunds and profit by month of first purchase and months since then.

    Counts the genuine lines of ``detail`` (with the ledger's paid and refund) whose order has a
    known buyer.  The lines are first reduced to one row per order and month.
    """
    buyers = order_buyers.filter("buyer_id is not null").select("trade_id", "buyer_id").distinct()
    orders = (
        detail.filter("not is_fake")
        .groupBy("trade_id", F.trunc("order_date", "month").alias("month"))
        .agg(*(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("paid", "refund", "profit")))
        .join(buyers, "trade_id")
    )
    orders = materialize(orders, "buyer-orders")
    cohorts = orders.groupBy("buyer_id").agg(F.min("month").alias("first_month"))
    return (
        orders.join(cohorts, "buyer_id")
        .groupBy(
            F.date_format("first_month", "yyyy-MM").alias("cohort"),
            F.months_between("month", "first_month").cast("int").alias("months_later"),
        )
        .agg(
            F.count_distinct("buyer_id").alias("buyers"),
            F.count_distinct("trade_id").alias("orders"),
            sum_money(F.sum("paid")).alias("gmv"),
            sum_money(F.sum("refund")).alias("refund"),
            sum_money(F.sum("profit")).alias("profit"),
        )
    )


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return buyer_cohorts_of(Pipeline(tables).wide_detail, tables["order_buyers"])
