"""Statements and dashboards built on the ledger and detail.

Supplier statements by day with running balances, fee breakdowns, plan spend,
settlement chasing, parcel summaries and fast approximate counts.  All are
partial aggregates; the few windows are partitioned by a bounded key (one
factory's days) or run over a bounded table (a top-k list).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import measures as m
from tallyline.functions.measures import sum_money
from tallyline.operators.bills import dedupe_records

HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error, exact while a day holds few values


def factory_daily_payable(detail: DataFrame) -> DataFrame:
    rows = detail.filter(~F.col("is_fake") & F.col("factory").isNotNull())
    return rows.groupBy("factory", "order_date").agg(
        F.count("*").alias("lines"),
        F.sum("qty").cast("long").alias("qty"),
        sum_money(F.sum("payable")).alias("payable"),
    )


def cumulative_factory_payable(daily: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Each factory's running payable for every day from its first order day to the latest day of all ``lines``."""
    latest = (daily if lines is None else lines).agg(F.max("order_date")).scalar()
    spans = daily.groupBy("factory").agg(F.min("order_date").alias("_first"))
    spine = spans.select("factory", F.explode(F.sequence(F.col("_first"), latest)).alias("order_date"))
    days = spine.join(daily.select("factory", "order_date", "payable"), ["factory", "order_date"], "left")
    per_factory = Window.partitionBy("factory").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    day_payable = F.coalesce(F.col("payable"), F.lit(0).cast(schemas.SUM_MONEY))
    return days.select(
        "factory",
        "order_date",
        sum_money(day_payable).alias("day_payable"),
        sum_money(F.sum(day_payable).over(per_factory)).alias("running_payable"),
    )


def supplier_statement_by_month(detail: DataFrame) -> DataFrame:
    """Each factory's monthly statement: lines, quantity, lines still pending, payable, paid, refunds and running payable.

    The monthly aggregate is combined map-side before the shuffle, so a factory
    holding most lines costs no more than any other; the running total is a
    window over one factory's months (a few rows per factory).
    """
    rows = detail.filter(~F.col("is_fake") & F.col("factory").isNotNull())
    zero = F.lit(0).cast(schemas.SUM_MONEY)
    monthly = rows.groupBy("factory", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("lines"),
        F.sum("qty").cast("long").alias("qty"),
        F.count_if(F.col("pending")).alias("pending_lines"),
        F.coalesce(sum_money(F.sum("payable")), zero).alias("payable"),
        sum_money(F.sum("paid")).alias("paid"),
        sum_money(F.sum("refund")).alias("refund"),
    )
    per_factory = Window.partitionBy("factory").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_payable", sum_money(F.sum("payable").over(per_factory)))


FEE_COLUMNS = ["paid", "refund", "commission_fee", "credit_fee", "plan_fee", "insurance_fee", "promotion_fee", "payable", "profit"]


def fee_breakdown_by_listing(detail: DataFrame) -> DataFrame:
    rows = detail.filter(F.col("done") & ~F.col("is_fake"))
    zero = F.lit(0).cast(schemas.SUM_MONEY)
    return rows.groupBy("link_id").agg(
        F.count("*").alias("lines"),
        *[F.coalesce(sum_money(F.sum(c)), zero).alias(c) for c in FEE_COLUMNS],
    )


def plan_spend(marketing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per plan: distinct ledger sub-orders reached, plan fee, and those sub-orders' payments (once per plan)."""
    rows = dedupe_records(marketing, "bill_id").join(ledger.select("sub_trade_id", "paid"), "sub_trade_id")
    per_line = rows.groupBy("plan_id", "sub_trade_id").agg(
        sum_money(F.sum("plan_fee")).alias("fee"), F.first("paid").alias("paid")
    )
    return per_line.groupBy("plan_id").agg(
        F.count("*").alias("sub_orders"),
        F.coalesce(sum_money(F.sum("fee")), F.lit(0).cast(schemas.SUM_MONEY)).alias("fee"),
        sum_money(F.sum("paid")).alias("paid"),
    )


AGING_BUCKETS = [(7, "0-7"), (14, "8-14"), (30, "15-30"), (60, "31-60")]


def unsettled_aging(lines: DataFrame, as_of: str | dt.date = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Shipped genuine succeeded lines without settlement, bucketed by days since creation."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    rows = lines.filter(
        m.tracked() & F.col("settled").isNull() & (F.col("order_status") == schemas.STATUS_SUCCESS) & ~F.col("is_fake")
    )
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    bucket = F.lit("61+")
    for limit, name in reversed(AGING_BUCKETS):
        bucket = F.when(age <= limit, F.lit(name)).otherwise(bucket)
    return rows.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("lines"), sum_money(F.sum("paid")).alias("paid")
    )


def parcel_postage_summary(allocated: DataFrame) -> DataFrame:
    rows = allocated.filter(m.tracked())
    return rows.groupBy("tracking_no").agg(
        F.count("*").alias("lines"),
        F.count_distinct("trade_id").alias("trades"),
        F.count_if(F.col("alloc_postage") > 0).alias("charged"),
        F.coalesce(sum_money(F.sum("alloc_postage")), F.lit(0).cast(schemas.SUM_MONEY)).alias("postage"),
    )


def approx_daily_parcels(ledger: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per creation day: exact line count and HLL estimates of distinct parcels and orders.

    HLL sketches are mergeable, so a dashboard can store them per day and union
    them for any range without rereading lines.
    """
    parcel = F.when(m.tracked(), F.col("tracking_no"))
    return ledger.groupBy("order_date").agg(
        F.count("*").alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(parcel, lg_k)).alias("parcels"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("trade_id"), lg_k)).alias("trades"),
    )


def commission_rate_percentiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the commission rate per listing (rank error about n/accuracy)."""
    rows = ledger.filter(F.col("settled").isNotNull() & (F.col("paid") > 0)).withColumn(
        "rate", m.commission_rate_value()
    )
    pct = F.percentile_approx("rate", [0.5, 0.9], accuracy)
    return rows.groupBy("link_id").agg(F.count("*").alias("n"), pct.alias("_p")).select(
        "link_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90")
    )


def top_skus_by_profit(profit_by_sku: DataFrame, k: int = 20) -> DataFrame:
    """The k pairs with the largest and the k with the smallest profit; ties by link_id then sku."""
    def side(name: str, profit_order) -> DataFrame:
        order = [profit_order, F.col("link_id").asc(), F.col("sku").asc()]
        # Top-k per side: a distributed take-ordered; the ranking window then runs over k rows only.
        best = profit_by_sku.select("link_id", "sku", "profit", "total_lines").orderBy(*order).limit(k)
        return best.select(
            F.lit(name).alias("side"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "link_id",
            "sku",
            "profit",
            "total_lines",
        )

    return side("top", F.col("profit").desc()).unionByName(side("bottom", F.col("profit").asc()))


def settlement_lag_by_listing(ledger: DataFrame, settlements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Days from order to (last) settlement per listing: line count, mean, approximate median and 90th percentile."""
    last = dedupe_records(settlements, "settle_id").groupBy("sub_trade_id").agg(F.max("settle_time").alias("_settled_at"))
    lag = F.datediff(F.to_date("_settled_at"), F.col("order_date")).cast("double")
    rows = ledger.filter(F.col("settled").isNotNull()).join(last, "sub_trade_id").withColumn("lag_days", lag)
    pct = F.percentile_approx("lag_days", [0.5, 0.9], accuracy)
    return rows.groupBy("link_id").agg(
        F.count("*").alias("lines"), F.avg("lag_days").alias("mean_days"), pct.alias("_p")
    ).select("link_id", "lines", "mean_days", F.col("_p")[0].alias("p50_days"), F.col("_p")[1].alias("p90_days"))
