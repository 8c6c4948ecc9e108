"""Reducing refunds and the five bills to at most one row per sub-order.

Copies of a bill row are collapsed first with a map-side partial aggregate, so a
row exported many times never reaches one task whole; the per-line aggregates are
partial too, and their output is hash-partitioned on ``sub_trade_id``, the key the
ledger joins on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import sum_money


def dedupe_records(df: DataFrame, record_id: str) -> DataFrame:
    """Rows with the same record id are copies of one bill row: keep one (combined map-side)."""
    return df.dropDuplicates([record_id])


def successful_refunds(refunds: DataFrame) -> DataFrame:
    """Successful refund requests: one row per distinct (sub_trade_id, shipping_status, refund_status)."""
    ok = refunds.filter(
        (F.col("refund_status") == F.lit(schemas.REFUND_OK))
        & F.col("sub_trade_id").isNotNull()
        & F.col("shipping_status").isNotNull()
    )
    return ok.select("sub_trade_id", "shipping_status", "refund_status").distinct()


def settlement_by_line(settlements: DataFrame) -> DataFrame:
    """Per sub-order: summed settlement (null when every amount is null), settle ids and null amounts."""
    rows = dedupe_records(settlements, "settle_id")
    return rows.groupBy("sub_trade_id").agg(
        sum_money(F.sum("settled")).alias("settled"),
        F.count("settle_id").alias("rows"),
        F.count_if(F.col("settled").isNull()).alias("null_rows"),
    )


def credit_by_line(credit: DataFrame) -> DataFrame:
    """Per sub-order: summed credit fee (bill copies once) and the number of distinct bills."""
    rows = dedupe_records(credit, "bill_id")
    return rows.groupBy("sub_trade_id").agg(
        sum_money(F.sum("credit_fee")).alias("credit_fee"),
        F.count("*").alias("bills"),
    )


def marketing_by_line(marketing: DataFrame) -> DataFrame:
    """Per sub-order: sorted distinct plan names joined by '|', plan fee over all bill rows, plan count."""
    rows = dedupe_records(marketing, "bill_id")
    names = F.array_sort(F.collect_set("plan_name"))
    return rows.groupBy("sub_trade_id").agg(
        F.when(F.size(names) > 0, F.array_join(names, "|")).alias("plan_names"),
        sum_money(F.sum("plan_fee")).alias("plan_fee"),
        F.count_distinct("plan_id").alias("plans"),
    )
