"""Payable, profit and GMV reports by listing, SKU, factory and period.

Totals follow the bookkeeping rule of the archive: a period's payable total is
the rounded sum of per-SKU payables that were each rounded, and likewise for
profit.  ``sku_figures`` holds every day of a range and the range itself in one aggregate
of the detail (days x SKUs), from which the reports by SKU and all totals follow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import round2, sum_money



def _date(d: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def check_range(start, end) -> None:
    if start is not None and end is not None and _date(start) > _date(end):
        raise ValueError(f"start {start} is after end {end}")


def in_range(detail: DataFrame, start=None, end=None, col: str = "order_date") -> DataFrame:
    """Rows whose date lies in the inclusive range; an open side is unbounded."""
    check_range(start, end)
    if start is not None:
        detail = detail.filter(F.col(col) >= F.lit(_date(start)))
    if end is not None:
        detail = detail.filter(F.col(col) <= F.lit(_date(end)))
    return detail


def genuine(detail: DataFrame) -> DataFrame:
    return detail.filter(~F.col("is_fake"))


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(schemas.SUM_MONEY))


def payable_by_sku(detail: DataFrame, start=None, end=None) -> DataFrame:
    rows = genuine(in_range(detail, start, end)).filter(F.col("link_id").isNotNull() & F.col("sku").isNotNull())
    return rows.groupBy("link_id", "sku", "pending").agg(
        F.count("*").alias("lines"),
        round2(F.sum("payable")).alias("payable"),
        sum_money(F.sum("paid")).alias("paid"),
        sum_money(F.sum("refund")).alias("refund"),
    )


def payable_by_factory(detail: DataFrame, start=None, end=None) -> DataFrame:
    rows = genuine(in_range(detail, start, end)).filter(F.col("factory").isNotNull())
    return rows.groupBy("factory", "pending").agg(
        F.count("*").alias("lines"),
        sum_money(F.sum("payable")).alias("payable"),
        sum_money(F.sum("paid")).alias("paid"),
        sum_money(F.sum("refund")).alias("refund"),
    )


def payable_total(detail: DataFrame, start=None, end=None) -> DataFrame:
    return payable_by_sku(detail, start, end).agg(_z(round2(F.sum("payable"))).alias("payable_total"))


PROFIT_COLUMNS = [
    "total_lines",
    "real_lines",
    "done_lines",
    "profit",
    "high_refund_lines",
    "real_done_lines",
    "real_profit",
    "real_high_refund_lines",
]


def profit_aggregates() -> list[Column]:
    real = ~F.col("is_fake")
    done = F.col("done")
    high = F.col("high_refund") == 1
    return [
        F.count("*").alias("total_lines"),
        F.count_if(real).alias("real_lines"),
        F.count_if(done).alias("done_lines"),
        _z(round2(F.sum("profit"))).alias("profit"),
        F.count_if(high).alias("high_refund_lines"),
        F.count_if(real & done).alias("real_done_lines"),
        _z(sum_money(F.sum(F.when(real, F.col("profit"))))).alias("real_profit"),
        F.count_if(real & high).alias("real_high_refund_lines"),
    ]


def profit_by_sku(detail: DataFrame, start=None, end=None) -> DataFrame:
    return in_range(detail, start, end).groupBy("link_id", "sku").agg(*profit_aggregates())


def profit_total(detail: DataFrame, start=None, end=None) -> DataFrame:
    return profit_by_sku(detail, start, end).agg(_z(round2(F.sum("profit"))).alias("profit_total"))


def gmv_by_sku(detail: DataFrame, start=None, end=None) -> DataFrame:
    return genuine(in_range(detail, start, end)).groupBy("link_id", "sku").agg(
        F.count("*").alias("lines"),
        sum_money(F.sum("paid")).alias("gmv"),
        sum_money(F.sum("refund")).alias("refund"),
    )


def gmv_total(detail: DataFrame, start=None, end=None) -> DataFrame:
    return gmv_by_sku(detail, start, end).agg(
        _z(round2(F.sum("gmv"))).alias("gmv"), _z(round2(F.sum("refund"))).alias("refund")
    )


def ad_spend(ad_charges: DataFrame, start=None, end=None) -> DataFrame:
    """Rounded sum of debit charges (not deducted from profit), debit count, and recharges."""
    rows = in_range(ad_charges.withColumn("_d", F.to_date("charge_time")), start, end, "_d")
    debit = F.col("direction") == F.lit(schemas.AD_DEBIT)
    recharge = F.col("direction") == F.lit(schemas.AD_RECHARGE)
    return rows.agg(
        _z(round2(F.sum(F.when(debit, F.col("amount"))))).alias("ad_spend"),
        F.count_if(debit).alias("debits"),
        _z(sum_money(F.sum(F.when(recharge, F.col("amount"))))).alias("recharges"),
    )


def ad_spend_by_day(ad_charges: DataFrame) -> DataFrame:
    """(charge_date as text, charged): the debit charges of each day that has any."""
    debits = ad_charges.filter(F.col("direction") == F.lit(schemas.AD_DEBIT))
    return debits.groupBy(F.date_format("charge_time", "yyyy-MM-dd").alias("charge_date")).agg(sum_money(F.sum("amount")).alias("charged"))


# Display orders of the reports: (column, ascending).  The payable report shows pending goods first, then most lines.
REPORT_ORDER = {
    "payable_by_sku": [("pending", False), ("lines", False), ("link_id", False), ("sku", False)],
    "profit_by_sku": [("link_id", False), ("sku", False)],
    "gmv_by_sku": [("link_id", False), ("lines", False), ("sku", False)],
    "price_template": [("link_id", True), ("sku", True)],
}


def display_order(kind: str) -> list[Column]:
    """The keys that put a report into its display order."""
    return [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in REPORT_ORDER[kind]]


# ---------------------------------------------------------------------------
# Every day of a range and the range itself from one pass


def sku_figures(detail: DataFrame, start, end, whole: str = "all") -> DataFrame:
    """All that the reports by SKU hold, for each day of [start, end] and for the range, named ``whole``, as ``period``.

    One row per (period, link_id, sku) with the profit report's columns and, of genuine lines, those still owed
    (``owed_``) and all others (``other_``).  The detail is aggregated once for all of these reports.
    """
    check_range(start, end)
    sides = {"owed": ~F.col("is_fake") & F.col("pending"), "other": ~F.col("is_fake") & ~F.col("pending")}
    split = []
    for side, here in sides.items():
        split += [F.count_if(here).alias(f"{side}_lines"), round2(F.sum(F.when(here, F.col("payable")))).alias(f"{side}_payable")]
        split += [sum_money(F.sum(F.when(here, F.col(c)))).alias(f"{side}_{c}") for c in ("paid", "refund")]
    period = F.when(F.grouping("order_date") == 1, F.lit(whole)).otherwise(F.date_format("order_date", "yyyy-MM-dd"))
    keys = ["link_id", "sku"]
    return (
        in_range(detail, start, end)
        .groupingSets([["order_date", *keys], keys], "order_date", *keys)
        .agg(*profit_aggregates(), *split, period.alias("period"))
        .drop("order_date")
    )


def both_sides(name: str) -> Column:
    """A sum over all genuine lines of ``sku_figures``; null where neither side has one."""
    owed, other = F.col(f"owed_{name}"), F.col(f"other_{name}")
    return sum_money(F.coalesce(owed + other, owed, other))


def totals_of(figures: DataFrame, ad_charges: DataFrame, start, end, whole: str = "all") -> DataFrame:
    """One row per day of [start, end] (empty days as zeros) and one row for the range, from its ``sku_figures``."""
    s, e = _date(start), _date(end)
    none = F.lit(None).cast(schemas.SUM_MONEY)
    priced = F.col("link_id").isNotNull() & F.col("sku").isNotNull()
    parts = figures.select(
        "period",
        F.col("total_lines").alias("lines"),
        F.when(priced, both_sides("payable")).alias("payable_total"),
        F.col("profit").alias("profit_total"),
        both_sides("paid").alias("gmv"),
        both_sides("refund").alias("refund"),
    )
    days = F.transform(F.sequence(F.lit(s), F.lit(e)), lambda d: F.date_format(d, "yyyy-MM-dd"))
    spine = figures.sparkSession.range(1).select(
        F.explode(F.concat(days, F.array(F.lit(whole)))).alias("period"),
        F.lit(0).cast("long").alias("lines"),
        *[none.alias(c) for c in parts.columns[2:]],
    )
    totals = spine.unionByName(parts).groupBy("period").agg(
        F.sum("lines").alias("lines"), *[_z(round2(F.sum(c))).alias(c) for c in parts.columns[2:]]
    )
    spend = ad_spend(ad_charges, s, e).select(F.lit(whole).alias("period"), F.col("ad_spend").cast(schemas.SUM_MONEY))
    return totals.join(spend, "period", "left")


def period_totals(detail: DataFrame, ad_charges: DataFrame, start, end) -> DataFrame:
    """One row per day of [start, end] (empty days as zeros) and one row 'all' for the range."""
    return totals_of(sku_figures(detail, start, end), ad_charges, start, end)
