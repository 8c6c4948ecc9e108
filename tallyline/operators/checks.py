"""Data-quality checks.  Each returns its violating rows; a strict run fails on any.

The checks mirror what the ledger relies on: no nulls in needed columns, at
most one row per sub-order in single-row sources, balanced money, and SKU and
time texts that can be parsed.  The ledger applies the same rules fused into
its own plan (``ledger.build_ledger``) to quarantine flagged sub-orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import sku as sku_fn
from tallyline.functions import times
from tallyline.functions.measures import sum_money
from tallyline.operators.bills import dedupe_records, successful_refunds


def _tol() -> Column:
    return F.lit(schemas.TOLERANCE).cast("decimal(10,4)")


# Columns the ledger needs, per source.
NOT_NULL_COLUMNS = {
    "settlements": ["sub_trade_id", "settled"],
    "marketing": ["sub_trade_id", "plan_id", "plan_name", "plan_fee"],
    "insurance": ["sub_trade_id", "category", "insurance_fee"],
    "promotion": ["sub_trade_id", "promotion_rate", "promotion_fee"],
    "credit": ["sub_trade_id", "credit_fee"],
    "order_lines": ["sub_trade_id", "trade_id", "paid", "order_status", "qty", "sku_raw", "link_id", "created_time"],
}

RECORD_ID = {
    "settlements": "settle_id",
    "marketing": "bill_id",
    "insurance": "bill_id",
    "promotion": "bill_id",
    "credit": "bill_id",
    "refunds": "refund_id",
    "order_lines": "sub_trade_id",
}


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def distinct_orders(order_lines: DataFrame) -> DataFrame:
    """Exact repeated export rows count once (combined map-side before the shuffle)."""
    return order_lines.distinct()


def paid_lines(order_lines: DataFrame) -> DataFrame:
    """Distinct paid order rows with refund null as 0 and tracking null as ''."""
    return (
        distinct_orders(order_lines)
        .filter(F.col("payment_id").isNotNull())
        .withColumn("refund", F.coalesce(F.col("refund"), F.lit(0).cast(schemas.MONEY)))
        .withColumn("tracking_no", F.coalesce(F.col("tracking_no"), F.lit("")))
    )


def _nulls(df: DataFrame, source: str, cols: list[str], record_id: str) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return df.filter(any_null).select(
        F.lit(source).alias("source"),
        F.col(record_id).cast("string").alias("record_id"),
        F.col("sub_trade_id"),
        F.explode(names).alias("column_name"),
    )


def not_null_rows(tables) -> DataFrame:
    """Every null in a needed column: (source, record_id, column_name, sub_trade_id)."""
    parts = [_nulls(paid_lines(tables["order_lines"]), "order_lines", NOT_NULL_COLUMNS["order_lines"], "sub_trade_id")]
    for name in ("settlements", "marketing", "insurance", "promotion", "credit"):
        rid = RECORD_ID[name]
        parts.append(_nulls(dedupe_records(tables[name], rid), name, NOT_NULL_COLUMNS[name], rid))
    return union_all(parts).distinct()


def check_not_null(tables) -> DataFrame:
    return not_null_rows(tables).select("source", "record_id", "column_name").distinct()


def _dupes(df: DataFrame, source: str) -> DataFrame:
    return (
        df.filter(F.col("sub_trade_id").isNotNull())
        .groupBy("sub_trade_id")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit(source).alias("source"), "sub_trade_id", "n")
    )


def check_unique(tables) -> DataFrame:
    """Sub-orders with more than one row where the ledger needs at most one."""
    parts = [_dupes(distinct_orders(tables["order_lines"]), "order_lines")]
    for name in ("insurance", "promotion", "credit"):
        parts.append(_dupes(dedupe_records(tables[name], "bill_id"), name))
    parts.append(_dupes(successful_refunds(tables["refunds"]), "refunds"))
    return union_all(parts)


def check_line_balance(order_lines: DataFrame) -> DataFrame:
    """Rows whose goods fee plus buyer postage is not the total fee (a null operand fails)."""
    ok = F.abs(F.col("goods_fee") + F.col("buyer_postage") - F.col("total_fee")) < _tol()
    return (
        distinct_orders(order_lines)
        .filter(~F.coalesce(ok, F.lit(False)))
        .select("sub_trade_id", "trade_id", "goods_fee", "buyer_postage", "total_fee")
        .distinct()
    )


def check_order_balance(order_lines: DataFrame) -> DataFrame:
    """Parents whose mean repeated order payment differs from the sum of their line payments."""
    return unbalanced_parents(distinct_orders(order_lines))


def unbalanced_parents(orders: DataFrame, *within: str) -> DataFrame:
    """``check_order_balance`` on rows that are already distinct; apart for each value of the columns ``within``."""
    sums = orders.groupBy("trade_id", *within).agg(
        F.avg("order_paid").cast("decimal(22,6)").alias("order_paid_mean"),
        sum_money(F.sum("paid")).alias("lines_paid"),
    )
    ok = F.abs(F.col("order_paid_mean") - F.col("lines_paid")) < _tol()
    return sums.filter(~F.coalesce(ok, F.lit(False)))


def check_parseable(order_lines: DataFrame) -> DataFrame:
    """Rows whose SKU text or creation time cannot be parsed, with the offending text."""
    rows = distinct_orders(order_lines).select("sub_trade_id", "sku_raw", "created_time")
    bad_sku = ~sku_fn.sku_parse_ok(F.col("sku_raw"))
    bad_time = ~times.created_ok(F.col("created_time"))
    reasons = F.filter(
        F.array(
            F.when(bad_sku, F.struct(F.lit("sku").alias("reason"), F.col("sku_raw").alias("value"))),
            F.when(bad_time, F.struct(F.lit("time").alias("reason"), F.col("created_time").alias("value"))),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        rows.filter(bad_sku | bad_time)
        .select("sub_trade_id", F.explode(reasons).alias("r"))
        .select("sub_trade_id", "r.reason", "r.value")
        .distinct()
    )


def check_price_coverage(lines_with_sku: DataFrame, prices: DataFrame) -> DataFrame:
    """(link_id, sku) pairs sold on ledger lines without a price row, with line counts."""
    missing = lines_with_sku.join(prices.select("link_id", "sku"), ["link_id", "sku"], "left_anti")
    return missing.groupBy("link_id", "sku").agg(F.count("*").alias("lines"))


def check_trade_state(detail: DataFrame) -> DataFrame:
    """Detail lines both done and pending, which must never happen."""
    return detail.filter(F.col("done") & F.col("pending")).select("sub_trade_id", "trade_id", "order_status", "settled")


def orphan_bills(tables) -> DataFrame:
    """Per source: bill, settlement and refund records for sub-orders the order export lacks."""
    known = tables["order_lines"].select("sub_trade_id").filter(F.col("sub_trade_id").isNotNull()).distinct()
    parts = []
    for name, amount in schemas.BILL_AMOUNT.items():
        rid = RECORD_ID[name]
        parts.append(
            dedupe_records(tables[name], rid).select(
                F.lit(name).alias("source"),
                F.col(rid).alias("record_id"),
                "sub_trade_id",
                F.col(amount).cast(schemas.MONEY).alias("amount"),
            )
        )
    orphans = union_all(parts).join(known, "sub_trade_id", "left_anti")
    per_source = orphans.groupBy("source").agg(
        F.count_distinct("record_id").alias("records"), sum_money(F.sum("amount")).alias("amount")
    )
    spine = tables["order_lines"].sparkSession.createDataFrame([(s,) for s in schemas.BILL_AMOUNT], "source string")
    return spine.join(per_source, "source", "left").select(
        "source",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("amount"), F.lit(0)).cast(schemas.SUM_MONEY).alias("amount"),
    )


UNICODE_TRIM = r"(?U)^\s+|\s+$"


def unicode_trim(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, U+3000, line breaks)."""
    return F.regexp_replace(c, UNICODE_TRIM, "")


def plan_name_variants(marketing: DataFrame) -> DataFrame:
    """Plans whose id appears with more than one name text."""
    named = marketing.filter(F.col("plan_name").isNotNull())
    return (
        named.groupBy("plan_id")
        .agg(
            F.count_distinct("plan_name").alias("names"),
            F.count_distinct(unicode_trim(F.col("plan_name"))).alias("trimmed_names"),
        )
        .filter(F.col("names") >= 2)
    )
