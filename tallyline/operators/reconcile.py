"""Shipment reconciliation: matching the stored detail against the shipping tool's manifest.

The manifest lists parent orders the warehouse shipped.  Matching is a semi
join on ``trade_id`` (repeated manifest rows cannot repeat lines) and the
missing list an anti join the other way.  Postage is not reallocated after
matching: payables are the detail's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.measures import round2, sum_money
from tallyline.schemas import SUM_MONEY

# Display labels of the shipment view, in output order: our column -> label.
SHIPMENT_LABELS = [
    ("sub_trade_id", "子订单编号"),
    ("trade_id", "订单编号"),
    ("order_status", "订单状态"),
    ("qty", "数量"),
    ("sku", "Sku名字"),
    ("link_id", "链接Id"),
    ("created_time", "订单创建时间"),
    ("tracking_no", "快递号"),
    ("shipping_status", "退款单发货状态"),
    ("refund_status", "退款状态"),
    ("is_fake", "是否刷单"),
    ("payable", "货款"),
    ("factory", "厂家名"),
]


def manifest_trade_set(manifest: DataFrame) -> DataFrame:
    """Distinct manifest parent orders with the number of distinct tracking numbers shown for each."""
    return manifest.groupBy("trade_id").agg(F.count_distinct("tracking_no").alias("shipments"))


def shipped_lines(detail: DataFrame, manifest: DataFrame) -> DataFrame:
    """Detail lines whose parent order is in the manifest."""
    ids = manifest.select("trade_id").distinct()
    return detail.join(ids, "trade_id", "left_semi")


def missing_shipments(manifest: DataFrame, detail: DataFrame) -> DataFrame:
    """Manifest orders the detail does not contain, with how many manifest rows carry each."""
    counts = manifest.groupBy("trade_id").agg(F.count("*").alias("rows"))
    return counts.join(detail.select("trade_id").distinct(), "trade_id", "left_anti")


def shipment_view(lines: DataFrame) -> DataFrame:
    """The matched lines under the shipping team's display labels."""
    return lines.select(*[F.col(c).alias(label) for c, label in SHIPMENT_LABELS])


def shipped_total(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count("*").alias("lines"),
        F.coalesce(round2(F.sum("payable")), F.lit(0).cast(SUM_MONEY)).alias("payable"),
    )


def shipped_by_factory(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("factory").isNotNull()).groupBy("factory").agg(sum_money(F.sum("payable")).alias("payable"))


def shipment_reconciliation(lines: DataFrame) -> DataFrame:
    """Per factory (null as ''): line count and unrounded payable; plus a total row with factory null."""
    per_factory = lines.groupBy(F.coalesce(F.col("factory"), F.lit("")).alias("factory")).agg(
        F.count("*").alias("lines"), sum_money(F.sum("payable")).alias("payable")
    )
    total = shipped_total(lines).select(F.lit(None).cast("string").alias("factory"), "lines", "payable")
    return per_factory.unionByName(total)
