"""Groups tied together by something they share: orders by parcels, buyers by addresses.

Both are connected components (``operators.graph``): each parcel or address links its
members to its smallest one, so the links never outnumber the rows, and the rounds
grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions import measures as m
from tallyline.operators.detail import fake_trade_set
from tallyline.operators.graph import groups_by_shared
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables


def parcel_edges(ledger: DataFrame) -> DataFrame:
    return ledger.filter(m.tracked()).select("trade_id", "tracking_no").distinct()


def parcel_groups_of(ledger: DataFrame) -> DataFrame:
    """Per order of a tracked line: its shipment group, with the group's orders and parcels."""
    trades, parcels = groups_by_shared(materialize(parcel_edges(ledger), "parcel-edges"), "trade_id", "tracking_no")
    trades = materialize(trades, "trade-groups")
    n_trades = trades.groupBy("group").agg(F.count("*").alias("group_trades"))
    n_parcels = parcels.groupBy("group").agg(F.count("*").alias("group_parcels"))
    sizes = n_trades.join(n_parcels, "group")
    return trades.join(sizes, "group").select("trade_id", F.col("group").alias("group_id"), "group_trades", "group_parcels")


def parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return parcel_groups_of(Pipeline(Tables(spark, data_dir)).ledger)


def buyer_rings_of(order_buyers: DataFrame, fake_trades: DataFrame) -> DataFrame:
    """Per buyer: the ring of buyers tied to it by shared addresses, and how many of the ring's orders are listed as fake.

    ``order_buyers`` (trade_id, buyer_id, address_id) may repeat rows.  An unknown address
    ties nobody, so a buyer without another at its addresses is a ring of one.
    """
    orders = materialize(order_buyers.filter("buyer_id is not null").distinct(), "order-buyers")
    homes = materialize(orders.filter("address_id is not null").select("buyer_id", "address_id").distinct(), "buyer-addresses")
    tied, addresses = groups_by_shared(homes, "buyer_id", "address_id")
    buyers = orders.select("buyer_id").distinct().join(tied, "buyer_id", "left")
    buyers = materialize(buyers.select("buyer_id", F.coalesce("group", "buyer_id").alias("ring_id")), "rings")

    n_buyers = buyers.groupBy("ring_id").agg(F.count("*").alias("ring_buyers"))
    n_addresses = addresses.groupBy(F.col("group").alias("ring_id")).agg(F.count("*").alias("ring_addresses"))
    listed = fake_trade_set(fake_trades).withColumn("_listed", F.lit(1))
    ring_orders = orders.filter("trade_id is not null").join(buyers, "buyer_id").select("ring_id", "trade_id").distinct()
    n_orders = (
        ring_orders.join(listed, "trade_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_orders"), F.count("_listed").alias("listed_orders"))
    )
    rings = n_buyers.join(n_addresses, "ring_id", "left").join(n_orders, "ring_id", "left")
    counts = ["ring_addresses", "ring_orders", "listed_orders"]
    return buyers.join(rings, "ring_id").fillna(0, counts).select("buyer_id", "ring_id", "ring_buyers", *counts)


def buyer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return buyer_rings_of(tables["order_buyers"], tables["fake_trades"])
