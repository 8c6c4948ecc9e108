"""SKUs that are bought in one order, and how much more often than by chance."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.detail import choose_sku
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables

RULES = "antecedent array<string>, consequent string, orders bigint, confidence double, lift double"


def item_rules(lines: DataFrame, least_orders: int = 3, least_percent: float = 0.01) -> DataFrame:
    """Rules between the items (link_id|sku) of ``lines`` (trade_id, link_id, sku) that share an order.

    A set of items counts if at least ``least_orders`` orders and ``least_percent`` per cent of all orders hold
    it.  Each set gives a rule for every item in it: the others lead to that one.
    """
    items = lines.filter("link_id is not null and sku is not null").select("trade_id", F.concat_ws("|", "link_id", "sku").alias("item"))
    orders = materialize(items.groupBy("trade_id").agg(F.collect_set("item").alias("items")), "baskets")
    total = lines.select("trade_id").distinct().count()
    if not total:
        return lines.sparkSession.createDataFrame([], RULES)
    least = max(least_orders, math.ceil(total * least_percent / 100 - 1e-9))
    # The share is of the orders with items; half an order less, so that rounding cannot move the limit.
    mined = FPGrowth(minSupport=max(0.0, (least - 0.5) / max(orders.count(), 1)), minConfidence=0.0).fit(orders)
    sets = materialize(mined.freqItemsets.select(F.sort_array("items").alias("items"), "freq"), "item-sets")
    rules = sets.filter(F.size("items") > 1).select("items", F.col("freq").alias("orders"), F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    holding = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("before"))
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("alone"))
    confidence = F.col("orders") / F.col("before")
    return rules.join(holding, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence / (F.col("alone") / total)).alias("lift")
    )


def skus_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return item_rules(choose_sku(Pipeline(tables).ledger_with_fake().filter("not is_fake"), tables["link_config"]))
