"""What higher factory costs would have done to each SKU's profit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions import rules
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables

# Profit per SKU of done genuine lines as it is, and by the same rules with every cost raised.
COST_RISE = """
WITH lines AS (
  SELECT *, CAST(round(cost * (100 + :rise) * 0.01BD, 2) AS decimal(18,2)) AS raised,
    coalesce(credit_fee, 0) + coalesce(plan_fee, 0) + coalesce(insurance_fee, 0) + coalesce(promotion_fee, 0) AS fees
  FROM {detail} WHERE done AND NOT is_fake AND cost IS NOT NULL
),
changed AS (
  SELECT *, line_profit(done, is_fake, settled, paid, refund, fees, factory_payable(
    raised, qty, alloc_postage, paid, refund, tracking_no, is_fake, refund_status, shipping_status)) AS profit_then
  FROM lines
)
SELECT link_id, sku, min(factory) AS factory, count(*) AS lines, CAST(sum(profit) AS decimal(28,2)) AS profit,
  CAST(sum(profit_then) AS decimal(28,2)) AS profit_after, sum(profit) >= 0 AND sum(profit_then) < 0 AS turns_to_loss
FROM changed GROUP BY link_id, sku
"""


def cost_rise_impact(spark: SparkSession, data_dir: str, percent: str = "10") -> DataFrame:
    """Each SKU's profit before and after a rise of all its costs by ``percent``, rounded half up to cents."""
    rules.register(spark)
    detail = Pipeline(Tables(spark, data_dir)).wide_detail
    return spark.sql(COST_RISE, args={"rise": Decimal(percent)}, detail=detail)
