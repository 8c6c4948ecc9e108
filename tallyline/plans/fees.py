"""How much of the payment commission and fees take, for any range of days, from one summary a day.

A day's summary is a quantile sketch of its lines.  Sketches can be merged, so a range is answered from
its days without reading a line again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.measures import commission_fee
from tallyline.operators.reports import check_range
from tallyline.plans.pipeline import Pipeline
from tallyline.plans.ranges import DEFAULT_RANGES, range_days
from tallyline.session import fresh_store
from tallyline.sources import store
from tallyline.sources.tables import Tables

ACCURACY = 2_000  # values a sketch keeps at each level; ranks are then off by about 0.2% of all values
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def burden() -> Column:
    """Commission and all fees of a ledger line in per cent of what was paid."""
    fees = sum((F.coalesce(c, F.lit(0)) for c in ("credit_fee", "plan_fee", "insurance_fee", "promotion_fee")), commission_fee())
    return (100 * fees).cast("double") / F.col("paid").cast("double")


def store_daily_burdens(ledger: DataFrame, path: str) -> None:
    """Store one summary a day of the settled genuine lines of ``ledger`` (with is_fake) that were paid for."""
    lines = ledger.filter("not is_fake and settled is not null and paid > 0").select("order_date", burden().alias("burden"))
    sketch = F.expr(f"kll_sketch_agg_double(burden, {ACCURACY})").alias("sketch")
    store.write_table(lines.groupBy("order_date").agg(F.count("*").alias("lines"), sketch), path)


def burden_percentiles(spark: SparkSession, path: str, ranges: list[tuple]) -> DataFrame:
    """Lines and percentiles of each range (start, end) from the stored summaries alone; null percentiles without lines."""
    for start, end in ranges:
        check_range(start, end)
    daily = store.read_table(spark, path).withColumn("period", F.date_format("order_date", "yyyy-MM-dd"))
    merged = range_days(spark, ranges).join(daily, "period", "left").groupBy("start_date", "end_date").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.expr("kll_merge_agg_double(sketch)").alias("sketch")
    )
    # A merge of nothing is a sketch without values, which has no percentiles.
    values = F.when(F.col("lines") > 0, F.expr(f"kll_sketch_get_quantile_double(sketch, array({', '.join(f'{q}D' for q in SHARES.values())}))"))
    return merged.withColumn("_q", values).select("start_date", "end_date", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(SHARES)])


def fee_burden_percentiles(spark: SparkSession, data_dir: str, ranges: list[tuple] = DEFAULT_RANGES) -> DataFrame:
    path = os.path.join(fresh_store(spark, "fee_burden"), "daily")
    store_daily_burdens(Pipeline(Tables(spark, data_dir)).ledger_with_fake(), path)
    return burden_percentiles(spark, path, ranges)
