"""What moved between two archive runs, line by line, to explain profit already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.operators.detail import DETAIL_COLUMNS
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources import exports
from tallyline.sources.tables import Tables


def detail_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines that only one of two details holds, or that differ in any column (null equals null)."""
    figures = sorted(c for c in before.columns if c != "sub_trade_id")

    def packed(detail: DataFrame, name: str) -> DataFrame:
        return detail.select("sub_trade_id", F.struct(*figures).alias(name))

    both = packed(before, "b").join(packed(after, "a"), "sub_trade_id", "full")
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in figures)))
    return (
        both.filter(~F.col("b").eqNullSafe(F.col("a")))
        .withColumn("change", change)
        .select(
            "sub_trade_id",
            F.coalesce("a.order_date", "b.order_date").alias("order_date"),
            "change",
            F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.col("b.payable").alias("payable_before"),
            F.col("a.payable").alias("payable_after"),
            F.col("b.profit").alias("profit_before"),
            F.col("a.profit").alias("profit_after"),
        )
    )


def profit_changes(spark: SparkSession, data_dir: str, first_run: str = "2025-01-24",
                   second_run: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Changes between the details of two run dates; prices, listing settings and fake orders are today's for both."""
    if first_run >= second_run:
        raise ValueError(f"the first run date {first_run} must come before the second, {second_run}")
    tables = Tables(spark, data_dir)
    raw = {spec.name: tables[spec.name] for spec in schemas.EXPORTS}
    windowed = exports.source_windows(raw, schemas.PERIOD_START, [first_run, second_run])
    both = materialize(Pipeline(tables.with_tables(**windowed), runs=2).wide_detail.select(*DETAIL_COLUMNS, "run"), "run-details")
    return detail_changes(*[both.filter(F.col("run") == run).drop("run") for run in (0, 1)])
