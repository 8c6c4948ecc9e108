"""Month-end closings: the books as they stood on each closing date, kept to see how profit still moves.

All closings of a run are worked out together, from one shuffle of the sources, and become visible together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import sum_money
from tallyline.plans.pipeline import Pipeline
from tallyline.session import fresh_store
from tallyline.sources import exports
from tallyline.sources.archive import Archive
from tallyline.sources.tables import Tables

MONTH_ENDS = ["2024-10-31", "2024-11-30", "2024-12-31", "2025-01-31", "2025-02-28", "2025-03-31", "2025-04-30"]


def _days(closings: list[str]) -> list[dt.date]:
    return sorted({dt.date.fromisoformat(closing) for closing in closings})


def close_books(tables: Tables, out: str, closings: list[str], prices: DataFrame | None = None) -> None:
    """Store the detail over the sources as runs on the closing dates see them; each closing is replaced as a whole."""
    days = [day.isoformat() for day in _days(closings)]
    if not days:
        return
    windowed = exports.source_windows({spec.name: tables[spec.name] for spec in schemas.EXPORTS}, schemas.PERIOD_START, days)
    detail = Pipeline(tables.with_tables(**windowed), prices=prices, runs=len(days)).wide_detail
    archive = Archive(tables.spark, out)
    closing = F.array(*[F.lit(day).cast("date") for day in days])[F.col("run")]
    archive.write(detail.withColumn("closing", closing).drop("run"), "closings", "closing", days)
    archive.commit()


def closed_books(spark: SparkSession, out: str, closing: str | None = None) -> DataFrame:
    """The stored detail of one closing, or of all, told apart by ``closing``."""
    detail = Archive(spark, out).read("closings")
    return detail if closing is None else detail.filter(F.col("closing") == dt.date.fromisoformat(closing))


def compare_closings(spark: SparkSession, out: str, closings: list[str]) -> DataFrame:
    """Lines, payable and profit of each order month at each complete closing, and the change since the closing before."""
    archive, days = Archive(spark, out), _days(closings)
    if "closings" not in archive or not days:
        return spark.createDataFrame([], "closing date, order_month string, lines long, done_lines long, payable decimal(28,2), profit decimal(28,2), profit_change decimal(28,2)")
    place = F.array_position(F.array(*[F.lit(day) for day in days]), F.col("closing"))
    lines = archive.read("closings").filter(F.col("closing").isin(days)).withColumn("_place", place)
    zero = F.lit(0).cast(schemas.SUM_MONEY)
    months = lines.groupBy("closing", "_place", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count("*").alias("lines"), F.count_if("done").alias("done_lines"),
        *[F.coalesce(sum_money(F.sum(c)), zero).alias(c) for c in ("payable", "profit")],
    )
    before = Window.partitionBy("order_month").orderBy("_place")
    follows = F.lag("_place").over(before) == F.col("_place") - 1
    change = F.when(follows, sum_money(F.col("profit") - F.lag("profit").over(before)))
    return months.withColumn("profit_change", change).drop("_place")


def month_end_closings(spark: SparkSession, data_dir: str, closings: list[str] = MONTH_ENDS) -> DataFrame:
    tables, out = Tables(spark, data_dir), fresh_store(spark, "closings")
    close_books(tables, out, closings)
    return compare_closings(spark, out, closings)
