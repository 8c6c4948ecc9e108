"""Row numbering without a single-task window equals row_number over the same order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.plans.pipeline import with_position


def test_with_position_matches_row_number(spark):
    df = spark.range(5000).select(
        (F.col("id") % 97).alias("a"), F.col("id").cast("string").alias("b")
    ).repartition(7)
    order = [F.col("a").desc(), F.col("b").asc()]
    got = with_position(df, order).select("b", "position").collect()
    want = df.select("b", F.row_number().over(Window.orderBy(*order)).alias("position")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
