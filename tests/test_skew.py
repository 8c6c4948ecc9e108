"""The salted per-key attach and the postage cut-off agree with plain joins and windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.operators import skew
from tallyline.operators.detail import allocate_postage
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables


def test_attach_per_key_matches_join(spark):
    rows = spark.range(2000).select(
        F.col("id").cast("string").alias("rid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    per_key = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("rid").alias("v"))
    salted = skew.attach_per_key(rows, per_key, "k", "n", "rid", max_rows_per_task=40)
    plain = rows.join(per_key.drop("n"), "k", "left")
    assert sorted(map(tuple, salted.select("rid", "k", "v").collect())) == sorted(map(tuple, plain.select("rid", "k", "v").collect()))


def test_allocation_matches_window_with_hot_parcels(spark, sf_mid):
    pipe = Pipeline(Tables(spark, sf_mid))
    lines = pipe.lines_with_sku.join(pipe.prices, ["link_id", "sku"], "left")
    salted = allocate_postage(lines, max_rows_per_task=50)  # the untracked key '' is split into many tasks
    order = Window.partitionBy("tracking_no").orderBy(
        F.col("created_time").desc(), F.col("link_id").desc(), F.col("sub_trade_id").desc()
    ).rowsBetween(Window.unboundedPreceding, -1)
    used = F.count_if(~F.col("shipping_status").eqNullSafe("UNSHIPPED")).over(order)
    brute = lines.withColumn("alloc_postage", F.when(F.coalesce(used, F.lit(0)) == 0, F.col("postage")).otherwise(F.lit(0)).cast("decimal(18,2)"))
    a = sorted(map(tuple, salted.select("sub_trade_id", "alloc_postage").collect()))
    b = sorted(map(tuple, brute.select("sub_trade_id", "alloc_postage").collect()))
    assert a == b


def test_small_values_match_join(spark):
    rows = spark.range(2000).select(
        F.col("id").cast("string").alias("rid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    per_key = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("rid").alias("v"))
    got = skew.attach_small_values(rows, per_key, "k", "n", "rid", max_rows_per_task=100)
    plain = rows.join(per_key.drop("n"), "k", "left").select("rid", "k", "v")
    assert got.columns == plain.columns
    assert set(map(tuple, got.collect())) == set(map(tuple, plain.collect())) and got.count() == 2000


def test_values_reach_rows_by_day_without_another_move(spark):
    rows = spark.range(2000).select(
        F.col("id").cast("string").alias("rid"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None)).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        (F.col("id") % 9).alias("day"),
    )
    per_key = rows.filter("k is null or k <> '7'").groupBy("k").agg(F.count("*").alias("n"), F.min("rid").alias("v"), F.collect_set("day").alias("day"))
    sizes = rows.groupBy("day").count()
    broadcasts = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the values were many
    try:
        got = skew.attach_by_day(rows, per_key, "k", "n", "rid", "day", sizes, max_rows_per_task=100)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("REPARTITION_BY_COL") == 1
        found = got.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcasts)
    plain = rows.join(per_key.drop("n", "day"), "k", "left").select("rid", "k", "day", "v")
    assert sorted((r.rid, r.k or "", r.day, r.v or "") for r in found) == sorted((r.rid, r.k or "", r.day, r.v or "") for r in plain.collect())
