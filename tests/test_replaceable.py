"""Stores and streams after inputs change shape: folders of part files, emptied days, no rows at all."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.times import parse_created
from tallyline.plans import jobs
from tallyline.sources.archive import Archive
from tallyline.streaming import jobs as stream_jobs


def test_streams_read_folders_and_go_on_where_they_stopped(spark, sf_small, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "store")
    rows = spark.read.parquet(f"{sf_small}/settlements.parquet")
    early = F.xxhash64("settle_id") % 2 == 0
    rows.filter(early).repartition(3).write.parquet(f"{folder}/settlements.parquet")
    stream_jobs.settlement_stream_totals(spark, folder, out).count()
    rows.filter(~early).write.mode("append").parquet(f"{folder}/settlements.parquet")
    found = stream_jobs.settlement_stream_totals(spark, folder, out)
    whole = stream_jobs.settlement_stream_totals(spark, sf_small)
    assert sorted(found.collect()) == sorted(whole.select(found.columns).collect())


def test_stream_without_qualifying_rows(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/ad_charges.parquet").filter("direction = 'RECHARGE'")
    rows.write.parquet(str(tmp_path / "ad_charges.parquet"))
    found = stream_jobs.ad_spend_stream_daily(spark, str(tmp_path))
    assert found.columns == ["charge_date", "debits", "spend"] and found.collect() == []


def test_periods_without_rows_are_emptied(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "period string, n int")
    archive.write(rows, "report", "period", ["a", "b", "c"])
    archive.write(rows.filter("period = 'a'").withColumn("n", F.lit(9)), "report", "period", ["a", "b"])
    assert sorted((r.period, r.n) for r in archive.read("report").collect()) == [("a", 9), ("c", 3)]


def test_creation_times_are_strict(spark):
    texts = ["2024-11-01 10:00:59", "2024-11-01 10:00:60", "2024-11-01 10:00:00\n", "2024-02-30 10:00:00", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_created(F.col("t"))).collect()]
    assert found == [dt.datetime(2024, 11, 1, 10, 0, 59), None, None, None, None]


def test_commission_rate_is_not_rounded(spark):
    from tallyline.functions.measures import commission_rate_value

    row = spark.createDataFrame([(73.0, 68.0, 0.0)], "paid double, settled double, refund double")
    money = row.select(*[F.col(c).cast(schemas.MONEY).alias(c) for c in row.columns], F.lit(False).alias("is_fake"))
    assert abs(money.select(commission_rate_value()).first()[0] - 500 / 73) < 1e-12
