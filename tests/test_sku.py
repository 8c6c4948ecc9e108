"""SKU text parsing, including repeated keys, extra colons, trailing ';' and a missing primary key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.functions import sku as sku_fn

CASES = [
    ("颜色分类:red", "red", "red", True),
    ("颜色分类:red;厚度:6mm", "red", "6mm-red", True),
    ("颜色分类:red;厚度:6mm;尺码:L:x;厚度:8mm;颜色分类:blue", "red", "8mm-L-blue", True),
    ("尺码:L", None, None, False),
    ("颜色分类:red;", "red", None, False),
    ("颜色分类:r\ted", "red", "red", True),
    ("颜色分类:　red ", "　red ", "　red ", True),
    (None, None, None, False),
]


@pytest.mark.parametrize("raw,primary,extended,ok", CASES)
def test_sku(spark, raw, primary, extended, ok):
    df = spark.createDataFrame([(raw,)], "raw string")
    row = df.select(
        sku_fn.sku_primary(F.col("raw")).alias("p"),
        sku_fn.sku_extended(F.col("raw")).alias("e"),
        sku_fn.sku_parse_ok(F.col("raw")).alias("ok"),
    ).first()
    assert (row["p"], row["e"], row["ok"]) == (primary, extended, ok)


def test_shared_pairs_column_gives_same_result(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "raw string")
    pairs = df.withColumn("pairs", sku_fn.sku_pairs(F.col("raw")))
    shared = pairs.select(
        sku_fn.sku_primary(F.col("raw"), pairs=F.col("pairs")),
        sku_fn.sku_extended(F.col("raw"), pairs=F.col("pairs")),
    ).collect()
    direct = df.select(sku_fn.sku_primary(F.col("raw")), sku_fn.sku_extended(F.col("raw"))).collect()
    assert [tuple(r) for r in shared] == [tuple(r) for r in direct]
