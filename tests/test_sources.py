"""Ingest by spec (missing columns fail, empty exports stay typed, reruns replace) and run windows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from builders import order_row, tables
from pyspark.sql import functions as F

from tallyline.sources.tables import Tables
from tallyline import schemas
from tallyline.sources import exports, ingest


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("S1", "X")], "sub_trade_id string, other string")
    with pytest.raises(exports.MissingColumnError):
        exports.select_spec(df, schemas.SETTLEMENTS)


def test_portal_headers_are_accepted(spark):
    # Made-up export rows under the portal's header texts.
    df = spark.createDataFrame([("ST1", "S1", "9.50", None)], "settle_id string, `交易子单` string, `总结算金额` string, settle_time timestamp_ntz")
    row = exports.select_spec(df, schemas.SETTLEMENTS).first()
    assert row["sub_trade_id"] == "S1" and row["settled"] == D("9.50")


def test_ingest_is_typed_counted_and_replaced(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["source"]: r["rows_written"] for r in ingest.ingest_folder(spark, sf_small, out).collect()}
    again = {r["source"]: r["rows_written"] for r in ingest.ingest_folder(spark, sf_small, out).collect()}
    assert first == again
    assert first["order_lines"] == spark.read.parquet(os.path.join(sf_small, "order_lines.parquet")).count()
    stored = spark.read.parquet(os.path.join(out, "settlements"))
    assert dict(stored.dtypes)["settled"] == "decimal(18,2)"


def test_empty_export_is_typed(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exports.empty_export(spark, schemas.CREDIT).write.parquet(os.path.join(out, "empty.parquet"))
    n = ingest.ingest_export(spark, os.path.join(out, "empty.parquet"), schemas.CREDIT, os.path.join(out, "credit"))
    assert n == 0
    assert spark.read.parquet(os.path.join(out, "credit")).columns == schemas.CREDIT.columns


def test_undelivered_export_fails_by_name(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(FileNotFoundError, match="credit"):
        ingest.ingest_export(spark, os.path.join(out, "absent.parquet"), schemas.CREDIT, os.path.join(out, "credit"))


def test_missing_column_fails_by_name(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf_small}/settlements.parquet").drop("settled").write.parquet(f"{out}/settlements.parquet")
    with pytest.raises(ValueError, match="settlements lacks columns: settled"):
        Tables(spark, out)["settlements"]


def test_source_window_bounds(spark):
    run = "2025-01-31"
    orders = [
        order_row("S1", "T1", 10, paid_time="2024-10-18 23:59:59"),
        order_row("S2", "T2", 10, paid_time="2024-10-19 00:00:00"),
        order_row("S3", "T3", 10, paid_time="2025-01-31 23:59:59"),
        order_row("S4", "T4", 10, paid_time="2025-02-01 00:00:00"),
        order_row("S5", "T5", 10, paid_time=None, payment=None),
    ]
    ts = dt.datetime
    refunds = [{"refund_id": f"R{i}", "sub_trade_id": "S2", "refund_status": "REFUNDED", "applied_time": t}
               for i, t in enumerate([ts(2025, 2, 2, 23, 59), ts(2025, 2, 3, 0, 0)])]
    settlements = [{"settle_id": f"X{i}", "sub_trade_id": "S2", "settled": D("1"), "settle_time": t}
                   for i, t in enumerate([ts(2025, 2, 1, 23, 59), ts(2025, 2, 2, 0, 0), ts(2024, 10, 18, 23, 0)])]
    ads = [{"charge_id": i, "charge_time": t, "amount": D("1"), "direction": "DEBIT"}
           for i, t in enumerate([ts(2025, 1, 31, 23, 0), ts(2025, 2, 1, 0, 0)])]
    t = tables(spark, orders=orders, refunds=refunds, settlements=settlements, ad_charges=ads)
    w = exports.source_window({n: t[n] for n in (s.name for s in schemas.EXPORTS)}, schemas.PERIOD_START, run)
    assert {r["sub_trade_id"] for r in w["order_lines"].collect()} == {"S2", "S3", "S5"}
    assert w["refunds"].count() == 1
    assert {r["settle_id"] for r in w["settlements"].collect()} == {"X0"}
    assert w["ad_charges"].filter(F.col("charge_id") == 0).count() == 1 and w["ad_charges"].count() == 1
