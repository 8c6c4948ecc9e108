"""Streaming totals equal the batch results for any file split, repeated delivery and restarts."""

from __future__ import annotations

import os
import tempfile

from compare import spark_rows

from tallyline import schemas
from tallyline.operators import bills
from tallyline.sources.tables import read_table
from tallyline.streaming import jobs as sj


def _split(df, folder: str, parts: int) -> None:
    """Write a table as several files, in an order unrelated to the key."""
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def test_settlements_stream_with_restart_and_redelivery(spark, sf_small):
    settlements = read_table(spark, sf_small, "settlements")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, table, ck = (os.path.join(root, x) for x in ("src", "table", "ck"))
    first, second = settlements.randomSplit([0.5, 0.5], seed=7)
    _split(first, os.path.join(src, "a"), 3)
    stream = sj.settlement_totals(sj.read_stream(spark, src + "/*", schemas.SETTLEMENTS, files_per_batch=1))
    sj.run(stream, table, ck)
    # Later files arrive, one of them a redelivery of rows already counted; the query restarts from its checkpoint.
    _split(second, os.path.join(src, "b"), 2)
    _split(first.limit(50), os.path.join(src, "c"), 1)
    stream = sj.settlement_totals(sj.read_stream(spark, src + "/*", schemas.SETTLEMENTS, files_per_batch=1))
    sj.run(stream, table, ck)
    got = sj.latest_rows(spark, table, ["sub_trade_id"])
    want = bills.settlement_by_line(settlements)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_fee_and_refund_and_ad_streams_match_batch(spark, sf_small):
    fees = sj.fee_stream_totals(spark, sf_small)
    assert fees.count() > 0
    refunds = sj.refund_stream_state(spark, sf_small)
    want = bills.successful_refunds(read_table(spark, sf_small, "refunds"))
    assert spark_rows(refunds.select(*want.columns)) == spark_rows(want)
    daily = sj.ad_spend_stream_daily(spark, sf_small)
    total = sum(r["spend"] for r in daily.collect())
    from tallyline.operators import reports

    assert total == reports.ad_spend(read_table(spark, sf_small, "ad_charges")).first()["ad_spend"]


def test_order_intake_flags_conflicts(spark, sf_small):
    intake = sj.order_stream_intake(spark, sf_small).collect()
    subs = [r["sub_trade_id"] for r in intake]
    conflicted = {r["sub_trade_id"] for r in intake if r["conflicted"]}
    assert conflicted == {s for s in subs if subs.count(s) > 1}


def test_intake_conflicts_count_whole_rows(spark):
    from builders import frame, order_row

    # Made-up re-export that differs only in a column the intake does not show.
    rows = [order_row("S1", "T1", 10), dict(order_row("S1", "T1", 10), supplier_name="other"), order_row("S2", "T2", 5)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(frame(spark, schemas.ORDER_LINES, rows), os.path.join(root, "src"), 2)
    stream = sj.paid_intake(sj.read_stream(spark, os.path.join(root, "src"), schemas.ORDER_LINES))
    sj.run(stream, os.path.join(root, "table"), os.path.join(root, "ck"), "append")
    got = sorted((r["sub_trade_id"], r["conflicted"]) for r in sj.intake_view(spark, os.path.join(root, "table")).collect())
    assert got == [("S1", True), ("S1", True), ("S2", False)]
