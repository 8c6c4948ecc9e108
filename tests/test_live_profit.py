"""Whatever the order, split, repetition and stops of arriving rows: the stored lines equal the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import D, frame, order_row
from compare import diff, spark_rows

from tallyline import schemas
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables
from tallyline.streaming import jobs
from tallyline.streaming.live_profit import SOURCES, LiveProfit, live_profit

COLUMNS = ["sub_trade_id", "order_date", "payable", "done", "profit"]


def batch_result(tables):
    return spark_rows(Pipeline(tables).wide_detail.select(*COLUMNS))


@pytest.fixture()
def fixed(spark):
    # Made-up prices: one listing with two SKUs.
    cells = [("s", 2, ["red", None, "10", "3", None, None, "30", None, None, None, "F1"]), ("s", 3, ["blue", None, "5", "2", None, None, "20", None, None, None, "F1"])]
    return {
        "price_cells": spark.createDataFrame(cells, schemas.PRICE_CELLS),
        "link_config": spark.createDataFrame([("L1", "s", "F0", 1, 3, None, None, None)], schemas.LINK_CONFIG),
        "fake_trades": spark.createDataFrame([("T9",)], schemas.FAKE_TRADES),
    }


class Arrivals:
    """A folder for each export in which made-up rows arrive file by file."""

    def __init__(self, spark, fixed):
        self.spark, self.root, self.n = spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), 0
        self.rows = {name: [] for name in SOURCES}
        self.job = LiveProfit(Tables(spark, None, dict(fixed)), os.path.join(self.root, "out"))
        for name in SOURCES:
            self._write(name, [])

    def _write(self, name, rows):
        self.n += 1
        frame(self.spark, schemas.SPEC_BY_NAME[name], rows).coalesce(1).write.parquet(os.path.join(self.root, name, f"{self.n:03}"))

    def arrive(self, **rows):
        for name, some in rows.items():
            self.rows[name] += some
            self._write(name, some)

    def run(self):
        self.job.run({n: jobs.read_stream(self.spark, os.path.join(self.root, n, "*"), schemas.SPEC_BY_NAME[n]) for n in SOURCES})
        return self.spark.read.parquet(self.job.lines) if os.path.exists(self.job.lines) else None

    def check(self):
        tables = self.job.fixed.with_tables(**{n: frame(self.spark, schemas.SPEC_BY_NAME[n], r) for n, r in self.rows.items()})
        got, want = spark_rows(self.job.current()), batch_result(tables)
        assert got == want, diff(got, want)
        return {r["sub_trade_id"]: r for r in self.job.current().collect()}


def settle(n, sub, amount):
    return {"settle_id": f"b{n}", "sub_trade_id": sub, "settled": D(amount)}


def test_late_rows_revise_lines_parcels_and_parents(spark, fixed):
    a = Arrivals(spark, fixed)
    red = "颜色分类:red"
    # A bill before its order; an order of two lines whose second has not arrived, so that it does not balance.
    a.arrive(settlements=[settle(1, "S1", 25)], order_lines=[
        order_row("S1", "S1", 30, sku_raw=red, tracking="P1"), order_row("S2", "T2", 20, order_paid=50, sku_raw=red, tracking="P2")])
    a.run()
    lines = a.check()
    assert set(lines) == {"S1"} and lines["S1"]["payable"] == 13  # cost 10, postage 3

    # The other line of T2 arrives and brings the order back; a newer line in parcel P1 takes over its postage.
    late = [order_row("S3", "T2", 30, order_paid=50, sku_raw=red, tracking="P2"),
            order_row("S4", "S4", 20, sku_raw="颜色分类:blue", tracking="P1", created="2024-11-02 09:00:00")]
    a.arrive(order_lines=late, settlements=[settle(2, "S3", 28), settle(1, "S1", 25)])  # the last one for the second time
    a.run()
    lines = a.check()
    assert set(lines) == {"S1", "S2", "S3", "S4"} and lines["S1"]["payable"] == 10 and lines["S4"]["payable"] == 7

    # S4 turns out refunded before shipping, so the postage goes back to S1; a re-export takes S3 out of the ledger.
    refund = {"refund_id": "r1", "sub_trade_id": "S4", "refund_status": "REFUNDED", "shipping_status": "UNSHIPPED", "refund_amount": D(20)}
    a.arrive(refunds=[refund], order_lines=[dict(late[0], order_status="CLOSED", paid=late[0]["paid"] * 0)])
    a.run()
    lines = a.check()
    assert "S3" not in lines and lines["S1"]["payable"] == 13


def test_a_batch_that_stopped_midway_runs_again(spark, fixed, monkeypatch):
    a = Arrivals(spark, fixed)
    a.arrive(order_lines=[order_row("S1", "S1", 30, tracking="P1")], settlements=[settle(1, "S1", 25)])

    def stop(batch_id):
        raise RuntimeError("stopped between both stores")

    monkeypatch.setattr(a.job, "revise", stop)
    with pytest.raises(Exception, match="stopped between both stores"):
        a.run()
    monkeypatch.undo()
    a.arrive(order_lines=[order_row("S2", "S2", 10, tracking="P1")])
    a.run()
    assert set(a.check()) == {"S1", "S2"}
    a.run()  # nothing new
    assert set(a.check()) == {"S1", "S2"}


def test_whole_tables_equal_the_batch_run(spark, sf_small):
    got, want = spark_rows(live_profit(spark, sf_small)), batch_result(Tables(spark, sf_small))
    assert got == want, diff(got, want)
