"""Every data check catches made-up violating rows, and the ledger quarantines what they flag."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from builders import order_row, tables

from tallyline.operators import checks
from tallyline.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def dirty(spark):
    orders = [
        order_row("S1", "T1", 10, tracking="E1"),
        order_row("S1", "T1", 10, tracking="E1"),  # an exact repeat collapses
        order_row("S2", "T2", 10, total="10.01"),  # total off by a cent
        order_row("S3", "T3", 10, order_paid="15"),  # parent does not add up
        order_row("S4", "T4", 10, sku_raw="尺码:L"),  # no primary key
        order_row("S5", "T5", 10, created="2024/11/01 10:00"),  # other time format
        order_row("S6", "T6", 10),
        order_row("S6", "T6", 10, status="CLOSED"),  # re-exported with another status
        order_row("S7", "T7", 10),  # insurance billed twice
        order_row("S8", "T8", 10),  # null settlement amount
        order_row("S9", "T9", 10),  # two refunds disagreeing on shipping
        order_row("S10", "T10", 10, payment=None, total="11"),  # unpaid, still balance-checked
        order_row("S11", "T11", 10),  # clean
    ]
    settlements = [{"settle_id": "X1", "sub_trade_id": "S8", "settled": None},
                   {"settle_id": "X2", "sub_trade_id": "S11", "settled": D("9.5")},
                   {"settle_id": "X3", "sub_trade_id": "NOPE", "settled": D("1")}]
    insurance = [{"bill_id": "I1", "sub_trade_id": "S7", "category": "c", "insurance_fee": D("1")},
                 {"bill_id": "I2", "sub_trade_id": "S7", "category": "c", "insurance_fee": D("2")},
                 {"bill_id": "I3", "sub_trade_id": "S11", "category": "c", "insurance_fee": D("1")},
                 {"bill_id": "I3", "sub_trade_id": "S11", "category": "c", "insurance_fee": D("1")}]
    refunds = [{"refund_id": "R1", "sub_trade_id": "S9", "refund_status": "REFUNDED", "shipping_status": "SHIPPED"},
               {"refund_id": "R2", "sub_trade_id": "S9", "refund_status": "REFUNDED", "shipping_status": "UNSHIPPED"},
               {"refund_id": "R3", "sub_trade_id": "S11", "refund_status": "REFUNDED", "shipping_status": "SHIPPED"},
               {"refund_id": "R4", "sub_trade_id": "S11", "refund_status": "REFUNDED", "shipping_status": "SHIPPED"}]
    return tables(spark, orders=orders, settlements=settlements, insurance=insurance, refunds=refunds)


def test_line_balance(dirty):
    got = {r["sub_trade_id"] for r in checks.check_line_balance(dirty["order_lines"]).collect()}
    assert got == {"S2", "S10"}


def test_order_balance(dirty):
    got = {r["trade_id"] for r in checks.check_order_balance(dirty["order_lines"]).collect()}
    assert got == {"T3", "T6"}  # T6's two export rows pay the parent twice


def test_parseable(dirty):
    got = {(r["sub_trade_id"], r["reason"]) for r in checks.check_parseable(dirty["order_lines"]).collect()}
    assert got == {("S4", "sku"), ("S5", "time")}


def test_unique(dirty):
    got = {(r["source"], r["sub_trade_id"], r["n"]) for r in checks.check_unique(dirty).collect()}
    assert got == {("order_lines", "S6", 2), ("insurance", "S7", 2), ("refunds", "S9", 2)}


def test_not_null(dirty):
    got = {(r["source"], r["record_id"], r["column_name"]) for r in checks.check_not_null(dirty).collect()}
    assert got == {("settlements", "X1", "settled")}


def test_orphans(dirty):
    got = {r["source"]: (r["records"], r["amount"]) for r in checks.orphan_bills(dirty).collect()}
    assert got["settlements"] == (1, D("1.00"))
    assert got["credit"] == (0, D("0.00"))


def test_quarantine(dirty):
    result = Pipeline(dirty).ledger_result
    ledger = {r["sub_trade_id"] for r in result.ledger.collect()}
    quarantine = {(r["sub_trade_id"], r["check_name"]) for r in result.quarantine.collect()}
    assert ledger == {"S1", "S11"}
    assert quarantine == {
        ("S2", "line_balance"), ("S3", "order_balance"), ("S4", "parseable"), ("S5", "parseable"),
        ("S6", "unique"), ("S6", "order_balance"), ("S7", "unique"), ("S8", "not_null"), ("S9", "unique"),
    }


def test_clean_line_keeps_one_bill_copy(dirty):
    row = [r for r in Pipeline(dirty).ledger.collect() if r["sub_trade_id"] == "S11"][0]
    assert row["insurance_fee"] == D("1.00") and row["settled"] == D("9.50") and row["shipping_status"] == "SHIPPED"


def test_quality_gate_strict_fails_after_writing(spark, dirty):
    import os
    import tempfile

    from tallyline.plans import gate

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(gate.QualityGateError):
        gate.quality_gate(Pipeline(dirty), out, strict=True)
    summary = {r["check_name"]: r["violations"] for r in spark.read.parquet(os.path.join(out, "summary")).collect()}
    assert summary["line_balance"] == 2 and summary["unique"] == 3 and summary["parseable"] == 2
    assert set(summary) == {"not_null", "unique", "line_balance", "order_balance", "price_coverage", "parseable",
                            "price_duplicates", "trade_state"}
