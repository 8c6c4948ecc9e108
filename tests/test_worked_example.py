"""The ten-line worked example: postage allocation and every per-line measure, derived by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from builders import order_row, tables

from tallyline.plans.pipeline import Pipeline

# (line, qty, paid, refund, status, tracking, shipping status, settled, credit fee, insurance fee, fake)
LINES = [
    (1, 2, 20, 0, "SUCCESS", "E1", None, "19", "2", None, False),
    (2, 1, 10, 0, "SUCCESS", "E1", None, "9.5", None, None, False),
    (3, 1, 10, 10, "CLOSED", "E2", "UNSHIPPED", None, None, None, False),
    (4, 1, 10, 0, "SUCCESS", "E2", None, "9.5", None, None, False),
    (5, 1, 10, 10, "CLOSED", "E3", "SHIPPED", None, None, "0.5", False),
    (6, 1, 10, 0, "SUCCESS", "E4", None, "9.5", None, None, True),
    (7, 1, 10, 0, "WAIT_SELLER_SEND", None, None, None, None, None, False),
    (8, 1, 10, 0, "WAIT_SELLER_SEND", None, None, None, None, None, False),
    (9, 1, 10, 5, "SUCCESS", "E5", "SHIPPED", "4.75", None, None, False),
    (10, 1, 10, 0, "WAIT_BUYER_CONFIRM", "E4", None, None, None, None, False),
]

# line -> (alloc postage, payable, pending, done, real refund, commission rate, profit)
EXPECTED = {
    1: (D("2"), D("10"), False, True, D("0"), "5%", D("7.00")),
    2: (D("0"), D("4"), False, True, D("0"), "5%", D("5.50")),
    3: (D("2"), D("0"), False, True, D("0"), None, D("0.00")),
    4: (D("2"), D("6"), False, True, D("0"), "5%", D("3.50")),
    5: (D("2"), D("6"), False, True, D("10"), None, D("-6.50")),
    6: (D("2"), D("0"), False, True, D("0"), "5%", D("-0.50")),
    7: (D("2"), D("0"), True, False, D("0"), None, None),
    8: (D("0"), D("0"), True, False, D("0"), None, None),
    9: (D("2"), D("6"), False, True, D("5"), "2%", D("-1.25")),
    10: (D("0"), D("4"), False, False, D("0"), None, None),
}


@pytest.fixture(scope="module")
def detail(spark):
    orders, settlements, refunds, credit, insurance = [], [], [], [], []
    for n, qty, paid, refund, status, tracking, ship, settled, credit_fee, ins_fee, _ in LINES:
        sub, trade = f"S{n:02d}", f"T{n:02d}"
        created = f"2024-11-01 10:{60 - n:02d}:00"  # line 1 is the newest
        orders.append(order_row(sub, trade, paid * 1, refund=refund, status=status, created=created, qty=qty,
                                tracking=tracking))
        if settled:
            settlements.append({"settle_id": f"ST{n}", "sub_trade_id": sub, "settled": D(settled)})
        if ship:
            refunds.append({"refund_id": f"RF{n}", "sub_trade_id": sub, "refund_status": "REFUNDED",
                            "shipping_status": ship, "refund_amount": D(str(refund))})
        if credit_fee:
            credit.append({"bill_id": f"C{n}", "sub_trade_id": sub, "credit_fee": D(credit_fee)})
        if ins_fee:
            insurance.append({"bill_id": f"I{n}", "sub_trade_id": sub, "category": "mats", "insurance_fee": D(ins_fee)})
    cells = [("S", 1, ["SKU", None, "cost", "postage", None, None, "price", None, None, None, "factory"]),
             ("S", 2, ["red", None, "4", "2", None, None, "10", None, None, None, "F1"])]
    config = [("L1", "S", "DEFAULT", 1, 2, False, None, None)]
    t = tables(spark, orders=orders, settlements=settlements, refunds=refunds, credit=credit, insurance=insurance,
               price_cells=cells, link_config=config, fake_trades=["T06"])
    rows = Pipeline(t).wide_detail.collect()
    return {int(r["sub_trade_id"][1:]): r for r in rows}


def test_every_line_present(detail):
    assert sorted(detail) == list(range(1, 11))


@pytest.mark.parametrize("line", range(1, 11))
def test_line_measures(detail, line):
    r = detail[line]
    got = (r["alloc_postage"], r["payable"], r["pending"], r["done"], r["real_refund"], r["commission_rate"], r["profit"])
    assert got == EXPECTED[line]


def test_totals(detail):
    rows = detail.values()
    assert sum(r["payable"] for r in rows) == D("36")
    assert sum(r["profit"] for r in rows if r["profit"] is not None) == D("7.75")
    assert sum(r["profit"] for r in rows if r["profit"] is not None and not r["is_fake"]) == D("8.25")
    assert sum(1 for r in rows if r["done"]) == 7
    assert sum(r["high_refund"] for r in rows) == 2
