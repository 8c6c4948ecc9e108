"""Buyer rings and cohorts on small made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyline.plans.buyers import buyer_cohorts_of
from tallyline.plans.graphs import buyer_rings_of

BUYERS = "trade_id string, buyer_id long, address_id long"


def test_rings_follow_chains_of_shared_addresses(spark):
    # Buyers 1-2-3-4 are a chain over addresses 10, 11 and 12; 5 and 6 have no known address in common.
    rows = [("a", 4, 12), ("b", 3, 12), ("c", 3, 11), ("d", 2, 11), ("e", 2, 10), ("f", 1, 10), ("f", 1, 10),
            ("g", 5, None), ("h", 6, None), ("i", 6, 20), (None, 6, 20)]
    fakes = spark.createDataFrame([("a",), ("a",), ("f",), ("h",), ("elsewhere",), (None,)], "trade_id string")
    got = {r[0]: tuple(r)[1:] for r in buyer_rings_of(spark.createDataFrame(rows, BUYERS), fakes).collect()}
    assert got == {b: (1, 4, 3, 6, 2) for b in (1, 2, 3, 4)} | {5: (5, 1, 0, 1, 0), 6: (6, 1, 1, 2, 1)}


def test_rings_without_buyers(spark):
    assert buyer_rings_of(spark.createDataFrame([], BUYERS), spark.createDataFrame([], "trade_id string")).count() == 0


def test_cohorts_by_month_of_first_purchase(spark):
    def line(trade, day, paid, refund, profit, fake=False):
        return trade, dt.date.fromisoformat(day), D(paid), D(refund), None if profit is None else D(profit), fake

    detail = spark.createDataFrame(
        [line("a", "2024-11-30", 10, 1, 3), line("a", "2024-11-30", 5, 0, None), line("b", "2025-01-01", 7, 0, 2),
         line("c", "2024-12-05", 20, 4, -1), line("d", "2024-10-20", 99, 0, 9, fake=True), line("unknown", "2024-10-20", 50, 0, 5)],
        "trade_id string, order_date date, paid decimal(18,2), refund decimal(18,2), profit decimal(28,2), is_fake boolean",
    )
    buyers = spark.createDataFrame([("a", 1, 1), ("a", 1, 1), ("b", 1, 2), ("c", 2, None), ("d", 1, 1)], BUYERS)
    assert sorted(map(tuple, buyer_cohorts_of(detail, buyers).collect())) == [
        ("2024-11", 0, 1, 1, D(15), D(1), D(3)),
        ("2024-11", 2, 1, 1, D(7), D(0), D(2)),
        ("2024-12", 0, 1, 1, D(20), D(4), D(-1)),
    ]
