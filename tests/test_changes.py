"""Changes between two made-up details."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyline.plans.changes import detail_changes

DETAIL = "sub_trade_id string, order_date date, payable decimal(28,2), profit decimal(28,2), done boolean"
DAY, NEXT = dt.date(2024, 11, 1), dt.date(2024, 11, 2)


def test_added_removed_and_changed_lines(spark):
    before = [("same", DAY, D(1), None, False), ("moved", DAY, D(1), None, False), ("gone", DAY, D(2), D(3), True)]
    after = [("same", DAY, D(1), None, False), ("moved", DAY, D(1), D(5), True), ("new", NEXT, None, None, None)]
    got = detail_changes(spark.createDataFrame(before, DETAIL), spark.createDataFrame(after, DETAIL))
    assert sorted(map(tuple, got.collect())) == [
        ("gone", DAY, "removed", [], D(2), None, D(3), None),
        ("moved", DAY, "changed", ["done", "profit"], D(1), D(1), None, D(5)),
        ("new", NEXT, "added", [], None, None, None, None),
    ]
