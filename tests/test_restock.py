"""Restock forecasts on made-up sales."""

from __future__ import annotations

import datetime as dt

from tallyline.plans.restock import restock

AS_OF = dt.date(2025, 1, 31)
LINES = "link_id string, sku string, factory string, order_date date, qty long"


def _forecast(spark, rows):
    forecast, tested = restock(spark.createDataFrame(rows, LINES), AS_OF.isoformat())
    return {r.sku: (r.factory, r.units_last, r.units_next) for r in forecast.collect()}, tested.first()


def test_steady_sales_go_on_and_later_lines_do_not_count(spark):
    steady = [("L", "steady", "F", AS_OF - dt.timedelta(days=d), 2) for d in range(112)]
    old = [("L", "old", None, AS_OF - dt.timedelta(days=200), 5), ("L", "old", None, AS_OF - dt.timedelta(days=3), None)]
    later = [("L", "steady", "F", AS_OF + dt.timedelta(days=1), 1000), ("L", "future", "F", AS_OF + dt.timedelta(days=1), 1)]
    got, tested = _forecast(spark, steady + old + later)
    assert got == {"steady": ("F", 56, 56.0), "old": (None, 0, 0.0)}
    assert tested.error == tested.repeated_error == 0


def test_falling_sales_are_forecast_below_the_last_four_weeks(spark):
    halving = [("L", "falling", "F", AS_OF - dt.timedelta(days=28 * i + 14 * h), 100 * 2**i) for i in range(4) for h in (0, 1)]
    got, tested = _forecast(spark, halving)
    assert got["falling"][1] == 200 and 0 < got["falling"][2] < 200
    assert tested.error < tested.repeated_error


def test_no_sales(spark):
    got, tested = _forecast(spark, [])
    assert got == {} and tested.error == 0
