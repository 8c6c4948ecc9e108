"""Report properties: day rows agree with single-day totals, the range row with range totals, and rules on edge values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyline.functions import measures as m
from tallyline.operators import analytics, reports
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables


@pytest.fixture(scope="module")
def pipe(spark, sf_small):
    return Pipeline(Tables(spark, sf_small))


def test_period_rows_match_single_period_totals(pipe):
    wide = pipe.wide_detail
    start, end = dt.date(2024, 11, 1), dt.date(2024, 11, 10)
    rows = {r["period"]: r for r in reports.period_totals(wide, pipe.tables["ad_charges"], start, end).collect()}
    assert len(rows) == 11
    for day in (start, dt.date(2024, 11, 5), end):
        r = rows[day.isoformat()]
        assert r["payable_total"] == reports.payable_total(wide, day, day).first()[0]
        assert r["profit_total"] == reports.profit_total(wide, day, day).first()[0]
        g = reports.gmv_total(wide, day, day).first()
        assert (r["gmv"], r["refund"]) == (g["gmv"], g["refund"])
        assert r["ad_spend"] is None
    whole = rows["all"]
    assert whole["lines"] == sum(rows[p]["lines"] for p in rows if p != "all")
    assert whole["payable_total"] == reports.payable_total(wide, start, end).first()[0]
    assert whole["ad_spend"] == reports.ad_spend(pipe.tables["ad_charges"], start, end).first()["ad_spend"]


def test_start_after_end_is_rejected(pipe):
    with pytest.raises(ValueError):
        reports.period_totals(pipe.wide_detail, pipe.tables["ad_charges"], "2024-12-02", "2024-12-01")


def test_top_and_bottom_skus(pipe):
    by_sku = reports.profit_by_sku(pipe.wide_detail)
    rows = [(r["link_id"], r["sku"], r["profit"]) for r in by_sku.collect()]
    top = sorted(rows, key=lambda r: (-r[2], r[0], r[1]))[:20]
    bottom = sorted(rows, key=lambda r: (r[2], r[0], r[1]))[:20]
    got = analytics.top_skus_by_profit(by_sku).collect()
    assert [(r["link_id"], r["sku"]) for r in sorted((g for g in got if g["side"] == "top"), key=lambda g: g["rank"])] == [t[:2] for t in top]
    assert [(r["link_id"], r["sku"]) for r in sorted((g for g in got if g["side"] == "bottom"), key=lambda g: g["rank"])] == [b[:2] for b in bottom]


def test_cumulative_payable_is_a_running_sum(pipe):
    daily = analytics.factory_daily_payable(pipe.wide_detail)
    got = analytics.cumulative_factory_payable(daily).collect()
    latest = max(r["order_date"] for r in daily.collect())
    by_factory: dict[str, list] = {}
    for r in got:
        by_factory.setdefault(r["factory"], []).append(r)
    for rows in by_factory.values():
        rows.sort(key=lambda r: r["order_date"])
        assert rows[-1]["order_date"] == latest
        running = D("0")
        for a, b in zip(rows, rows[1:]):
            assert (b["order_date"] - a["order_date"]).days == 1
        for r in rows:
            running += r["day_payable"]
            assert r["running_payable"] == running


@pytest.mark.parametrize(
    "paid,refund,settled,rate",
    [("10", "0", "9.5", "5%"), ("10", "0", "10.35", "-3%"), ("10", "0", "10", "0%"), ("0", "0", "0", None), ("10", "0", None, None)],
)
def test_commission_rate_truncates_toward_zero(spark, paid, refund, settled, rate):
    df = spark.createDataFrame([(D(paid), D(refund), None if settled is None else D(settled))],
                               "paid decimal(18,2), refund decimal(18,2), settled decimal(28,2)")
    assert df.select(m.commission_rate()).first()[0] == rate


@pytest.mark.parametrize("paid,price,qty,want", [("10", "3", 1, "3.33"), ("1", "8", 1, "0.13"), ("10", "0", 1, None), ("10", "5", 0, None)])
def test_real_discount_rounds_half_up(spark, paid, price, qty, want):
    df = spark.createDataFrame([(D(paid), D(price), qty)], "paid decimal(18,2), price decimal(18,2), qty bigint")
    got = df.select(m.real_discount()).first()[0]
    assert got == (None if want is None else D(want))


def test_settlement_lag_by_listing(pipe):
    from tallyline.operators import analytics

    rows = analytics.settlement_lag_by_listing(pipe.ledger, pipe.tables["settlements"]).collect()
    assert rows and all(r["lines"] > 0 and r["p50_days"] <= r["p90_days"] for r in rows)
    settled = pipe.ledger.filter("settled is not null").count()
    assert sum(r["lines"] for r in rows) == settled


def test_supplier_statement_by_month_on_built_rows(spark):
    from tallyline.operators import analytics

    rows = [
        # factory, order_date, qty, is_fake, pending, payable, paid, refund
        ("F1", dt.date(2024, 11, 30), 2, False, False, D("10.00"), D("30.00"), D("0.00")),
        ("F1", dt.date(2024, 11, 1), 1, False, True, D("0.00"), D("12.00"), D("0.00")),
        ("F1", dt.date(2024, 12, 1), 3, False, False, D("7.50"), D("40.00"), D("5.00")),
        ("F1", dt.date(2024, 12, 2), 1, True, False, D("99.00"), D("99.00"), D("0.00")),  # listed fake: left out
        (None, dt.date(2024, 12, 2), 1, False, False, D("4.00"), D("8.00"), D("0.00")),  # no factory: left out
        ("F2", dt.date(2024, 12, 31), 1, False, False, None, D("9.00"), None),
    ]
    schema = ("factory string, order_date date, qty int, is_fake boolean, pending boolean, "
              "payable decimal(18,2), paid decimal(18,2), refund decimal(18,2)")
    got = {
        (r["factory"], r["month"]): r
        for r in analytics.supplier_statement_by_month(spark.createDataFrame(rows, schema)).collect()
    }
    assert sorted(got) == [("F1", dt.date(2024, 11, 1)), ("F1", dt.date(2024, 12, 1)), ("F2", dt.date(2024, 12, 1))]
    nov, dec, f2 = got[("F1", dt.date(2024, 11, 1))], got[("F1", dt.date(2024, 12, 1))], got[("F2", dt.date(2024, 12, 1))]
    assert (nov["lines"], nov["qty"], nov["pending_lines"], nov["payable"], nov["running_payable"]) == (2, 3, 1, D("10.00"), D("10.00"))
    assert (dec["lines"], dec["payable"], dec["paid"], dec["refund"], dec["running_payable"]) == (1, D("7.50"), D("40.00"), D("5.00"), D("17.50"))
    assert (f2["payable"], f2["refund"], f2["running_payable"]) == (D("0.00"), None, D("0.00"))


def test_supplier_statement_by_month_adds_up_to_factory_totals(pipe):
    from tallyline.operators import analytics

    wide = pipe.wide_detail
    months = analytics.supplier_statement_by_month(wide).collect()
    totals: dict = {}
    for r in reports.payable_by_factory(wide).collect():
        totals[r["factory"]] = totals.get(r["factory"], 0) + r["payable"]
    last = {}
    for r in months:
        if r["factory"] not in last or r["month"] > last[r["factory"]]["month"]:
            last[r["factory"]] = r
    assert {f: r["running_payable"] for f, r in last.items()} == totals
    assert sum(r["lines"] for r in months) == wide.filter("not is_fake and factory is not null").count()
