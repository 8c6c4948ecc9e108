"""The SQL functions give what the column functions give, and run inside the plan."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from compare import spark_rows
from pyspark.sql import functions as F

from tallyline.functions import rules
from tallyline.plans.costs import cost_rise_impact
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables

CALLS = {
    "commission_fee": "commission_fee(paid, refund, settled)",
    "commission_rate": "commission_rate(paid, refund, settled)",
    "real_discount": "real_discount(paid, price, qty)",
    "pending": "goods_pending(tracking_no, is_fake, order_status)",
    "real_refund": "real_refund(refund, tracking_no, refund_status, shipping_status)",
    "payable": "factory_payable(cost, qty, alloc_postage, paid, refund, tracking_no, is_fake, refund_status, shipping_status)",
    "done": "trade_done(settled, order_status, paid, refund)",
    "profit": "line_profit(done, is_fake, settled, paid, refund, coalesce(credit_fee, 0) + coalesce(plan_fee, 0)"
              " + coalesce(insurance_fee, 0) + coalesce(promotion_fee, 0), payable)",
    "high_refund": "high_refund(paid, real_refund)",
}


def check(spark, detail):
    rules.register(spark)
    called = detail.select("sub_trade_id", *[F.expr(call).alias(name) for name, call in CALLS.items()])
    assert "Python" not in called._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(called) == spark_rows(detail.select(called.columns))
    assert called.dtypes == detail.select(called.columns).dtypes


def test_same_values_as_column_functions(spark, odd_dir):
    check(spark, Pipeline(Tables(spark, odd_dir)).wide_detail)


def test_edge_values(spark):
    # Made-up lines with nulls, zeros, negative amounts and ties in rounding.
    amounts = [None, D("0"), D("-3.05"), D("0.05"), D("10"), D("33.35")]
    rows = [(f"{i}{j}{k}", a, b, c, status, "P" if i % 2 else "", bool(k % 2), "REFUNDED" if j % 2 else None, "UNSHIPPED" if k % 3 else None, q)
            for i, a in enumerate(amounts) for j, b in enumerate(amounts) for k, (c, status, q) in enumerate(
                [(None, "SUCCESS", 1), (D("5"), "CLOSED", 3), (D("0.01"), "WAIT", None), (D("-7"), None, 0)])]
    made = spark.createDataFrame(rows, "sub_trade_id string, paid decimal(18,2), refund decimal(18,2), cost decimal(18,2), order_status string, "
                                       "tracking_no string, is_fake boolean, refund_status string, shipping_status string, qty long")
    lines = made.withColumns({"price": F.col("cost"), "alloc_postage": F.col("refund"), "settled": F.col("cost").cast("decimal(28,2)"),
                              **{c: F.col("refund") for c in ("credit_fee", "plan_fee", "insurance_fee", "promotion_fee")}})
    from tallyline.operators.detail import measure

    check(spark, measure(lines))


@pytest.mark.parametrize("rise", ["0", "10"])
def test_cost_rise(spark, sf_small, rise):
    detail = Pipeline(Tables(spark, sf_small)).wide_detail.filter("done and not is_fake and cost is not null")
    more = F.when(F.col("payable") > 0, (F.round(F.col("cost") * (100 + int(rise)) / 100, 2) - F.col("cost")) * F.col("qty")).otherwise(0)
    want = detail.groupBy("link_id", "sku").agg(F.count("*").alias("lines"), F.sum("profit").alias("profit"), F.sum(F.col("profit") - more).alias("profit_after"))
    found = cost_rise_impact(spark, sf_small, rise)
    assert spark_rows(found.select(want.columns)) == spark_rows(want)
    assert all(r.turns_to_loss == (r.profit >= 0 > r.profit_after) for r in found.collect())
