"""Approximate answers stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tallyline.functions import measures as m
from tallyline.operators import analytics
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables


def test_daily_parcels_within_bounds(spark, sf_mid):
    ledger = Pipeline(Tables(spark, sf_mid)).ledger
    approx = {r["order_date"]: r for r in analytics.approx_daily_parcels(ledger).collect()}
    exact = ledger.groupBy("order_date").agg(
        F.count("*").alias("lines"),
        F.count_distinct(F.when(m.tracked(), F.col("tracking_no"))).alias("parcels"),
        F.count_distinct("trade_id").alias("trades"),
    ).collect()
    for e in exact:
        a = approx[e["order_date"]]
        assert a["lines"] == e["lines"]
        for c in ("parcels", "trades"):
            if e[c] < 100:
                assert a[c] == e[c]
            else:
                assert abs(a[c] - e[c]) <= 0.05 * e[c]


def test_commission_percentiles_rank(spark, sf_mid):
    ledger = Pipeline(Tables(spark, sf_mid)).ledger
    got = {r["link_id"]: r for r in analytics.commission_rate_percentiles(ledger).collect()}
    rates = ledger.filter(F.col("settled").isNotNull() & (F.col("paid") > 0)).select(
        "link_id", m.commission_rate_value().alias("rate")
    ).collect()
    by_link: dict[str, list[float]] = {}
    for r in rates:
        by_link.setdefault(r["link_id"], []).append(r["rate"])
    for link, values in by_link.items():
        values.sort()
        n = len(values)
        assert got[link]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            want_rank = max(1, math.ceil(q * n))
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[link][col]]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= tol
