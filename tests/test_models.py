"""Learned jobs: scores are probabilities, held-out quality is reported, forecasts are plausible."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.plans import models


def test_refund_risk_scores(spark, sf_small):
    out = models.refund_risk_model(spark, sf_small)
    stats = out.agg(F.min("risk"), F.max("risk"), F.first("holdout_auc"), F.count("*")).first()
    assert stats[3] > 0 and 0.0 <= stats[0] <= stats[1] <= 1.0 and 0.0 <= stats[2] <= 1.0


def test_fake_detector_scores_only_unlisted(spark, sf_small):
    from tallyline.sources.tables import read_table

    out = models.fake_order_detector(spark, sf_small)
    listed = read_table(spark, sf_small, "fake_trades")
    assert out.join(listed, "trade_id").count() == 0
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_settlement_forecast_close_on_holdout(spark, sf_small):
    out = models.settlement_forecast(spark, sf_small)
    row = out.agg(F.first("holdout_mae"), F.count("*")).first()
    assert out.filter("expected_date is null or expected_date <= date '2025-01-31'").count() == 0
    assert row[1] > 0 and row[0] < 0.05  # the platform keeps a steady share, so the ratio rule is tight
