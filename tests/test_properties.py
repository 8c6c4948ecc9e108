"""Properties: results do not depend on input partitioning or the session time zone; the ledger has one row per line."""

from __future__ import annotations

from compare import spark_rows

from tallyline.operators import reports
from tallyline.plans import queries
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import ALL_NAMES, Tables
from tallyline.streaming import jobs as stream_jobs


def test_results_survive_repartitioning(spark, sf_small):
    plain = Pipeline(Tables(spark, sf_small))
    base = Tables(spark, sf_small)
    shuffled = Tables(spark, None, {n: base[n].repartition(13) for n in ALL_NAMES})
    other = Pipeline(shuffled)
    assert spark_rows(plain.ledger) == spark_rows(other.ledger)
    assert spark_rows(reports.profit_by_sku(plain.wide_detail)) == spark_rows(reports.profit_by_sku(other.wide_detail))


def test_ledger_has_one_row_per_line(spark, sf_small):
    ledger = Pipeline(Tables(spark, sf_small)).ledger
    assert ledger.count() == ledger.select("sub_trade_id").distinct().count()


def test_session_zone_does_not_change_results(spark, sf_small):
    def run():
        return (
            spark_rows(queries.source_window(spark, sf_small)),
            spark_rows(queries.order_time_columns(spark, sf_small)),
            spark_rows(stream_jobs.ad_spend_stream_daily(spark, sf_small)),
        )

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
