"""Lines are moved between tasks and written no more often than the results need."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.operators import reports
from tallyline.plans import changes, closings, jobs
from tallyline.plans.pipeline import Pipeline
from tallyline.session import checkpoint_dir, materialize
from tallyline.sources import exports
from tallyline.sources.archive import Archive
from tallyline.sources.store import folder_names
from tallyline.sources.tables import Tables


def test_reading_the_ledger_moves_no_lines(spark, sf_small):
    plan = Pipeline(Tables(spark, sf_small)).ledger._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_only_wanted_days_are_written(spark, sf_small, tmp_path):
    archive = Archive(spark, str(tmp_path))
    pipe = jobs.stored_pipeline(Pipeline(Tables(spark, sf_small)), archive)
    written = jobs.write_detail(pipe, archive, "2024-12-01", "2024-12-02")
    stored = spark.read.parquet(os.path.join(str(tmp_path), "data", "detail"))
    wanted = pipe.wide_detail.filter(F.col("order_date").between("2024-12-01", "2024-12-02"))
    assert stored.count() == written.count() == wanted.count() > 0
    assert written.select("sub_trade_id", "profit").exceptAll(wanted.select("sub_trade_id", "profit")).isEmpty()


def stored_lines(spark) -> int:
    return sum(name.startswith("lines-") for name in folder_names(spark, os.path.join(checkpoint_dir(spark), "tables")))


def test_closings_share_one_pass_over_the_sources(spark, sf_small, tmp_path):
    tables, out, before = Tables(spark, sf_small), str(tmp_path), stored_lines(spark)
    closings.close_books(tables, out, ["2024-12-31", "2024-11-30"])
    assert stored_lines(spark) == before + 1
    for day in ("2024-11-30", "2024-12-31"):
        windowed = exports.source_window({spec.name: tables[spec.name] for spec in schemas.EXPORTS}, schemas.PERIOD_START, day)
        alone = Pipeline(tables.with_tables(**windowed)).wide_detail
        found = closings.closed_books(spark, out, day).select(alone.columns)
        assert found.count() == alone.count() > 0
        assert found.exceptAll(alone).isEmpty()


def test_changes_between_runs_share_one_pass_over_the_sources(spark, sf_small):
    before = stored_lines(spark)
    assert not changes.profit_changes(spark, sf_small).isEmpty()
    assert stored_lines(spark) == before + 1


def test_reports_by_sku_are_cut_from_one_aggregate(spark, sf_small):
    days = "2024-12-01", "2024-12-31"
    detail = materialize(Pipeline(Tables(spark, sf_small)).wide_detail, "detail")
    figures = materialize(reports.sku_figures(detail, *days, jobs.range_label(*days)), "figures")
    tables = jobs.period_report_tables(detail, *days, figures)
    for name in ("payable_by_sku", "profit_by_sku", "gmv_by_sku"):
        assert "Exchange" not in tables[name]._jdf.queryExecution().executedPlan().toString(), name
        assert not tables[name].isEmpty()


def test_lines_by_day_are_those_of_the_whole_detail(spark, sf_small):
    given = Pipeline(Tables(spark, sf_small))
    for limit in (3, 250_000):  # with the small one, parcels and days are dealt out to several tasks
        pipe = Pipeline(given.tables, limit, given.ledger, given.prices)
        for days in ((), ("2024-12-01", "2024-12-20")):
            by_day, wanted = pipe.detail_by_day(*days), reports.in_range(pipe.wide_detail, *days)
            assert by_day.columns == wanted.columns
            assert by_day.count() == wanted.count() > 0
            assert by_day.exceptAll(wanted).isEmpty()
