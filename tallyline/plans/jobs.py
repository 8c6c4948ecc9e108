"""Jobs that store their results: ledger, prices, detail, period reports, reconciliation, archive runs.

Each job writes to an archive in the folder it is given and commits once, at its
end, so readers never see half of a run.  A result used by several outputs is
written once and read back, which both cuts its lineage (a lost executor does not
recompute the ledger) and keeps the outputs consistent with each other.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import sum_money
from tallyline.operators import checks, reconcile, reports
from tallyline.operators import prices as price_ops
from tallyline.plans import gate, ranges
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources import exports
from tallyline.sources.archive import Archive
from tallyline.sources.delivered import delivered_tables
from tallyline.sources.tables import Tables


def _date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


# --- ledger and prices ----------------------------------------------------------


def write_ledger(pipe: Pipeline, archive: Archive) -> DataFrame:
    """Write the ledger and the quarantine of flagged sub-orders; return the stored ledger."""
    archive.write(pipe.quarantine, "quarantine")
    return archive.write(pipe.ledger, "ledger")


def write_prices(pipe: Pipeline, archive: Archive) -> DataFrame:
    """Write the price list and its problem report (duplicate and incomplete pairs); return the price list."""
    rows = materialize(pipe.price_rows, "price-rows")
    archive.write(price_ops.price_duplicates(rows), "price_problems")
    return archive.write(price_ops.price_list(rows), "prices")


# --- detail ------------------------------------------------------------------------


def stored_pipeline(pipe: Pipeline, archive: Archive) -> Pipeline:
    """A pipeline whose ledger and prices are the stored tables (written first)."""
    ledger = write_ledger(pipe, archive)
    prices = write_prices(pipe, archive)
    return Pipeline(pipe.tables, pipe.max_rows_per_task, ledger=ledger, prices=prices)


def days_between(start, end) -> list[str]:
    return [(_date(start) + dt.timedelta(days=i)).isoformat() for i in range((_date(end) - _date(start)).days + 1)]


def write_detail(pipe: Pipeline, archive: Archive, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """Compute the detail on the whole ledger, store it by day, report unpriced pairs and impossible states.

    Only the days of [start, end] are written and replaced (with no range, the whole detail); days of the range
    that became empty hold no lines.  Returns the lines written.  The two checks cover the lines of all days.
    """
    days = days_between(start, end) if start and end else None
    wide = archive.write(pipe.detail_by_day(start, end) if days else pipe.detail_by_day(), "detail", "order_date", days, fmt)
    archive.write(checks.check_price_coverage(pipe.lines_with_sku, pipe.prices), "unpriced")
    archive.write(checks.check_trade_state(pipe.line_states()), "trade_state")
    return wide


# --- period reports ------------------------------------------------------------------


def range_label(start, end) -> str:
    """Partition name of a whole-range report, e.g. '2024-10-19_to_2025-01-31'."""
    return f"{_date(start).isoformat()}_to_{_date(end).isoformat()}"


def period_report_tables(detail: DataFrame, start, end, figures: DataFrame | None = None) -> dict[str, DataFrame]:
    """Payable by SKU and by factory, profit by SKU and GMV by SKU for every day and for the range.

    ``period`` is a day, or the range label.  The reports by SKU are cut from ``figures``, the range's
    ``reports.sku_figures``; the one by factory has few rows and comes from the detail.
    """
    label = range_label(start, end)
    if figures is None:
        figures = reports.sku_figures(detail, start, end, label)

    def side(name: str, pending: bool) -> F.Column:
        return F.struct(F.lit(pending).alias("pending"), *[F.col(f"{name}_{c}").alias(c) for c in ("lines", "payable", "paid", "refund")])

    pay_sku = (
        figures.filter(F.col("link_id").isNotNull() & F.col("sku").isNotNull())
        .select("link_id", "sku", F.explode(F.array(side("owed", True), side("other", False))).alias("side"), "period")
        .select("link_id", "sku", "side.*", "period")
        .filter("lines > 0")
    )
    profit_sku = figures.select("link_id", "sku", *reports.PROFIT_COLUMNS, "period")
    gmv_sku = figures.select(
        "link_id",
        "sku",
        (F.col("owed_lines") + F.col("other_lines")).alias("lines"),
        reports.both_sides("paid").alias("gmv"),
        reports.both_sides("refund").alias("refund"),
        "period",
    ).filter("lines > 0")
    pay_factory = (
        reports.genuine(reports.in_range(detail, start, end))
        .filter(F.col("factory").isNotNull())
        .groupingSets([["order_date", "factory", "pending"], ["factory", "pending"]], "order_date", "factory", "pending")
        .agg(
            F.count("*").alias("lines"),
            sum_money(F.sum("payable")).alias("payable"),
            sum_money(F.sum("paid")).alias("paid"),
            sum_money(F.sum("refund")).alias("refund"),
            F.when(F.grouping("order_date") == 1, F.lit(label)).otherwise(F.date_format("order_date", "yyyy-MM-dd")).alias("period"),
        )
        .drop("order_date")
    )
    return {
        "payable_by_sku": pay_sku,
        "payable_by_factory": pay_factory,
        "profit_by_sku": profit_sku,
        "gmv_by_sku": gmv_sku,
    }


def write_period_reports(detail: DataFrame, ad_charges: DataFrame, archive: Archive, start, end, fmt: str = "parquet") -> DataFrame:
    """Write every period's reports and the totals table, as Parquet or CSV; return the stored totals."""
    reports.check_range(start, end)
    label = range_label(start, end)
    periods = [*days_between(start, end), label]
    # Stored with the rows of a period together, so that each report has few files for each period.
    figures = materialize(reports.sku_figures(detail, start, end, label).hint("rebalance", "period"), "sku-figures")
    for name, table in period_report_tables(detail, start, end, figures).items():
        if name in reports.REPORT_ORDER:  # display order inside each period's files, without a global sort
            table = table.sortWithinPartitions(F.col("period"), *reports.display_order(name))
        else:
            table = table.hint("rebalance", "period")
        archive.write(table, f"reports/{name}", "period", periods, fmt)
    totals = reports.totals_of(figures, ad_charges, start, end, label)
    # What was charged on each day, so that other ranges can be added up from their days.
    charged = reports.ad_spend_by_day(ad_charges).withColumnRenamed("charge_date", "period")
    totals = totals.join(charged, "period", "left").withColumn("charged", F.coalesce("ad_spend", "charged", F.lit(0).cast(schemas.SUM_MONEY)))
    return archive.write(totals, "reports/totals", "period", periods, fmt).select(
        F.when(F.col("period") == label, F.lit("all")).otherwise(F.col("period")).alias("period"),
        "lines", "payable_total", "profit_total", "gmv", "refund", "ad_spend",
    )


# --- reconciliation --------------------------------------------------------------------


def reconcile_shipments(archive: Archive, manifest: DataFrame) -> DataFrame:
    """Match the stored detail with the manifest; write the shipment view, missing ids and totals."""
    detail = archive.read("detail")
    lines = materialize(reconcile.shipped_lines(detail, manifest), "shipped-lines")
    archive.write(reconcile.shipment_view(lines), "shipment_view")
    archive.write(reconcile.missing_shipments(manifest, detail), "missing_shipments")
    archive.write(reconcile.shipped_total(lines), "shipped_total")
    archive.write(reconcile.shipped_by_factory(lines), "shipped_by_factory")
    return archive.write(reconcile.shipment_reconciliation(lines), "shipment_reconciliation")


# --- archive runs -------------------------------------------------------------------------


def archive_run(tables: Tables, out: str, run_date: str = schemas.DEFAULT_RUN_DATE,
                start: str = schemas.PERIOD_START) -> DataFrame:
    """The scheduled run: window the sources by run date, then ledger, prices, detail and reports from start."""
    windowed = exports.source_window({n: tables[n] for n in (s.name for s in schemas.EXPORTS)}, start, run_date)
    archive = Archive(tables.spark, out)
    pipe = stored_pipeline(Pipeline(tables.with_tables(**windowed)), archive)
    wide = write_detail(pipe, archive, start, run_date)
    totals = write_period_reports(wide, windowed["ad_charges"], archive, start, run_date)
    archive.commit()
    return totals.filter(F.col("period") == "all")


def run_from_files(spark: SparkSession, folder: str, out: str, start: str = schemas.PERIOD_START,
                   end: str = schemas.DEFAULT_RUN_DATE, fmt: str = "parquet", strict: bool = False) -> DataFrame:
    """The whole archive from a delivery of workbooks and JSON settings; returns the totals of every day and of the range.

    ``fmt`` is the format of detail and reports: parquet or csv.  A strict run stops before it writes any of them if
    a data check fails.  The delivery holds the rows of the wanted period, so nothing is left out by date;
    advertising charges come without dates and count for the range as a whole.
    """
    reports.check_range(start, end)
    tables = delivered_tables(spark, folder)
    pipe = Pipeline(tables)
    if strict:
        gate.quality_gate(pipe, os.path.join(out, "checks"), strict=True)
    archive = Archive(spark, out)
    pipe = stored_pipeline(pipe, archive)
    wide = write_detail(pipe, archive, start, end, fmt)
    charges = tables["ad_charges"].withColumn("charge_time", exports.day_start(start))
    totals = write_period_reports(wide, charges, archive, start, end, fmt)
    archive.commit()
    return totals


def archive_refresh(tables: Tables, out: str, start, end) -> DataFrame:
    """Rerun detail and reports for [start, end] over current inputs, replacing only those days.

    The detail is always computed from the full ledger before slicing, so late
    bills and postage moved by new lines are reflected.  Reports of longer ranges that hold
    some of these days are brought up to date too.  Readers see all of it change at once.
    """
    reports.check_range(start, end)
    archive = Archive(tables.spark, out)
    pipe = stored_pipeline(Pipeline(tables), archive)
    wide = write_detail(pipe, archive, start, end)
    write_period_reports(wide, tables["ad_charges"], archive, start, end)
    ranges.update_ranges(archive, start, end)
    archive.commit()
    return stored_days(archive)


def stored_days(archive: Archive) -> DataFrame:
    """Line count and summed profit per stored order_date."""
    return archive.read("detail").groupBy("order_date").agg(
        F.count("*").alias("lines"), sum_money(F.sum("profit")).alias("profit")
    )
