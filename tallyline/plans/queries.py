"""Named queries over a folder of seller tables: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``data_dir`` and composes operators; only the jobs that
must store results (ledger, prices, detail, reports, reconciliation) write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import measures as m
from tallyline.functions import sku as sku_fn
from tallyline.operators import analytics, bills, checks, reconcile, reports
from tallyline.operators import detail as detail_ops
from tallyline.operators import ledger as ledger_ops
from tallyline.operators import prices as price_ops
from tallyline.plans import gate, jobs
from tallyline.plans.pipeline import Pipeline, with_position
from tallyline.session import fresh_store, materialize, store_root
from tallyline.sources import exports, store
from tallyline.sources.archive import Archive
from tallyline.sources.tables import Tables


def _pipe(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline(Tables(spark, data_dir))


# --- sources ---------------------------------------------------------------


def source_window(spark: SparkSession, data_dir: str, start: str = schemas.PERIOD_START,
                  run_date: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Rows kept per raw source for a run date's window."""
    t = Tables(spark, data_dir)
    windowed = exports.source_window({n: t[n] for n in (s.name for s in schemas.EXPORTS)}, start, run_date)
    parts = [windowed[n].agg(F.count("*").alias("rows")).select(F.lit(n).alias("source"), "rows") for n in windowed]
    return checks.union_all(parts)


def load_link_config(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The listings as typed rows; those with an empty range or a blank sheet are also reported.

    The report is the table ``link_problems`` in ``out``, or else in the ``link-config`` folder of the session's store.
    """
    config = price_ops.load_link_config(Tables(spark, data_dir)["link_config"])
    folder = out or os.path.join(store_root(spark), "link-config")
    store.write_table(config.filter("problem is not null"), os.path.join(folder, "link_problems"))
    return config.drop("problem")


def fake_trade_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return detail_ops.fake_trade_set(Tables(spark, data_dir)["fake_trades"])


def manifest_trade_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.manifest_trade_set(Tables(spark, data_dir)["manifest"])


# --- order export parsing ---------------------------------------------------


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_ops.paid_orders(Tables(spark, data_dir)["order_lines"])


def sku_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_ops.sku_primary(Tables(spark, data_dir)["order_lines"])


def sku_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_ops.sku_extended(Tables(spark, data_dir)["order_lines"])


def order_time_columns(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    return ledger_ops.order_time_columns(Tables(spark, data_dir)["order_lines"], zone)


def choose_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    paid = ledger_ops.paid_orders(t["order_lines"]).select("sub_trade_id", "link_id", "sku_raw").distinct()
    lines = paid.select(
        "sub_trade_id",
        "link_id",
        "sku_raw",
        sku_fn.sku_primary(F.col("sku_raw")).alias("sku"),
        sku_fn.sku_extended(F.col("sku_raw")).alias("sku_v2"),
    )
    return detail_ops.choose_sku(lines, t["link_config"]).select("sub_trade_id", "link_id", "sku_raw", "sku")


# --- bills --------------------------------------------------------------------


def successful_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return bills.successful_refunds(Tables(spark, data_dir)["refunds"])


def settlement_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return bills.settlement_by_line(Tables(spark, data_dir)["settlements"])


def credit_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return bills.credit_by_line(Tables(spark, data_dir)["credit"])


def marketing_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return bills.marketing_by_line(Tables(spark, data_dir)["marketing"])


# --- checks -------------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(Tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(Tables(spark, data_dir))


def check_line_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_line_balance(Tables(spark, data_dir)["order_lines"])


def check_order_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_order_balance(Tables(spark, data_dir)["order_lines"])


def check_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_parseable(Tables(spark, data_dir)["order_lines"])


def check_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return checks.check_price_coverage(p.lines_with_sku, p.prices)


def check_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_trade_state(_pipe(spark, data_dir).wide_detail)


def orphan_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.orphan_bills(Tables(spark, data_dir))


def plan_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.plan_name_variants(Tables(spark, data_dir)["marketing"])


def price_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).price_problems


# --- prices -------------------------------------------------------------------


def price_sheet_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return price_ops.price_sheet_slice(t["price_cells"], t["link_config"])


def alias_price_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return price_ops.alias_price_skus(price_ops.price_sheet_slice(t["price_cells"], t["link_config"]), t["link_config"])


def normalize_price_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return price_ops.normalize_price_skus(
        price_ops.price_sheet_slice(t["price_cells"], t["link_config"]), t["link_config"]
    )


def factory_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return price_ops.factory_fallback(price_ops.price_sheet_slice(t["price_cells"], t["link_config"]), t["link_config"])


def price_template(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return with_position(price_ops.price_template(p.lines_with_sku), reports.display_order("price_template"))


# --- ledger-level measures ------------------------------------------------------


def ledger_order(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _pipe(spark, data_dir).ledger.select("sub_trade_id", "created_time", "link_id")
    order = [F.col("created_time").desc(), F.col("link_id").desc(), F.col("sub_trade_id").desc()]
    return with_position(ledger, order).select("sub_trade_id", "position")


def line_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _pipe(spark, data_dir).ledger
    return ledger.select(
        "sub_trade_id", m.commission_fee().alias("commission_fee"), m.commission_rate().alias("commission_rate")
    )


def real_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).ledger.select("sub_trade_id", m.real_refund().alias("real_refund"))


def high_refund(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _pipe(spark, data_dir).ledger.withColumn("real_refund", m.real_refund())
    return ledger.select("sub_trade_id", m.high_refund().alias("high_refund"))


def fake_line_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).ledger_with_fake().select("sub_trade_id", "trade_id", "is_fake")


def line_state(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _pipe(spark, data_dir).ledger_with_fake()
    return lines.select("sub_trade_id", "is_fake", m.pending().alias("pending"), m.trade_done().alias("done"))


def attach_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return detail_ops.attach_prices(p.lines_with_sku, p.prices).select(
        "sub_trade_id", "link_id", "sku", "cost", "postage", "price", "factory"
    )


def real_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return detail_ops.attach_prices(p.lines_with_sku, p.prices).select(
        "sub_trade_id", m.real_discount().alias("real_discount")
    )


def allocate_postage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).allocated().select("sub_trade_id", "tracking_no", "alloc_postage")


def factory_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).wide_detail.select("sub_trade_id", "payable")


def line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pipe(spark, data_dir).wide_detail.select("sub_trade_id", "profit")


def detail_date_slice(spark: SparkSession, data_dir: str, start: str = "2024-12-01", end: str = "2024-12-31") -> DataFrame:
    reports.check_range(start, end)
    wide = _pipe(spark, data_dir).wide_detail
    return reports.in_range(wide, start, end).select("sub_trade_id", "order_date", "payable", "profit")


# --- reports -------------------------------------------------------------------


def payable_by_sku(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.payable_by_sku(_pipe(spark, data_dir).wide_detail, start, end)


def payable_by_factory(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.payable_by_factory(_pipe(spark, data_dir).wide_detail, start, end)


def payable_total(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.payable_total(_pipe(spark, data_dir).wide_detail, start, end)


def profit_by_sku(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.profit_by_sku(_pipe(spark, data_dir).wide_detail, start, end)


def profit_total(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.profit_total(_pipe(spark, data_dir).wide_detail, start, end)


def gmv_by_sku(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.gmv_by_sku(_pipe(spark, data_dir).wide_detail, start, end)


def gmv_total(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.gmv_total(_pipe(spark, data_dir).wide_detail, start, end)


def ad_spend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return reports.ad_spend(Tables(spark, data_dir)["ad_charges"], start, end)


def report_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = reports.payable_by_sku(_pipe(spark, data_dir).wide_detail).select("link_id", "sku", "pending", "lines")
    return with_position(rows, reports.display_order("payable_by_sku"))


# --- statements and dashboards ---------------------------------------------------


def factory_daily_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.factory_daily_payable(_pipe(spark, data_dir).wide_detail)


def cumulative_factory_payable(spark: SparkSession, data_dir: str) -> DataFrame:
    pipe = _pipe(spark, data_dir)
    daily = materialize(analytics.factory_daily_payable(pipe.wide_detail), "daily-payable")
    return analytics.cumulative_factory_payable(daily, pipe.ledger)  # the detail has the ledger's days


def supplier_statement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payable statement per factory, for settling with suppliers month by month."""
    return analytics.supplier_statement_by_month(_pipe(spark, data_dir).wide_detail)


def fee_breakdown_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fee_breakdown_by_listing(_pipe(spark, data_dir).wide_detail)


def plan_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _pipe(spark, data_dir)
    return analytics.plan_spend(p.tables["marketing"], p.ledger)


def unsettled_aging(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    return analytics.unsettled_aging(_pipe(spark, data_dir).ledger_with_fake(), as_of)


def parcel_postage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.parcel_postage_summary(_pipe(spark, data_dir).allocated())


def approx_daily_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_parcels(_pipe(spark, data_dir).ledger)


def commission_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.commission_rate_percentiles(_pipe(spark, data_dir).ledger)


def top_skus_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_skus_by_profit(reports.profit_by_sku(_pipe(spark, data_dir).wide_detail))


# --- reconciliation ------------------------------------------------------------------


def _detail_for_reconcile(spark: SparkSession, data_dir: str):
    p = _pipe(spark, data_dir)
    return p, p.wide_detail


def shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    p, wide = _detail_for_reconcile(spark, data_dir)
    return reconcile.shipped_lines(wide, p.tables["manifest"]).select("sub_trade_id", "trade_id", "factory", "payable")


def missing_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    p, wide = _detail_for_reconcile(spark, data_dir)
    return reconcile.missing_shipments(p.tables["manifest"], wide)


def shipped_total(spark: SparkSession, data_dir: str) -> DataFrame:
    p, wide = _detail_for_reconcile(spark, data_dir)
    return reconcile.shipped_total(reconcile.shipped_lines(wide, p.tables["manifest"]))


def shipped_by_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    p, wide = _detail_for_reconcile(spark, data_dir)
    return reconcile.shipped_by_factory(reconcile.shipped_lines(wide, p.tables["manifest"]))


# --- jobs that store results ---------------------------------------------------------------


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the ledger and the quarantine; return the stored ledger."""
    archive = Archive(spark, fresh_store(spark, "order_ledger"))
    ledger = jobs.write_ledger(_pipe(spark, data_dir), archive)
    archive.commit()
    return ledger


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the price list and its problem report; return the stored price list."""
    archive = Archive(spark, fresh_store(spark, "price_list"))
    prices = jobs.write_prices(_pipe(spark, data_dir), archive)
    archive.commit()
    return prices


def profit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ledger, prices and the detail by creation day; return the stored detail."""
    archive = Archive(spark, fresh_store(spark, "profit_detail"))
    pipe = jobs.stored_pipeline(_pipe(spark, data_dir), archive)
    jobs.write_detail(pipe, archive)
    archive.commit()
    return archive.read("detail").select(*detail_ops.DETAIL_COLUMNS)


def period_reports(spark: SparkSession, data_dir: str, start: str = schemas.PERIOD_START,
                   end: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Store the detail and every period's reports for [start, end]; return the per-period totals."""
    reports.check_range(start, end)
    archive = Archive(spark, fresh_store(spark, "period_reports"))
    pipe = jobs.stored_pipeline(_pipe(spark, data_dir), archive)
    wide = jobs.write_detail(pipe, archive, start, end)
    totals = jobs.write_period_reports(wide, pipe.tables["ad_charges"], archive, start, end)
    archive.commit()
    return totals


def shipment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the detail, then reconcile the stored detail against the manifest."""
    archive = Archive(spark, fresh_store(spark, "shipment_reconciliation"))
    pipe = jobs.stored_pipeline(_pipe(spark, data_dir), archive)
    jobs.write_detail(pipe, archive)
    result = jobs.reconcile_shipments(archive, pipe.tables["manifest"])
    archive.commit()
    return result


def archive_run(spark: SparkSession, data_dir: str, run_date: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    return jobs.archive_run(Tables(spark, data_dir), fresh_store(spark, "archive_run"), run_date)


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return gate.quality_gate(_pipe(spark, data_dir), fresh_store(spark, "quality_gate"), strict)


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    from tallyline.sources import ingest

    return ingest.ingest_folder(spark, data_dir, fresh_store(spark, "ingest_exports"))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid lines left out of the ledger, each with the sorted list of checks that flagged it."""
    q = _pipe(spark, data_dir).quarantine
    return q.groupBy("sub_trade_id", "trade_id").agg(
        F.array_join(F.array_sort(F.collect_set("check_name")), ",").alias("checks")
    )


def settlement_lag_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each listing's settled lines waited for their settlement, to plan cash."""
    p = _pipe(spark, data_dir)
    return analytics.settlement_lag_by_listing(p.ledger, p.tables["settlements"])
