"""The profit detail: every ledger line priced, flagged, charged postage and measured.

Postage allocation needs, per parcel, the newest line that was not refunded as
unshipped.  Instead of a window over each parcel (all untracked lines share the
parcel key '', which would put them in one task), the cut-off is a partial
aggregate per parcel joined back so that no task gets a large parcel whole (``skew.attach_small_values``).
Allocation always runs over the whole ledger, before any date slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import measures as m
from tallyline.operators import skew
from tallyline.operators.reports import in_range
from tallyline.session import materialize

DETAIL_COLUMNS = [
    "sub_trade_id",
    "trade_id",
    "order_date",
    "link_id",
    "sku",
    "factory",
    "cost",
    "price",
    "alloc_postage",
    "is_fake",
    "commission_fee",
    "commission_rate",
    "real_discount",
    "pending",
    "real_refund",
    "payable",
    "done",
    "profit",
    "high_refund",
]


def _order_key() -> F.Column:
    # The canonical ledger order, newest first: creation time, listing, sub-order.
    return F.struct("created_time", "link_id", "sub_trade_id")


def choose_sku(ledger: DataFrame, link_config: DataFrame) -> DataFrame:
    """The SKU form each line's listing is priced by: extended where use_v2, primary otherwise."""
    flags = link_config.select("link_id", F.col("use_v2").alias("_use_v2"))
    return (
        ledger.join(flags, "link_id", "left")
        .withColumn("sku", F.when(F.coalesce(F.col("_use_v2"), F.lit(False)), F.col("sku_v2")).otherwise(F.col("sku")))
        .drop("_use_v2")
    )


def attach_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost, price-list postage, list price and factory by (link_id, sku); null when unpriced."""
    return lines.join(prices.select("link_id", "sku", "cost", "postage", "price", "factory"), ["link_id", "sku"], "left")


def fake_trade_set(fake_trades: DataFrame) -> DataFrame:
    return fake_trades.filter(F.col("trade_id").isNotNull()).select("trade_id").distinct()


def flag_fake(lines: DataFrame, fake_trades: DataFrame) -> DataFrame:
    """is_fake: the parent order is listed as non-genuine (exact text); never null."""
    fakes = fake_trade_set(fake_trades).withColumn("_fake", F.lit(True))
    return lines.join(fakes, "trade_id", "left").withColumn("is_fake", F.coalesce(F.col("_fake"), F.lit(False))).drop("_fake")


def allocate_postage(lines: DataFrame, max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Charge each parcel's postage newest first, up to and including its first line not refunded as unshipped."""
    return charge_postage(mark_bearers(lines, max_rows_per_task))


def mark_bearers(lines: DataFrame, max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK, runs: int | None = None) -> DataFrame:
    """``lines`` with ``_bears``: whether the line is charged its postage.  Needs no prices.

    Per parcel the cut-off is the greatest order key among lines whose shipping
    status is not UNSHIPPED (null counts as shipped).  A line keeps its postage
    when the parcel has no cut-off or the line is at or above it; later lines get 0.
    With ``runs``, lines carry their ``run``, and a parcel has a cut-off in each.
    """
    shared = parcel_cutoffs(lines, runs)
    joined = skew.attach_small_values(lines, shared, "tracking_no", "_n", "sub_trade_id", max_rows_per_task)
    return _compare_with_cutoff(joined, runs)


def parcel_cutoffs(lines: DataFrame, runs: int | None = None, *more: F.Column) -> DataFrame:
    """(tracking_no, _cutoffs: one for each run, _n: lines, and ``more`` aggregates) of parcels with several lines."""
    uses_up = ~m.is_unshipped()
    of_run = [F.col("run") == place for place in range(runs)] if runs else [F.lit(True)]
    per_parcel = lines.groupBy("tracking_no").agg(
        F.array(*[F.max(F.when(uses_up & here, _order_key())) for here in of_run]).alias("_cutoffs"),
        F.array_max(F.array(*[F.count_if(here) for here in of_run])).alias("_together"),
        F.count("*").alias("_n"),
        *more,
    )
    # A line alone in its parcel is always charged.
    return per_parcel.filter("_together > 1").drop("_together")


def _compare_with_cutoff(lines: DataFrame, runs: int | None) -> DataFrame:
    lines = lines.withColumn("_cutoff", F.col("_cutoffs")[F.col("run") if runs else 0]).drop("_cutoffs")
    return lines.withColumn("_bears", F.col("_cutoff").isNull() | (_order_key() >= F.col("_cutoff"))).drop("_cutoff")


def charge_postage(lines: DataFrame) -> DataFrame:
    """alloc_postage: the price list's postage on the lines that ``mark_bearers`` found, 0 on the others."""
    return lines.withColumn("alloc_postage", F.when(F.col("_bears"), F.col("postage")).otherwise(F.lit(0)).cast(m.MONEY)).drop("_bears")


def measure(lines: DataFrame) -> DataFrame:
    """Derive the per-line measures on priced, flagged, postage-allocated lines."""
    first = lines.withColumns(
        {
            "commission_fee": m.commission_fee(),
            "real_discount": m.real_discount(),
            "pending": m.pending(),
            "real_refund": m.real_refund(),
            "payable": m.factory_payable(),
            "done": m.trade_done(),
        }
    )
    return first.withColumns(
        {
            "commission_rate": m.commission_rate(F.col("commission_fee")),
            "profit": m.line_profit(),
            "high_refund": m.high_refund(),
        }
    )


def charged_lines(
    ledger: DataFrame,
    prices: DataFrame,
    link_config: DataFrame,
    fake_trades: DataFrame,
    max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK,
    runs: int | None = None,
) -> DataFrame:
    """Ledger lines with SKU, prices, fake flag and postage; lines move between tasks before prices widen them."""
    lines = mark_bearers(choose_sku(ledger, link_config), max_rows_per_task, runs)
    return charge_postage(flag_fake(attach_prices(lines, prices), fake_trades))


def charged_lines_by_day(
    ledger: DataFrame,
    prices: DataFrame,
    link_config: DataFrame,
    fake_trades: DataFrame,
    start=None,
    end=None,
    max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK,
    runs: int | None = None,
) -> DataFrame:
    """``charged_lines`` of the days in [start, end], those of a day together, ready to be stored by day.

    Postage follows from the lines of all days, but only parcels' cut-offs move for it: they go to the days that their lines are on.
    """
    cutoffs = materialize(parcel_cutoffs(ledger, runs, F.collect_set("order_date").alias("order_date")), "cutoffs")
    wanted = in_range(ledger, start, end)
    lines = flag_fake(attach_prices(choose_sku(wanted, link_config), prices), fake_trades)
    sizes = wanted.groupBy("order_date").count()
    joined = skew.attach_by_day(lines, cutoffs, "tracking_no", "_n", "sub_trade_id", "order_date", sizes, max_rows_per_task)
    return charge_postage(_compare_with_cutoff(joined, runs))


def wide_detail(
    ledger: DataFrame,
    prices: DataFrame,
    link_config: DataFrame,
    fake_trades: DataFrame,
    max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """The detail with every ledger column kept, for reports and reconciliation."""
    return measure(charged_lines(ledger, prices, link_config, fake_trades, max_rows_per_task))


def profit_detail(wide: DataFrame) -> DataFrame:
    return wide.select(*DETAIL_COLUMNS)
