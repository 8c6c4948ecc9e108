"""The batch pipeline as lazily composed DataFrames: ledger, prices, detail.

``Pipeline`` builds each stage once per instance and shares it between the
queries and jobs that need it; nothing runs until an action or a write.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import measures
from tallyline.operators import detail as detail_ops
from tallyline.operators import ledger as ledger_ops
from tallyline.operators import prices as price_ops
from tallyline.operators import skew
from tallyline.session import materialize
from tallyline.sources.tables import Tables


class Pipeline:
    """Stages of one run.  ``ledger`` and ``prices`` may be given (for example read from a store).

    With ``runs``, the stages of that many run dates over sources from ``exports.source_windows``: ledger and
    detail hold the lines of every run, told apart by the column ``run``.
    """

    def __init__(
        self,
        tables: Tables,
        max_rows_per_task: int = skew.DEFAULT_MAX_ROWS_PER_TASK,
        ledger: DataFrame | None = None,
        prices: DataFrame | None = None,
        runs: int | None = None,
    ):
        self.tables = tables
        self.max_rows_per_task = max_rows_per_task
        self.runs = runs
        if ledger is not None:
            self.__dict__["ledger_result"] = ledger_ops.LedgerResult(ledger, None)
        if prices is not None:
            self.__dict__["prices"] = prices

    @property
    def spark(self):
        return self.tables.spark

    @cached_property
    def ledger_result(self) -> ledger_ops.LedgerResult:
        return ledger_ops.build_ledger(self.tables, self.runs)

    @property
    def ledger(self) -> DataFrame:
        return self.ledger_result.ledger

    @property
    def quarantine(self) -> DataFrame:
        return self.ledger_result.quarantine

    @cached_property
    def price_rows(self) -> DataFrame:
        return price_ops.price_rows(self.tables["price_cells"], self.tables["link_config"])

    @cached_property
    def prices(self) -> DataFrame:
        """The price list, stored so that its measured size decides how lines are joined to it."""
        return materialize(price_ops.price_list(self.price_rows), "prices")

    @cached_property
    def price_problems(self) -> DataFrame:
        return price_ops.price_duplicates(self.price_rows)

    @cached_property
    def lines_with_sku(self) -> DataFrame:
        """Ledger lines with the SKU form their listing is priced by."""
        return detail_ops.choose_sku(self.ledger, self.tables["link_config"])

    @cached_property
    def _charged_lines(self) -> DataFrame:
        return detail_ops.charged_lines(
            self.ledger, self.prices, self.tables["link_config"], self.tables["fake_trades"], self.max_rows_per_task, self.runs
        )

    @cached_property
    def wide_detail(self) -> DataFrame:
        return detail_ops.measure(self._charged_lines)

    def detail_by_day(self, start=None, end=None) -> DataFrame:
        """``wide_detail`` of the days in [start, end], lines of a day together; they move once, before the measures widen them."""
        settings = self.tables["link_config"], self.tables["fake_trades"]
        lines = detail_ops.charged_lines_by_day(self.ledger, self.prices, *settings, start, end, self.max_rows_per_task, self.runs)
        return detail_ops.measure(lines)

    def line_states(self) -> DataFrame:
        """Ledger lines with ``pending`` and ``done``, which need neither prices nor postage."""
        return self.ledger_with_fake().withColumns({"pending": measures.pending(), "done": measures.trade_done()})

    @property
    def detail(self) -> DataFrame:
        return detail_ops.profit_detail(self.wide_detail)

    def ledger_with_fake(self) -> DataFrame:
        return detail_ops.flag_fake(self.ledger, self.tables["fake_trades"])

    def priced_lines(self) -> DataFrame:
        """Ledger lines with chosen SKU, prices and fake flag, without postage allocation."""
        return detail_ops.attach_prices(detail_ops.choose_sku(self.ledger_with_fake(), self.tables["link_config"]), self.prices)

    def allocated(self) -> DataFrame:
        """Ledger lines with price-list postage and allocated postage (no fake flag needed)."""
        lines = detail_ops.attach_prices(detail_ops.choose_sku(self.ledger, self.tables["link_config"]), self.prices)
        return detail_ops.allocate_postage(lines, self.max_rows_per_task)


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows from 1 in a total order without gathering them into one task.

    The rows are range-partitioned and sorted, each row takes its partition id
    and index, and the result is materialised (so the sampled range boundaries
    are fixed).  Offsets come from the per-partition counts, a table with one
    row per partition, which is broadcast back.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    fixed = materialize(sorted_rows, "positions")
    counts = fixed.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: the running offset window and the broadcast are bounded by the partition count.
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return (
        fixed.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_off")
    )
