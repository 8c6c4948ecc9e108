"""The order ledger: one validated row per paid sub-order with its bills attached.

Plan shape: the order export is partitioned by ``sub_trade_id`` once and de-duplicated there; the five
bills are stacked, de-duplicated and reduced to one row per line in a single aggregate, and that and
the successful refunds are left-joined on the same key, so whole order rows are shuffled once.  The joined
lines are stored; whether a line's parent order balances is looked up in the short list of parents that do not.
Data checks ride along as flag columns and flagged lines go to quarantine instead of the ledger.

The ledgers of several run dates come out of the same plan: source rows are shuffled once and only then
repeated for every run that sees them, next to each other, where they compress to little.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions import sku as sku_fn
from tallyline.functions import times
from tallyline.functions.measures import sum_money
from tallyline.operators import bills, checks
from tallyline.session import materialize

LEDGER_COLUMNS = [
    "sub_trade_id",
    "trade_id",
    "order_status",
    "qty",
    "paid",
    "refund",
    "sku",
    "sku_v2",
    "link_id",
    "created_time",
    "order_date",
    "tracking_no",
    "settled",
    "category",
    "insurance_fee",
    "plan_names",
    "plan_fee",
    "promotion_rate",
    "promotion_fee",
    "credit_fee",
    "shipping_status",
    "refund_status",
]

PAID_ORDER_COLUMNS = [
    "sub_trade_id",
    "trade_id",
    "payment_id",
    "paid",
    "refund",
    "order_status",
    "qty",
    "sku_raw",
    "link_id",
    "created_time",
    "tracking_no",
]


def paid_orders(order_lines: DataFrame) -> DataFrame:
    """Distinct paid order rows with the columns the ledger needs; refund null as 0, tracking null as ''."""
    return checks.paid_lines(order_lines).select(*PAID_ORDER_COLUMNS)


def sku_primary(order_lines: DataFrame) -> DataFrame:
    return order_lines.select("sub_trade_id", "sku_raw").distinct().withColumn("sku", sku_fn.sku_primary(F.col("sku_raw")))


def sku_extended(order_lines: DataFrame) -> DataFrame:
    return order_lines.select("sub_trade_id", "sku_raw").distinct().withColumn("sku_v2", sku_fn.sku_extended(F.col("sku_raw")))


def order_time_columns(order_lines: DataFrame, zone: str = "UTC") -> DataFrame:
    ts = times.parse_created(F.col("created_time"))
    return (
        order_lines.select("sub_trade_id", "created_time")
        .distinct()
        .select(
            "sub_trade_id",
            "created_time",
            ts.alias("created_ts"),
            F.to_date(ts).alias("order_date"),
            times.epoch_seconds(ts, zone).alias("created_epoch"),
        )
    )


@dataclass
class LedgerResult:
    ledger: DataFrame
    quarantine: DataFrame | None  # sub_trade_id, trade_id, check_name; None where the ledger was given


def _any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


# Each bill as (source tag, record id, sub-order, amount, text, plan id, "a needed column is null").
_BILL_ROWS = {
    "s": ("settlements", "settle_id", "settled", None, None),
    "i": ("insurance", "bill_id", "insurance_fee", "category", None),
    "m": ("marketing", "bill_id", "plan_fee", "plan_name", "plan_id"),
    "p": ("promotion", "bill_id", "promotion_fee", "promotion_rate", None),
    "c": ("credit", "bill_id", "credit_fee", None, None),
}


def for_each_run(rows: DataFrame, runs: int) -> DataFrame:
    """Each row once for every run from its ``first_run`` on, as the column ``run``."""
    return rows.withColumn("run", F.explode(F.sequence("first_run", F.lit(runs - 1)))).drop("first_run")


def attach_to_lines(lines: DataFrame, values: DataFrame, name: str, runs: int | None) -> DataFrame:
    """Left-join values by line; those of several runs as one map ``name`` from run to values, so that lines stay where they are."""
    if runs:
        of_run = F.struct("run", F.struct(*[c for c in values.columns if c not in line_key(runs)]))
        values = values.groupBy("sub_trade_id").agg(F.map_from_entries(F.collect_list(of_run)).alias(name))
    return lines.join(values, "sub_trade_id", "left")


def stacked_bills(tables, *more: str) -> DataFrame:
    """The five bills stacked into one table: (src, rid, sub_trade_id, amount, text, plan_id, nn) and the columns ``more``."""
    parts = []
    for tag, (name, rid, amount, text, plan) in _BILL_ROWS.items():
        needed = checks.NOT_NULL_COLUMNS[name]
        parts.append(
            tables[name].select(
                F.lit(tag).alias("src"),
                F.col(rid).alias("rid"),
                "sub_trade_id",
                F.col(amount).cast(schemas.MONEY).alias("amount"),
                (F.col(text) if text else F.lit(None)).cast("string").alias("text"),
                (F.col(plan) if plan else F.lit(None)).cast("string").alias("plan_id"),
                _any_null(needed).alias("nn"),
                *more,
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def bills_by_line(tables, runs: int | None = None) -> DataFrame:
    """All bill values and flags of a sub-order from one de-duplication and one aggregate.

    Copies of a bill row (same source and record id) name the same sub-order, so one shuffle by
    sub-order serves both and the join after them.  Per source it yields the line's values
    (sums for settlements and marketing, the single row's values for the
    one-row bills), ``_X_nn`` (a needed column is null) and ``_X_uq`` (more than
    one distinct bill where at most one is allowed).  With ``runs``, all of it for each run.
    """
    line = line_key(runs)
    rows = stacked_bills(tables, *(["first_run"] if runs else [])).filter(F.col("sub_trade_id").isNotNull()).repartition("sub_trade_id")
    rows = (for_each_run(rows, runs) if runs else rows).dropDuplicates([*line, "src", "rid"])

    def of(tag: str, c: str) -> Column:
        return F.when(F.col("src") == tag, F.col(c))

    def one(tag: str, c: str) -> Column:
        return F.min_by(of(tag, c), of(tag, "rid"))

    names = F.array_sort(F.collect_set(of("m", "text")))
    aggs = [
        sum_money(F.sum(of("s", "amount"))).alias("settled"),
        one("i", "text").alias("category"),
        one("i", "amount").alias("insurance_fee"),
        F.when(F.size(names) > 0, F.array_join(names, "|")).alias("plan_names"),
        sum_money(F.sum(of("m", "amount"))).alias("plan_fee"),
        one("p", "text").alias("promotion_rate"),
        one("p", "amount").alias("promotion_fee"),
        one("c", "amount").alias("credit_fee"),
    ]
    for tag in _BILL_ROWS:
        aggs.append(F.bool_or((F.col("src") == tag) & F.col("nn")).alias(f"_{tag}_nn"))
    for tag in ("i", "p", "c"):
        aggs.append((F.count_if(F.col("src") == tag) > 1).alias(f"_{tag}_uq"))
    return rows.groupBy(*line).agg(*aggs)


def order_rows(order_lines: DataFrame, *more: str) -> DataFrame:
    """Order rows as the ledger takes them, narrower than in the export: equal where, and only where, whole rows are.

    Columns that only enter a check, or only tell rows apart, are long texts for the most part.  The checks'
    outcomes and one 64-bit hash stand for them.
    """
    kept = ["sub_trade_id", "trade_id", "order_status", "qty", "paid", "order_paid", "refund", "sku_raw", "link_id", "tracking_no"]
    others = [c for c in schemas.ORDER_LINES.columns if c not in kept]
    tol = F.lit(schemas.TOLERANCE).cast("decimal(10,4)")
    balanced = F.coalesce(F.abs(F.col("goods_fee") + F.col("buyer_postage") - F.col("total_fee")) < tol, F.lit(False))
    return order_lines.select(
        *kept,
        times.parse_created(F.col("created_time")).alias("_created"),
        F.col("payment_id").isNotNull().alias("_is_paid"),
        _any_null(checks.NOT_NULL_COLUMNS["order_lines"]).alias("_o_nn"),
        (~balanced).alias("_o_lb"),
        # Hashing passes over nulls, so it is told where they are.
        F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("_others"),
        *more,
    )


def line_key(runs: int | None) -> list[str]:
    return ["sub_trade_id", "run"] if runs else ["sub_trade_id"]


def build_ledger(tables, runs: int | None = None) -> LedgerResult:
    """Validate the export and bills and join them into one ledger row per clean paid sub-order.

    The checks run fused into the plan: row-level checks are columns, the
    order-line uniqueness check is a count over the sub-order partitioning the
    bill join uses anyway, and the bills' null and uniqueness flags come out of
    the same per-line aggregate that supplies their values.  Only the parent
    balance check needs its own aggregate (by trade_id).

    With ``runs``, the sources come from ``exports.source_windows`` for that many run dates; ledger and
    quarantine then hold the rows of every run, told apart by the column ``run``.
    """
    line, run = line_key(runs), ["run"] if runs else []
    # Repeated rows share their sub-order, so one shuffle serves the de-duplication, the row count and the joins.
    rows = order_rows(tables["order_lines"], *(["first_run"] if runs else []))
    distinct = checks.distinct_orders(rows.repartition("sub_trade_id"))

    parsed = (
        distinct.withColumn("refund", F.coalesce(F.col("refund"), F.lit(0).cast(schemas.MONEY)))
        .withColumn("tracking_no", F.coalesce(F.col("tracking_no"), F.lit("")))
        .withColumn("_pairs", sku_fn.sku_pairs(F.col("sku_raw")))
    )
    pairs = F.col("_pairs")

    parseable = sku_fn.sku_parse_ok(F.col("sku_raw"), pairs=pairs) & F.col("_created").isNotNull()

    lines = parsed.select(
        "sub_trade_id",
        "trade_id",
        "order_status",
        "qty",
        "paid",
        "refund",
        sku_fn.sku_primary(F.col("sku_raw"), pairs=pairs).alias("sku"),
        sku_fn.sku_extended(F.col("sku_raw"), pairs=pairs).alias("sku_v2"),
        "link_id",
        F.col("_created").alias("created_time"),
        F.to_date(F.col("_created")).alias("order_date"),
        "tracking_no",
        "_o_nn",
        "_o_lb",
        (~parseable).alias("_o_pa"),
        "order_paid",
        "_is_paid",
        *(["first_run"] if runs else []),
    )

    ok_refunds = tables["refunds"].filter(
        (F.col("refund_status") == F.lit(schemas.REFUND_OK))
        & F.col("sub_trade_id").isNotNull()
        & F.col("shipping_status").isNotNull()
    )
    ok_refunds = for_each_run(ok_refunds.repartition("sub_trade_id"), runs) if runs else ok_refunds
    refunds = ok_refunds.groupBy(*line).agg(
        F.min("shipping_status").alias("shipping_status"),
        F.lit(schemas.REFUND_OK).alias("refund_status"),
        (F.min("shipping_status") != F.max("shipping_status")).alias("_r_uq"),
    )

    lines = attach_to_lines(lines, bills_by_line(tables, runs), "_bills", runs)
    lines = attach_to_lines(lines, refunds, "_refunds", runs)
    if runs:
        of_run = {name: F.try_element_at(name, F.col("run")) for name in ("_bills", "_refunds")}
        lines = for_each_run(lines, runs).withColumns(of_run).select("*", "_bills.*", "_refunds.*").drop(*of_run)
    lines = lines.withColumn("_o_uq", F.count("*").over(Window.partitionBy(*line)) > 1)

    # Stored once: the parent balance, which counts unpaid lines too, and every use of the ledger read it.
    stored = materialize(lines, "lines")
    # Few parents fail.  Stored, their measured size lets the lines stay where they are in this join.
    payments = stored.select("trade_id", "run", "order_paid", "paid").repartition("trade_id") if runs else stored
    bad_parents = materialize(checks.unbalanced_parents(payments, *run).select("trade_id", *run, F.lit(True).alias("_o_ob")), "unbalanced")
    joined = stored.filter("_is_paid").join(bad_parents, ["trade_id", *run], "left")

    def flag(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    not_null = reduce(lambda a, b: a | b, [flag(f"_{t}_nn") for t in ("o", "s", "i", "m", "p", "c")])
    unique = reduce(lambda a, b: a | b, [flag(f"_{t}_uq") for t in ("o", "i", "p", "c", "r")])
    check_names = F.filter(
        F.array(
            F.when(not_null, F.lit("not_null")),
            F.when(unique, F.lit("unique")),
            F.when(flag("_o_lb"), F.lit("line_balance")),
            F.when(flag("_o_pa"), F.lit("parseable")),
            F.when(flag("_o_ob"), F.lit("order_balance")),
        ),
        lambda x: x.isNotNull(),
    )
    joined = joined.withColumn("_checks", check_names).select(*LEDGER_COLUMNS, *run, "_checks")
    ledger = joined.filter(F.size("_checks") == 0).select(*LEDGER_COLUMNS, *run)
    quarantine = joined.filter(F.size("_checks") > 0).select(
        "sub_trade_id", "trade_id", *run, F.explode("_checks").alias("check_name")
    )
    return LedgerResult(ledger, quarantine)


def order_ledger(tables) -> DataFrame:
    return build_ledger(tables).ledger
