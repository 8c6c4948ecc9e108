"""The quality gate: run every data check, store their violations and a per-check summary.

All checks run even when earlier ones fail.  In strict mode the job fails
after the summary is written if any check found violations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from tallyline.operators import checks
from tallyline.plans.pipeline import Pipeline
from tallyline.sources import store


class QualityGateError(RuntimeError):
    """Raised in strict mode when a check found violations."""


def check_outputs(pipe: Pipeline) -> dict[str, DataFrame]:
    t = pipe.tables
    detail = pipe.wide_detail  # materialises the ledger once; the coverage check below reuses it
    return {
        "not_null": checks.check_not_null(t),
        "unique": checks.check_unique(t),
        "line_balance": checks.check_line_balance(t["order_lines"]),
        "order_balance": checks.check_order_balance(t["order_lines"]),
        "price_coverage": checks.check_price_coverage(pipe.lines_with_sku, pipe.prices),
        "parseable": checks.check_parseable(t["order_lines"]),
        "price_duplicates": pipe.price_problems,
        "trade_state": checks.check_trade_state(detail),
    }


def quality_gate(pipe: Pipeline, out: str, strict: bool = False) -> DataFrame:
    spark = pipe.spark
    counts = []
    for name, violations in check_outputs(pipe).items():
        path = os.path.join(out, "violations", name)
        store.write_table(violations, path)
        counts.append((name, store.read_table(spark, path).count()))
    summary = spark.createDataFrame(
        [(n, c, c == 0) for n, c in counts], "check_name string, violations bigint, passed boolean"
    )
    store.write_table(summary, os.path.join(out, "summary"))
    failed = [n for n, c in counts if c]
    if strict and failed:
        raise QualityGateError(f"checks failed: {failed}")
    return store.read_table(spark, os.path.join(out, "summary"))
