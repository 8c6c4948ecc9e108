"""Plan shape: no Python evaluation in the main pipeline, no window gathering a whole table, pruned scans."""

from __future__ import annotations

import re

from tallyline.operators import detail as detail_ops
from tallyline.plans import queries
from tallyline.plans.pipeline import Pipeline
from tallyline.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detail_stays_in_the_jvm(spark, sf_small):
    plan = _plan(queries.profit_by_sku(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_no_unpartitioned_window_in_reports(spark, sf_small):
    for df in (queries.payable_by_sku(spark, sf_small), queries.allocate_postage(spark, sf_small),
               queries.cumulative_factory_payable(spark, sf_small)):
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", _plan(df))
        for spec in specs:
            first = spec.split(",")[0].strip()
            # A partitioned window starts with a partition column, not a sort key or the frame.
            assert not first.startswith("specifiedwindowframe") and " ASC" not in first and " DESC" not in first, spec


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(queries.settlement_by_line(spark, sf_small))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "settle_time" not in read


def test_order_export_is_read_once_and_lines_stay_put_for_prices(spark, sf_small):
    pipe = Pipeline(Tables(spark, sf_small))
    assert "order_lines.parquet" not in _plan(pipe.ledger)  # read and stored before, once
    assert not re.search(r"hashpartitioning\(link_id#\d+, sku#\d+", _plan(detail_ops.attach_prices(pipe.lines_with_sku, pipe.prices)))
