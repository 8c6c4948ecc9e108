"""How many units of each SKU will sell in the next four weeks, to order from the factories in time.

Sales are counted in two-week steps back from the as-of date.  A forecast is a weighted
recent pace times a factor.  Of a short list of such rules, the one is taken that would have
been nearest, in units over all SKUs, for the four weeks that are just over.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.plans.pipeline import Pipeline
from tallyline.session import fresh_store, materialize
from tallyline.sources import store
from tallyline.sources.tables import Tables

STEP_DAYS = 14
STEPS = 8  # sixteen weeks of sales
#: Weights of the pace over the last two, four and eight weeks; the first is to repeat the last four.
PACES = [(0, 1, 0), (1, 0, 0), (0, 0, 1), (0.5, 0.5, 0), (0, 0.5, 0.5), (0.3, 0.3, 0.4)]
FACTORS = [1.0, 1.1, 1.2, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4]
RULES = list(product(PACES, FACTORS))


def _sold(step: int, steps: int) -> Column:
    """Units sold in ``steps`` steps that end ``step`` steps before the as-of date."""
    return sum((F.col(f"s{i}") for i in range(step, step + steps)), F.lit(0))


def _forecast(rule: tuple, step: int) -> Column:
    """Units of the four weeks that start ``step`` steps before the as-of date, from earlier sales only."""
    (two, four, eight), factor = rule
    pace = two * 2.0 * _sold(step, 1) + four * _sold(step, 2) + eight * 0.5 * _sold(step, 4)
    # Returns booked as negative quantities cannot make a forecast negative.
    return F.greatest(F.lit(0.0), F.lit(factor) * pace)


def _misses(sales: DataFrame, rules: list[tuple], step: int) -> list[float]:
    """Summed absolute error of each rule for the four weeks that start ``step`` steps before the as-of date."""
    actual = _sold(step - 2, 2)
    errors = [F.coalesce(F.sum(F.abs(_forecast(r, step) - actual)), F.lit(0.0)).alias(f"e{i}") for i, r in enumerate(rules)]
    return list(sales.agg(*errors).first())


def _best_rule(sales: DataFrame, step: int) -> tuple:
    """The nearest rule for the four weeks that end ``step`` steps before the as-of date."""
    misses = _misses(sales, RULES, step + 2)
    return RULES[misses.index(min(misses))]


def restock(lines: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame]:
    """(forecast, back-test) from sold ``lines`` (link_id, sku, factory, order_date, qty).

    The forecast has one row for each (link_id, sku) sold up to ``as_of``.  The back-test holds the
    summed absolute error, over the four weeks up to ``as_of``, of the rule chosen without them
    and of repeating the four weeks before.  Later lines are not read.
    """
    age = F.datediff(F.lit(as_of).cast("date"), "order_date")
    known = lines.filter(F.col("order_date") <= F.lit(as_of).cast("date")).withColumn("_step", F.floor(age / STEP_DAYS))
    units = [F.coalesce(F.sum(F.when(F.col("_step") == i, F.col("qty"))), F.lit(0)).alias(f"s{i}") for i in range(STEPS)]
    sales = materialize(known.groupBy("link_id", "sku").agg(F.max("factory").alias("factory"), *units), "sales")
    error, repeated = _misses(sales, [_best_rule(sales, 2), RULES[0]], 2)
    tested = lines.sparkSession.createDataFrame([(as_of, error, repeated)], "as_of string, error double, repeated_error double")
    forecast = sales.select(
        "link_id", "sku", "factory", _sold(0, 2).cast("long").alias("units_last"), _forecast(_best_rule(sales, 0), 0).alias("units_next")
    )
    return forecast, tested


def write_restock(pipe: Pipeline, out: str, as_of: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    """Store the forecast over genuine lines and its back-test under ``out``; return the stored forecast."""
    forecast, tested = restock(pipe.priced_lines().filter("not is_fake"), as_of)
    store.write_table(tested, os.path.join(out, "back_test"))
    store.write_table(forecast, os.path.join(out, "forecast"))
    return store.read_table(pipe.spark, os.path.join(out, "forecast"))


def restock_forecast(spark: SparkSession, data_dir: str, as_of: str = schemas.DEFAULT_RUN_DATE) -> DataFrame:
    return write_restock(Pipeline(Tables(spark, data_dir)), fresh_store(spark, "restock"), as_of)
