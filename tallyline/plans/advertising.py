"""Advertising spend shared out over the lines sold after each charge, and what profit it leaves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline import schemas
from tallyline.functions.measures import sum_money
from tallyline.plans.pipeline import Pipeline, with_position
from tallyline.session import materialize
from tallyline.sources.tables import Tables

WHOLE = "decimal(19,0)"  # cents; a product of two fits exactly in 38 digits


def debits_by_time(ad_charges: DataFrame) -> DataFrame:
    """(charge_time, spend in cents): debits of the same time as one; those without an amount do not count."""
    debits = ad_charges.filter((F.col("direction") == schemas.AD_DEBIT) & F.col("amount").isNotNull() & F.col("charge_time").isNotNull())
    return debits.groupBy("charge_time").agg((F.sum("amount") * 100).cast(WHOLE).alias("spend"))


def latest_charge(lines: DataFrame, charges: DataFrame) -> DataFrame:
    """``lines`` (created_time) with ``charge_time``: that of the latest of ``charges`` up to then, null where none is.

    Both sides meet on the hour: an hour's row holds the times charged in it and the latest one before it.  There is
    one such row for each hour of the calendar, so lines are neither sorted nor compared with all charges.
    """
    hour = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz")
    first, last = charges.agg(F.min("charge_time")).first()[0], lines.agg(F.max("created_time")).first()[0]
    if first is None or last is None or first > last:
        return lines.withColumn("charge_time", F.lit(None).cast("timestamp_ntz"))
    times = charges.groupBy(hour(F.col("charge_time")).alias("hour")).agg(F.sort_array(F.collect_set("charge_time")).alias("times"))
    steps = F.sequence(*[hour(F.lit(t).cast("timestamp_ntz")) for t in (first, last)], F.expr("interval 1 hour"))
    hours = lines.sparkSession.range(1).select(F.explode(steps).alias("hour")).join(times, "hour", "left")
    # One row for each hour of the calendar: small at any volume of orders and charges.
    earlier = Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    lookup = hours.withColumn("before", F.last(F.element_at("times", -1), ignorenulls=True).over(earlier))
    inside = F.array_max(F.filter("times", lambda t: t <= F.col("created_time")))
    found = lines.withColumn("hour", hour(F.col("created_time"))).join(lookup, "hour", "left")
    return found.withColumn("charge_time", F.coalesce(inside, "before")).drop("hour", "times", "before")


def share_spend(lines: DataFrame, ad_charges: DataFrame) -> DataFrame:
    """``lines`` (sub_trade_id, created_time, paid, any more) with ``ad_share``, and one row with what no line bears.

    The lines created from a charge on until the next one bear it in proportion to paid (below 0 as 0), or equally where nobody
    paid.  Shares are rounded down to cents, and the cents left over go one each to the lines that paid most, ties
    by sub_trade_id.  Places in that order come from one distributed sort, so a charge may hold any share of all lines.
    """
    charges = materialize(debits_by_time(ad_charges), "debits")
    kept = lines.columns
    weight = F.greatest(F.coalesce("paid", F.lit(0)) * 100, F.lit(0)).cast(WHOLE)
    placed = with_position(latest_charge(lines, charges).withColumn("_w", weight), [F.col("charge_time"), F.desc("paid"), F.col("sub_trade_id")], "_place")
    sums = placed.filter("charge_time is not null").groupBy("charge_time").agg(
        F.count("*").cast(WHOLE).alias("_n"), F.sum("_w").cast(WHOLE).alias("_all"), F.min("_place").alias("_first")
    )
    groups = sums.join(charges, "charge_time")
    cents = F.expr("if(_all > 0, (spend * _w) div _all, spend div _n)")
    shared = materialize(placed.join(groups, "charge_time", "left").withColumn("_cents", cents), "shares")
    # What rounding down left of each charge is less than a cent a line.
    left = shared.groupBy("charge_time").agg(F.sum("_cents").alias("_given"))
    shares = shared.join(left, "charge_time", "left")
    extra = (F.col("_place") - F.col("_first") < F.col("spend") - F.col("_given")).cast("int")
    cents = F.coalesce(F.col("_cents") + extra, F.lit(0))
    borne = shares.select(*kept, _money(cents).alias("ad_share"))
    unborne = charges.join(sums.select("charge_time"), "charge_time", "anti").agg(_money(F.sum("spend")).alias("ad_share"))
    return borne.unionByName(unborne.filter("ad_share is not null"), allowMissingColumns=True)


def _money(cents: Column) -> Column:
    return sum_money(cents.cast("decimal(28,0)") / 100)


def ad_spend_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genuine line's share of the advertising spend and its profit after it; shares add up to the whole spend."""
    tables = Tables(spark, data_dir)
    lines = Pipeline(tables).wide_detail.filter("not is_fake")
    shared = share_spend(lines.select("sub_trade_id", "order_date", "link_id", "sku", "created_time", "paid", "profit"), tables["ad_charges"])
    return shared.select("sub_trade_id", "order_date", "link_id", "sku", "ad_share", sum_money(F.col("profit") - F.col("ad_share")).alias("profit_after_ads"))
