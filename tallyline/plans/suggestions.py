"""For sold SKU names without a price, the priced names they most likely stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.checks import check_price_coverage
from tallyline.plans.pipeline import Pipeline
from tallyline.session import materialize
from tallyline.sources.tables import Tables

BLOCK = 2_000  # priced names that a sold name is compared with in one row


def _nearest(names: Column, sku: Column, most: int) -> Column:
    """The ``most`` nearest of an array of names as sorted structs (distance, suggested_sku)."""
    scored = F.transform(names, lambda name: F.struct(F.levenshtein(sku, name).alias("distance"), name.alias("suggested_sku")))
    return F.slice(F.array_sort(scored), 1, most)


def suggest_names(unpriced: DataFrame, prices: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` nearest priced names of each of ``unpriced`` (link_id, sku, lines), by edit distance, ties in code point order.

    A listing's own names are compared where it has prices, those of all listings otherwise.  The catalogue does not
    grow with orders; it travels as blocks of names, each a row, and every sold name is compared with each block.
    A pair without sku or candidates keeps one row with nothing suggested.
    """
    own = prices.groupBy("link_id").agg(F.collect_set("sku").alias("names"))
    known = materialize(unpriced.join(own, "link_id", "left"), "unpriced")
    listed = known.filter("names is not null").select("link_id", "sku", "lines", _nearest(F.col("names"), F.col("sku"), most).alias("near"))

    catalogue = prices.select("sku").distinct()
    blocks = F.lit(1 + catalogue.count() // BLOCK)
    names = catalogue.groupBy(F.pmod(F.xxhash64("sku"), blocks).alias("block")).agg(F.collect_list("sku").alias("names"))
    asked = known.filter("names is null and sku is not null").select("sku").distinct()
    spread = asked.select("sku", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)).alias("block"))
    found = spread.join(names, "block").select("sku", F.explode(_nearest(F.col("names"), F.col("sku"), most)).alias("near"))
    best = found.groupBy("sku").agg(F.slice(F.array_sort(F.collect_list("near")), 1, most).alias("near"))
    strange = known.filter("names is null").select("link_id", "sku", "lines").join(best, "sku", "left")

    every = listed.unionByName(strange.select(listed.columns))
    near = F.when(F.col("sku").isNotNull() & (F.size("near") > 0), F.col("near"))
    rows = every.select("link_id", "sku", "lines", F.posexplode_outer(near).alias("place", "hit"))
    return rows.select(
        "link_id", "sku", (F.coalesce("place", F.lit(0)) + 1).alias("rank"), "lines", "hit.suggested_sku", "hit.distance"
    )


def sku_name_suggestions(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    pipe = Pipeline(Tables(spark, data_dir))
    return suggest_names(check_price_coverage(pipe.lines_with_sku, pipe.prices), pipe.prices, most)
