"""Mixing documents of several sources to target weights.

Each source gets a share of the mix, in words.  A target above a source's size
repeats all of its documents in complete epochs; the rest of the target is a
weighted sample without replacement (Efraimidis and Spirakis): documents are
taken in order of an exponential random key divided by their quality weight until
the words add up.  The keys come from hashes, so that reruns agree.

A source is never sorted in one task.  Its keys fall into bins of about
``BIN_ROWS`` documents; sums over the bins tell in which bin the target is
reached, and only that bin is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import materialize

BIN_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight: the share of a text that is letters and spaces, at least 0.01."""
    kept = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.coalesce(F.try_divide(kept, F.length(text)), F.lit(0.0)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, cap: float) -> DataFrame:
    """Targets in words for ``sizes`` (source, source_size, ...), one row per source.

    Sources in code point order, null last, get ``weights`` in turn and share ``total``
    times all words by weight.  No target exceeds ``cap`` times its source's size;
    what is cut off goes to the other sources by weight until none is above.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    weighted = sizes.withColumn("w", cycle[(F.row_number().over(in_order) - 1) % len(weights)]).withColumn(
        "most", F.col("source_size") * F.lit(float(cap))
    )
    # With some sources at their caps, the others get the same number of words per weight.  Tried in
    # the order in which sources reach their caps, this level rises up to the right split and falls after it.
    by_cap = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("most").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("w").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levelled = weighted.withColumn("level", (F.sum("source_size").over(everything) * total - capped) / open_weight)
    target = F.least("most", F.max("level").over(everything) * F.col("w"))
    return levelled.withColumn("target", target).drop("w", "most", "level")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    total: float = 1.5,
    cap: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` (doc_id, source, size long, weight double, any more columns) with the times each is taken.

    Adds source_size and target (words of the row's source and of its part of the
    mix), repeats (how often the mix holds the document) and taken (size times
    repeats); input columns of these names are replaced.  The document at which a
    target is reached is taken if that brings the words nearer to it.  Documents
    without words are taken with their epoch only.  A null source is a source of
    its own; a null weight counts as 1.  Repeated rows get the same key and are
    taken together.
    """
    docs = docs.drop("source_size", "target", "repeats", "taken")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / float(1 << 53)
    key = -F.log(uniform) / F.greatest(F.coalesce(F.nanvl("weight", F.lit(1.0)), F.lit(1.0)), F.lit(1e-6))
    keyed = docs.select("source", "size", "weight", key.alias("key"))
    sizes = keyed.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / BIN_ROWS).alias("bins"),
        F.avg("weight").alias("mean_weight"),
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(sizes, weights, total, cap).withColumn("epochs", epochs)
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    same = keyed.join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    spread = 1 - F.exp(-F.col("key") * F.coalesce("mean_weight", F.lit(1.0)))  # rises with the key from 0 to 1
    binned = same.withColumn("bin", F.floor(spread * F.col("bins")))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy("source", "bin", "rest").agg(F.sum("size").alias("words"))
    reached = (
        bins.withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter("earlier < rest and earlier + words >= rest")
        .select(F.col("source").alias("s"), F.col("bin").alias("b"), "earlier")
    )
    last = binned.join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    running = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    with_sum = last.withColumn("upto", F.col("earlier") + F.sum("size").over(running))
    cut = with_sum.groupBy("source").agg(
        F.min("key").alias("first_key"),
        F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("last_key"),
    )
    # Keys up to the cut are taken; where even the bin's first key goes too far, those before it are.
    cut = cut.select(
        F.col("source").alias("c"),
        F.coalesce("last_key", "first_key").alias("cut"),
        F.col("last_key").isNotNull().alias("with_cut"),
    )
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("c")), "left").select(
        F.col("source").alias("s"), "source_size", "target", "epochs", "rest", "cut", "with_cut"
    )
    # Stored, so that Spark knows how small a row for each source is and need not move documents by source.
    plan = materialize(plan, "mix-plan")
    chosen = (F.col("rest") > 0) & ((F.col("_key") < F.col("cut")) | (F.col("with_cut") & (F.col("_key") == F.col("cut"))))
    repeats = (F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int")).cast("int")
    return (
        docs.withColumn("_key", key)
        .join(plan, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("repeats", repeats)
        .withColumn("taken", F.col("size") * F.col("repeats"))
        .select(*docs.columns, "source_size", "target", "repeats", "taken")
    )
