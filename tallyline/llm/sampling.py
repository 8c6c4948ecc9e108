"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 29) -> DataFrame:
    """(text, label) of at most ``rows`` documents of each label, in one partition.

    ``labels`` (doc_id, label) says which documents may be learned from.  Ids are drawn
    by hash, so that reruns agree, before any text is read; the drawn ids, at most
    ``rows`` for each label, are broadcast.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    known = known.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id"))
    # The smallest hashes of a label lie in twice their expected range, so only that range is put in order.
    place = F.col("_draw") / float(1 << 64) + 0.5
    near = known.join(known.groupBy(label).agg(F.count("*").alias("_n")), label).filter(place * F.col("_n") <= 2 * rows + 100)
    draw = Window.partitionBy(label).orderBy("_draw", "doc_id")
    drawn = near.withColumn("_rank", F.row_number().over(draw)).filter(F.col("_rank") <= rows).select("doc_id", label)
    texts = docs.filter("text is not null").select("doc_id", "text")
    sample = texts.join(F.broadcast(drawn), "doc_id").select("text", label)
    return sample.repartition(1).sortWithinPartitions(label, F.xxhash64("text"))
