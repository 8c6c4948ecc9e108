"""Choosing raw documents that read like a target text, by importance resampling.

Two models say how likely each hashed word and word pair is: one counted on target
texts, one on all raw texts.  The ratio of both likelihoods is a document's importance
weight.  Adding Gumbel noise to its logarithm and keeping the highest values draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import ALPHANUMERIC, mix, shingle_codes, words
from tallyline.plans.pipeline import with_position

BUCKETS = 10_000


def _grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of texts, text of each word and word pair, its bucket) of runs of texts."""
    for text in words(texts, ALPHANUMERIC):
        owner = text.text_of_word()
        pairs = shingle_codes(text.code, 2)
        whole = owner[:-1] == owner[1:] if len(owner) else np.zeros(0, bool)
        codes = np.concatenate([text.code, mix(pairs[whole])])
        yield text.row, text.texts, np.concatenate([owner, owner[:-1][whole]]), (codes % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, _, bucket in _grams(batch.column(0)):
            totals += np.bincount(bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])


def gram_model(texts: DataFrame) -> np.ndarray | None:
    """Log probability of each bucket over all of ``texts`` (text string), smoothed by one count; None without any word."""
    counts = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    seen = np.ones(BUCKETS)
    for row in counts:  # one row for each bucket
        seen[row.bucket] += row.n
    return np.log(seen / seen.sum()) if seen.sum() > BUCKETS else None


def resample(docs: DataFrame, target: DataFrame, share: float = 0.5, seed: int = 23) -> DataFrame:
    """Draw ``share`` of ``docs`` (doc_id, text) so that they read like ``target`` (text string).

    Returns a row for each row: doc_id, log_weight (log of the likelihood ratio, per word and
    pair, times the root of their number), draw (position in the order of drawing, from 1) and
    selected.  The root keeps long texts from deciding everything.  A null or wordless text
    weighs as much as one that both models find alike; with a target without words all do.
    The noise comes from a hash, so that reruns agree.  Other columns are not read.
    """
    wanted, raw = gram_model(target), gram_model(docs)
    ratio = np.zeros(BUCKETS) if wanted is None or raw is None else wanted - raw
    shared = docs.sparkSession.sparkContext.broadcast(ratio)  # a fixed number of buckets

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        weight = np.zeros(len(texts))
        for row, n, owner, bucket in _grams(texts):
            total = np.bincount(owner, shared.value[bucket], minlength=n)
            weight[row : row + n] = total / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1))
        return pa.array(weight)

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    scored = docs.select("doc_id", log_weight("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("_noise"))
    drawn = with_position(scored, [F.desc(F.col("log_weight") + F.col("_noise")), F.col("doc_id")], "draw")
    most = F.lit(share) * F.lit(docs.count())
    return drawn.select("doc_id", "log_weight", "draw", (F.col("draw") <= most).alias("selected"))
