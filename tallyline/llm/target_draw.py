"""Drawing the documents that follow a target text's distribution, with each distinct line counted once.

Features are words and runs of words, hashed into buckets.  A bucket gains a document as much as
it is more frequent in the target texts than in all documents.  The sum of the gains is the
logarithm of a document's importance weight; noise is added and the highest scores are drawn.

Line ends stand between words, so a text's features are those of its lines and the runs
that go on from one line into the next.  Web text repeats many lines: each distinct
line is taken apart once, its counts are multiplied by its occurrences, and its weight is
handed to every document that holds it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import ALPHANUMERIC, Words, words
from tallyline.operators.skew import attach_per_key
from tallyline.plans.pipeline import with_position
from tallyline.session import materialize

BUCKETS = 10_000
LONG_WORD = 64  # bytes; checksums of longer words are taken one by one

FEATURES = "struct<n_words: bigint, buckets: array<int>>"


def _checksum_table() -> np.ndarray:
    """The 256 steps of the CRC-32 of zlib."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


CHECKSUM = _checksum_table()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _feed(state: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Checksum states after the bytes from ``begin`` to ``end`` of ``data``, a word for each state."""
    order = np.argsort(begin - end, kind="stable")  # longest first, so that the words not yet read are the first ones
    state, begin, length = state[order], begin[order], (end - begin)[order]
    long = int(np.searchsorted(-length, -LONG_WORD, "left"))
    for i in range(long):
        word = data[begin[i] : begin[i] + length[i]].tobytes()
        state[i] = zlib.crc32(word, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    for k in range(int(length[long:].max(initial=0))):
        stop = int(np.searchsorted(-length, -k, "left"))
        now = state[long:stop]
        state[long:stop] = CHECKSUM[(now ^ data[begin[long:stop] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state
    return out


def run_buckets(text: Words, first: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Bucket of the run of ``size`` words that starts at each word ``first``: CRC-32 of the lower-case words, joined by a space."""
    data, space = LOWER[text.data], np.uint32(32)
    state = np.full(len(first), 0xFFFFFFFF, np.uint32)
    for k in range(size):
        if k:
            state = CHECKSUM[(state ^ space) & np.uint32(255)] ^ (state >> np.uint32(8))
        state = _feed(state, data, text.begin[first + k], text.end[first + k])
    return ((state ^ np.uint32(0xFFFFFFFF)) % np.uint32(buckets)).astype(np.int32)


def _line_of_word(text: Words) -> np.ndarray:
    """A number for the line that each word is in, larger from line to line and from text to text."""
    ends = np.concatenate([[0], np.cumsum(text.data == 10)])
    return ends[text.begin] + text.text_of_word()


def features(longest: int, buckets: int, crossing: bool = False):
    """Column function of a text: its number of words and the buckets of all its runs of 1 to ``longest`` words.

    With ``crossing``, only those runs that do not lie in one line.
    """

    @F.arrow_udf(FEATURES)
    def taken_apart(texts: pa.Array) -> pa.Array:
        counts, sizes, found = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        for text in words(texts, ALPHANUMERIC):
            owner, line = text.text_of_word(), _line_of_word(text) if crossing else None
            counts[text.row : text.row + text.texts] = text.counts
            owners, values = [], []
            for size in range(2 if crossing else 1, longest + 1):
                first = np.arange(max(len(owner) - size + 1, 0))
                first = first[owner[first] == owner[first + size - 1]]
                if crossing:
                    first = first[line[first] != line[first + size - 1]]
                owners.append(owner[first])
                values.append(run_buckets(text, first, size, buckets))
            if owners:
                owners = np.concatenate(owners)
                sizes[text.row : text.row + text.texts] = np.bincount(owners, minlength=text.texts)
                found.append(np.concatenate(values)[np.argsort(owners, kind="stable")])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))
        return pa.StructArray.from_arrays([pa.array(counts), lists], ["n_words", "buckets"])

    return taken_apart


def _lines(text: Column) -> Column:
    """The lines of a text with words to find, and always its first one; null is an empty text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line, place: (place == 0) | (line != ""))


def line_table(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(line_key, times, n_words, buckets) of every distinct line of ``docs`` (text string), stored.

    Equal lines are put together before and after the shuffle, so a line that every document holds is one row a task.
    """
    distinct = docs.select(F.explode(_lines(F.col("text"))).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    apart = features(longest, buckets)
    return materialize(distinct.select(line_key(F.col("line")).alias("line_key"), "times", apart("line").alias("_f")).select("line_key", "times", "_f.*"), "lines")


def line_key(line: Column) -> Column:
    return F.unhex(F.md5(line.cast("binary")))


def crossing_table(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, text_key, buckets) of the runs of words that go over line ends, stored; texts without any are left out."""
    apart = features(longest, buckets, crossing=True)
    runs = docs.filter(F.contains("text", F.lit("\n"))).select("doc_id", F.xxhash64("text").alias("text_key"), apart("text").alias("_f"))
    return materialize(runs.select("doc_id", "text_key", "_f.buckets").filter(F.size("buckets") > 0), "crossing-runs")


def bucket_counts(lines: DataFrame, crossing: DataFrame | None, buckets: int) -> np.ndarray:
    """How often each bucket occurs: the counts of each line times its occurrences, and the runs between lines."""
    parts = lines.select(F.explode("buckets").alias("bucket"), "times")
    if crossing is not None:
        parts = parts.union(crossing.select(F.explode("buckets"), F.lit(1).cast("long")))
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("times").alias("n")).collect():  # one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in all texts, smoothed by one count."""
    n = len(raw)
    all_raw, all_target = float(raw.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_raw / ((s + 1.0) * all_target))) for s, t in zip(raw.tolist(), target.tolist(), strict=True)], np.int64)


def _summed(gains):
    """Column function of an array of buckets: the sum of their gains."""

    @F.arrow_udf("long")
    def weigh(lists: pa.Array) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        totals = np.concatenate([[0], np.cumsum(gains.value[lists.flatten().to_numpy(zero_copy_only=False)])])
        return pa.array(totals[ends[1:]] - totals[ends[:-1]], pa.int64())

    return weigh


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row of ``docs`` (doc_id, text), by the gains towards ``target`` (text)."""
    lines = line_table(docs, longest, buckets)
    crossing = crossing_table(docs, longest, buckets) if longest > 1 else None
    wanted = line_table(target, longest, buckets), crossing_table(target.select(F.lit(0).alias("doc_id"), "text"), longest, buckets) if longest > 1 else None
    gains = bucket_gains(bucket_counts(lines, crossing, buckets), bucket_counts(*wanted, buckets))
    weigh = _summed(docs.sparkSession.sparkContext.broadcast(gains))  # a fixed number of buckets

    valued = lines.select("line_key", "times", "n_words", F.size("buckets").cast("long").alias("n_features"), weigh("buckets").alias("weight"))
    text_key = F.xxhash64("text").alias("text_key")
    held = docs.select("doc_id", text_key, F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    held = held.select("doc_id", "text_key", (F.col("place") == 0).alias("starts"), line_key(F.col("line")).alias("line_key"))
    parts = attach_per_key(held, valued, "line_key", "times", "doc_id").drop("line_key")
    if crossing is not None:
        between = crossing.select("doc_id", "text_key", F.lit(False), F.lit(0).cast("long"), F.size("buckets").cast("long"), weigh("buckets"))
        parts = parts.select("doc_id", "text_key", "starts", "n_words", "n_features", "weight").union(between)
    # Repeated rows come together here; each has one first line, which says how many there are.
    sums = [F.sum(c).alias(c) for c in ("n_words", "n_features", "weight")]
    whole = parts.groupBy("doc_id", "text_key").agg(F.count_if("starts").alias("rows"), *sums)
    each = [F.expr(f"{c} div rows").alias(c) for c in ("n_words", "n_features", "weight")]
    return whole.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select("doc_id", *each)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, seed: str = "2024"
) -> DataFrame:
    """Draw ``percent`` per cent of ``docs`` (doc_id, text string) so that they follow the distribution of ``target`` (text string).

    Features are runs of 1 to ``longest`` words of ASCII letters and digits and characters beyond ASCII, A-Z in lower case.
    Returns a row for each row: doc_id, n_features, weight (summed gains), score (weight plus noise from a
    hash of ``seed`` and doc_id, so that reruns agree) and rank (from 1 in order of drawing, null if not drawn).
    Only texts of ``least_words`` words or more are drawn from, and the share is one of their number; ties go to the
    smaller doc_id.  A null, empty or wordless text has no features and weight 0.  Repeated rows get a row each;
    a row without doc_id is scored with a noise of its own and drawn like others.  Other columns are not read.
    """
    weighed = weigh_documents(docs, target, longest, buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = scored.withColumn("_in", F.col("n_words") >= least_words)
    ordered = with_position(scored, [F.desc("_in"), F.desc("score"), F.asc_nulls_last("doc_id")], "_place")
    drawn = ordered.filter("_in").count() * percent // 100
    rank = F.when(F.col("_in") & (F.col("_place") <= drawn), F.col("_place"))
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
