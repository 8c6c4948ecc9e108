from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tallyline.llm import mixing
from tallyline.llm.mixing import letter_share, mix, word_count
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, size long, weight double"


def expected_targets(sizes, weights=(3, 1, 2), total=1.5, cap=2.0):
    """Share by weight, cap, and share what was cut off again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    words, capped = total * sum(sizes.values()), set()
    while True:
        rest = words - sum(cap * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return {s: share.get(s, cap * sizes[s]) for s in order}
        capped |= over


@pytest.mark.parametrize("bin_rows", [20_000, 40])
def test_targets_and_taken_words(spark, monkeypatch, bin_rows):
    monkeypatch.setattr(mixing, "BIN_ROWS", bin_rows)
    rng = random.Random(3)
    sources = ["a"] * 900 + ["b"] * 300 + ["c"] * 30 + ["B"] * 200 + [None] * 90 + ["z"]
    rows = [(i, s, rng.choice([0, 1, 20, 100, 300]), rng.choice([0.5, 1.0, 3.0, None])) for i, s in enumerate(sources)]
    found = mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.size * r.repeats and r.repeats <= 2
    assert all(r.source_size == sizes[r.source] for r in found)
    assert target == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 150 for s in sizes)
    # Whole epochs first: no document of a source is taken two times more often than another.
    for s in sizes:
        assert len({r.repeats for r in found if r.source == s}) <= 2
    again = mix(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted((r.doc_id, r.repeats) for r in again) == sorted((r.doc_id, r.repeats) for r in found)


def test_heavier_documents_come_first(spark):
    rows = [(i, "a", 10, 8.0 if i % 2 else 1.0) for i in range(2000)] + [(5000 + i, "b", 10, 1.0) for i in range(4000)]
    found = mix(spark.createDataFrame(rows, SCHEMA), weights=(1, 5), total=1.0, cap=1.5).filter("source = 'a'")
    share = {bool(r.heavy): r.share for r in found.groupBy((F.col("weight") > 1).alias("heavy")).agg(F.avg("repeats").alias("share")).collect()}
    assert share[True] > 1.5 * share[False]


def test_odd_rows(spark):
    rows = [(None, None, 0, None), (1, "a", 5, float("nan")), (1, "a", 5, float("nan")), (2, "a", 0, -1.0)]
    docs = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", taken int")
    found = mix(docs).collect()
    assert len(found) == 4 and all(r.taken <= 2 * r.size for r in found)
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []


def test_text_measures(spark):
    texts = [None, "", " \t", "a b\u00a0c\nd", "ab!!", "Äb c"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text")), letter_share(F.col("text"))).collect()
    assert [r[0] for r in found] == [0, 0, 0, 3, 1, 2]
    assert [round(r[1], 2) for r in found] == [0.01, 0.01, 0.5, 0.71, 0.5, 1.0]
