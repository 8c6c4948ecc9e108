from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm.queries import highest_embedding_products
from tallyline.llm.top_search import best_places, highest_products, merge_lists

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, picks, k, scale):
    """Sorted (query_id, rank, vec_id, score), comparing every query with every row."""
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in whole:
        if picks(i):
            near = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in whole if j != i)
            out += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(near[:k])]
    return sorted(out)


def test_embeddings_equal_brute_force(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        found = sorted(tuple(r) for r in highest_embedding_products(spark, folder).collect())
        assert found == brute_force(rows, lambda i: i % 100 == 0, 10, 1024)


def test_many_tiles_ties_and_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, 1.0]) for _ in range(3)]) for i in range(200)]  # few values, so many ties
    odd = [(300, None), (301, [1.0, None, 0.0]), (302, [float("nan"), 0.0, 0.0]), (303, [float("inf"), 0.0, 0.0]), (304, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], SCHEMA + ", score int").repartition(7)
    found = highest_products(vectors, F.col("vec_id") % 3 == 0, k=4, scale=4, tile_values=30)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, lambda i: i % 3 == 0, 4, 4)


def test_fewer_candidates_repeated_rows_and_other_lengths(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (None, [9.0, 9.0]), (3, [1.0, 2.0, 3.0])]
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1, scale=2)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 2), (1, 2, 2, 2)]
    assert highest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_large_components_stay_exact(spark):
    rows = [(1, [float(2**30), 1.0]), (2, [float(2**30), 1.0]), (3, [float(2**30), 2.0])]  # products beyond 2**53
    found = highest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1, scale=1)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 3, 2**60 + 2), (1, 2, 2, 2**60 + 1)]


def test_lists_merge_like_a_tree(spark):
    rng = random.Random(8)
    rows = [(q, shard, 100 * shard + i, rng.randrange(50)) for q in (1, 2) for shard in range(40) for i in range(3)]
    found = merge_lists(spark.createDataFrame(rows, "query_id long, shard long, vec_id long, score long"), 5, fan_in=3)
    want = [(q, n + 1, v, -s) for q in (1, 2) for n, (s, v) in enumerate(sorted((-r[3], r[2]) for r in rows if r[0] == q)[:5])]
    assert sorted(tuple(r) for r in found.collect()) == want


def test_best_places_takes_first_of_equal_scores():
    assert best_places(np.array([[3.0, 5.0, 3.0, 3.0], [1.0, 1.0, 1.0, 1.0]]), 2).tolist() == [[0, 1], [0, 1]]
