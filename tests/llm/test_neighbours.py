from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import neighbours
from tallyline.llm.neighbours import nearest_rows

SCHEMA = "vec_id long, embedding array<float>"


def exact(rows, k, asks):
    """query id -> [(id, score)], comparing all pairs in double precision."""
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for place in np.flatnonzero([asks(i) for i in ids]):
        score = matrix @ matrix[place]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[place]][:k]
        out[int(ids[place])] = [(int(ids[j]), score[j]) for j in order]
    return out


def test_recall_with_lengths_that_differ(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3_000, 24)) * rng.uniform(0.5, 2, size=(3_000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_rows(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=20).collect()
    expected = exact(rows, 20, lambda i: i % 20 == 0)
    hits = sum(r.vec_id in {i for i, _ in expected[r.query_id]} for r in found)
    assert len(found) == 20 * len(expected) and hits >= 0.9 * len(found)


def test_graph_improves_until_it_is_settled(spark, monkeypatch):
    """Small blocks hold few of the true neighbours, as on a large table."""
    graphs, store = [], neighbours.materialize
    monkeypatch.setattr(neighbours, "BLOCK", 32)
    monkeypatch.setattr(neighbours, "SETTLED", 0.0005)
    monkeypatch.setattr(neighbours, "materialize", lambda df, name: graphs.append(store(df, name)) or graphs[-1])
    vectors = np.random.default_rng(5).normal(size=(2_000, 16)).astype(np.float32)
    neighbours.neighbour_graph(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>"))
    new = graphs[-1].join(graphs[-2], ["a", "b"], "anti").count()
    assert new <= 0.0005 * neighbours.LIST * len(vectors)


def test_few_equal_and_odd_vectors(spark):
    good = [(i, [1.0, float(i % 3)]) for i in range(30)]
    odd = [(50, None), (51, []), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [float("inf"), 1.0]), (56, [1.0]), (None, [1.0, 1.0])]
    rows = spark.createDataFrame([(*r, "clash") for r in good + odd + good[:3]], SCHEMA + ", score string")
    found = nearest_rows(rows, F.col("vec_id") % 10 == 0, k=20).collect()
    for query, near in exact(good, 20, lambda i: i % 10 == 0).items():
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in mine] == [i for i, _ in near]
        assert [r.score for r in mine] == pytest.approx([s for _, s in near])
    assert len(found) == 60


def test_a_third_of_all_rows_with_one_vector(spark, monkeypatch):
    """Copies are dealt to several tasks; queries among them find each other, smallest ids first."""
    monkeypatch.setattr(neighbours, "COPIES", 7)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, size=(300, 6)).astype(float) + [0, 0, 0, 0, 0, 9]
    rows = [(i, [2.0, 2.0, 2.0, 2.0, 2.0, 12.0] if i % 3 == 0 else v.tolist()) for i, v in enumerate(vectors)]
    found = nearest_rows(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=8).collect()
    for query, near in exact(rows, 8, lambda i: i % 5 == 0).items():
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [(r.vec_id, r.score) for r in mine] == near


def test_too_few_candidates(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], SCHEMA)
    assert nearest_rows(one, F.lit(True)).collect() == []
    assert nearest_rows(one.limit(0), F.lit(True)).collect() == []
