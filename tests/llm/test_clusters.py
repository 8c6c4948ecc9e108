from __future__ import annotations

import hashlib
import math

import numpy as np

from tallyline.llm.clusters import Round, cluster_vectors, loosening
from tallyline.llm.queries import embedding_clusters

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, clusters, rounds, size, scale, seed="2"):
    """vec_id -> (cluster, distance, centroid digest), with every distance computed in every round."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:clusters]
    centroids, points = np.array([v for _, v in first], object), np.array([v for _, v in kept], object)
    for left in range(rounds, -1, -1):
        distance = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1).astype(np.int64)
        nearest = distance.argmin(axis=1)
        if left:
            centroids = np.array([points[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))], object)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (int(c), int(distance[n, c]), digest[c]) for n, ((i, _), c) in enumerate(zip(kept, nearest, strict=True))}


def test_embeddings_equal_comparing_everything(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        want = brute_force(rows, 40, 5, 64, 256)
        found = embedding_clusters(spark, folder).collect()
        assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == want
        assert {r.inertia for r in found} == {sum(d for _, d, _ in want.values())}
        for r in found:
            assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_ties_equal_vectors_and_few_rows(spark):
    # A coarse grid, so that many vectors are equally near to two centroids, and one vector many times over.
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-3, 4, 2) / 2).tolist()) for i in range(300)] + [(1000 + i, [0.5, 0.5]) for i in range(200)]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None]), (2003, [float("nan"), 1.0]), (2004, [float("-inf"), 1.0])]
    found = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), clusters=9, rounds=6, size=2, scale=2)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found.collect()} == brute_force(rows, 9, 6, 2, 2)
    few = cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA), clusters=40, size=2)
    assert len(few.collect()) == 3
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bounds_hold_and_give_way_by_less_than_the_drift():
    rng = np.random.default_rng(5)
    tighter = 0
    for _ in range(60):
        centres = rng.integers(-100, 100, (6, 3))
        moved = centres + rng.integers(-20, 20, (6, 3))
        radii = rng.uniform(0, 60, 6)
        loosen = loosening(centres, radii, moved)
        drift = np.sqrt(((moved - centres) ** 2).sum(axis=1))
        for i in range(6):
            way = rng.normal(size=(200, 3))
            points = centres[i] + way / np.linalg.norm(way, axis=1)[:, None] * radii[i] * rng.uniform(0, 1, (200, 1))
            others = [j for j in range(6) if j != i]
            closer = max((np.linalg.norm(points - centres[j], axis=1) - np.linalg.norm(points - moved[j], axis=1)).max() for j in others)
            assert closer <= loosen[i] <= drift[others].max() * 1.001 + 1e-6
            tighter += loosen[i] < 0.9 * drift[others].max()
    assert tighter > 100


def test_most_vectors_are_not_scanned_again():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (10, 8))
    rows = np.repeat(centres, 50, axis=0) + rng.integers(-40, 40, (500, 8))
    cluster, own, floor = Round(centres).assign(rows, np.zeros(500, np.int32), np.zeros(500))
    radii = np.array([np.sqrt(own[cluster == c].max()) for c in range(10)])
    moved = centres + rng.integers(-5, 5, centres.shape)
    scan, _, _ = Round(moved, loosening(centres, radii, moved)).open_vectors(rows, cluster, floor)
    assert scan.sum() < 50
