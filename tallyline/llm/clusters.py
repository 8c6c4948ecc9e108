"""k-means on whole-number vectors that skips most distances, with exact results.

Every vector keeps a lower bound on its distance to all centroids but its own.  Where its
own centroid is nearer than that, nothing is compared.  When centroids move, the bounds
have to give way.  They usually do so by the farthest way that a centroid moved; here a
cluster's sphere is set against each moved centroid, and planar geometry says by how much
that centroid can have come closer to any point of the sphere, which is often far less.
Vectors that the bounds leave open are compared with all centroids, without rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.exact import matrix, products, whole_vector
from tallyline.session import materialize

STATE = "vec_id long, whole array<long>, cluster int, distance long, floor double"
SLACK = 1e-9  # relative error allowed for in bounds, far above that of double precision


def loosening(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """By how much the lower bounds of each cluster's vectors have to give way when ``centres`` become ``moved``.

    For a point x, a centroid that goes from a to b comes closer by at most |b - a| * cos(t), where t is the
    angle at the middle m of both between x and the way to b: the asymptotes of the hyperbola around a and b.  A
    sphere around c of radius r is seen from m under the angle asin(r / |c - m|) to either side of c, so the smallest t of
    its points follows in the plane of a, b and c.  No cluster gives way by more than the full drift.
    """
    centres, moved = centres.astype(np.float64), moved.astype(np.float64)
    way = moved - centres
    drift = np.sqrt((way**2).sum(axis=1))
    middle = (moved + centres) / 2
    out = np.zeros(len(centres))
    for i, (centre, radius) in enumerate(zip(centres, radii, strict=True)):
        seen = centre - middle
        far = np.sqrt((seen**2).sum(axis=1))
        outside = (far > radius) & (drift > 0)
        with np.errstate(invalid="ignore", divide="ignore"):
            angle = np.arccos(np.clip((seen * way).sum(axis=1) / (far * drift), -1, 1)) - np.arcsin(np.clip(radius / far, 0, 1))
            closer = np.where(outside, drift * np.clip(np.cos(np.maximum(angle, 0)), 0, 1), drift)
        closer[i] = 0
        out[i] = closer.max(initial=0)
    return out * (1 + SLACK) + SLACK


@dataclass
class Round:
    """What a task needs to assign vectors: the centroids, and what changed since the last round."""

    centroids: np.ndarray
    loosen: np.ndarray | None = None  # for each cluster; None in the first round

    def open_vectors(self, rows: np.ndarray, cluster: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whether each vector has to be scanned, squared distance to its own centroid, its new lower bound)."""
        apart = np.sqrt(squared_distances(self.centroids, self.centroids).astype(np.float64))
        np.fill_diagonal(apart, np.inf)
        own = squared_differences(rows, self.centroids[cluster])
        floor = floor - self.loosen[cluster]
        safe = np.maximum(floor, apart.min(axis=1)[cluster] / 2)
        return np.sqrt(own.astype(np.float64)) * (1 + SLACK) + SLACK >= safe, own, floor

    def assign(self, rows: np.ndarray, cluster: np.ndarray, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(nearest centroid, squared distance to it, lower bound on the distance to all others) of each vector."""
        if self.loosen is None:
            scan, own, floor = np.ones(len(rows), bool), np.zeros(len(rows), np.int64), floor.copy()
        else:
            scan, own, floor = self.open_vectors(rows, cluster, floor)
        cluster = cluster.copy()
        if scan.any():
            distance = squared_distances(rows[scan], self.centroids)
            nearest = distance.argmin(axis=1)  # the first of equal ones
            at = np.arange(len(distance)), nearest
            own[scan], cluster[scan] = distance[at], nearest
            others = distance.astype(np.float64)
            others[at] = np.inf
            floor[scan] = np.sqrt(others.min(axis=1)) * (1 - SLACK)
        return cluster, own, floor


def squared_differences(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((rows - others) ** 2).sum(axis=1)


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, exact wherever it fits in 64 bits."""
    inner = products(rows, centroids).astype(np.int64)
    return (rows**2).sum(axis=1)[:, None] - 2 * inner + (centroids**2).sum(axis=1)[None, :]


def _assigner(now: Round):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance, floor = now.assign(matrix(batch.column(1)), batch.column(2).to_numpy(), batch.column(4).to_numpy())
                columns = [batch.column(0), batch.column(1), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(floor)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "whole", "cluster", "distance", "floor"])

    return assign


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the components of each cluster's vectors, a row for each cluster and place; place -1 holds their number."""
    totals: dict[int, np.ndarray] = {}
    far: dict[int, int] = {}
    for batch in batches:
        rows, cluster, distance = matrix(batch.column(0)) if len(batch) else None, batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for c in np.unique(cluster).tolist():
            mine = cluster == c
            totals[c] = totals.get(c, 0) + np.r_[mine.sum(), rows[mine].sum(axis=0)]
            far[c] = max(far.get(c, 0), int(distance[mine].max()))
    for c, total in totals.items():
        columns = [np.full(len(total), c), np.arange(-1, len(total) - 1), total, np.full(len(total), far[c])]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["cluster", "place", "total", "far"])


def move_centroids(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(each centroid moved to floor(sum / count) of its vectors, radius of the sphere they filled around it before)."""
    sums = assigned.select("whole", "cluster", "distance").mapInArrow(_add_up, "cluster long, place long, total long, far long")
    found = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.max("far").alias("far")).collect()
    count = {r.cluster: r.total for r in found if r.place < 0}
    moved, radii = centroids.copy(), np.zeros(len(centroids))
    for r in found:  # one row for each component of a centroid
        radii[r.cluster] = np.sqrt(r.far) * (1 + SLACK)
        if r.place >= 0:
            moved[r.cluster, r.place] = r.total // count[r.cluster]
    return moved, radii


def first_centroids(rows: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids come first by a hash, in that order."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.filter("vec_id is not null").orderBy(order, "whole").limit(clusters).select("whole").collect()
    return np.array([r.whole for r in first], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: str = "2") -> DataFrame:
    """Assign ``vectors`` (vec_id long, embedding array<float>) to the nearest of ``clusters`` centroids after ``rounds`` moves.

    Components x count as floor(scale * x), and centroids keep whole components, so that results are exact
    and the same however the rows are partitioned.  Returns a row for each row taken: vec_id, cluster (from
    0), distance (squared, to its centroid) and centroid_sha256 (of the final centroid's components, joined by
    commas).  Equally near centroids: the smaller number; centroids without vectors stay where they are.

    Vectors that are null, have another number of components than ``size``, or hold null, non-finite or
    too large ones are left out.  Rows without vec_id are assigned but start no centroid; repeated rows
    count each.  With fewer vectors than ``clusters`` there are as many centroids as vectors.  Other columns are not read.
    """
    whole = F.when(F.size("embedding") == size, whole_vector(F.col("embedding"), scale))
    state = vectors.select("vec_id", whole.alias("whole")).filter("whole is not null")
    state = materialize(state.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"), F.lit(0.0).alias("floor")), "whole-vectors")
    now = Round(first_centroids(state, clusters, seed))
    if not len(now.centroids):
        return state.select("vec_id", "cluster", "distance", F.lit("").alias("centroid_sha256"))
    for left in range(rounds, -1, -1):
        state = materialize(state.mapInArrow(_assigner(now), STATE), "clusters")
        if left:
            moved, radii = move_centroids(state, now.centroids)
            now = Round(moved, loosening(now.centroids, radii, moved))
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(now.centroids.tolist())]
    names = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    return state.join(F.broadcast(names), "cluster").select("vec_id", "cluster", "distance", "centroid_sha256")
