"""Exact search for the highest inner products, tile by tile.

The queries are cut into tiles of a fixed size.  For each tile, every task multiplies its
shard of the vectors with the tile's queries, a block of rows at a time, and keeps
a top list for each query.  The lists of the shards are then merged like a tree: a few
at a time, until each query has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.exact import matrix, products, usual_size, whole_vector
from tallyline.session import fresh_store, materialize

TILE_VALUES = 1 << 20  # components of the queries sent to all tasks at once: 8 MB
PAIRS = 1 << 21  # products held at once
FAN_IN = 16  # top lists merged into one


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row the places of its ``k`` highest scores; of equal ones the first places."""
    k = min(k, scores.shape[1])
    if k == 0:
        return np.zeros((len(scores), 0), np.int64)
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
    above, level = scores > least, scores == least
    left = k - above.sum(axis=1, keepdims=True)
    chosen = above | (level & (np.cumsum(level, axis=1) <= left))
    return np.nonzero(chosen)[1].reshape(len(scores), k)


class TopLists:
    """The best candidates seen so far for each query of a tile."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.ids = np.zeros((len(queries), 0), np.int64)
        self.scores = np.zeros((len(queries), 0), np.int64)
        self.real = np.zeros((len(queries), 0), bool)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Compare a block of candidates with all queries; a row with a query's own id is no candidate of it."""
        order = np.argsort(ids, kind="stable")  # so that ties go to smaller ids
        ids, rows = ids[order], rows[order]
        scores = products(self.queries, rows)
        own = np.searchsorted(ids, self.query_ids, "left"), np.searchsorted(ids, self.query_ids, "right")
        nothing = -np.inf if scores.dtype == np.float64 else np.iinfo(np.int64).min
        for query in np.flatnonzero(own[0] < own[1]):
            scores[query, own[0][query] : own[1][query]] = nothing
        best = best_places(scores, self.k)
        found = np.take_along_axis(scores, best, axis=1)
        real = found > nothing
        self._merge(ids[best], np.where(real, found, 0).astype(np.int64), real)

    def _merge(self, ids: np.ndarray, scores: np.ndarray, real: np.ndarray) -> None:
        ids, scores, real = (np.hstack(pair) for pair in ((self.ids, ids), (self.scores, scores), (self.real, real)))
        order = np.lexsort((ids, -scores, ~real), axis=1)[:, : self.k]
        self.ids, self.scores, self.real = (np.take_along_axis(m, order, axis=1) for m in (ids, scores, real))


def _search(tile, k: int):
    """Map Arrow batches of candidates (vec_id, whole) to the top lists of the tile's queries among them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = tile.value
        lists = TopLists(query_ids, queries, k)
        step = max(1, PAIRS // len(queries))
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), matrix(batch.column(1))
            for start in range(0, len(ids), step):
                lists.add(ids[start : start + step], rows[start : start + step])
        owner = np.broadcast_to(query_ids[:, None], lists.ids.shape)[lists.real]
        shard = np.full(len(owner), TaskContext.get().partitionId(), np.int64)
        columns = [owner, shard, lists.ids[lists.real], lists.scores[lists.real]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "shard", "vec_id", "score"])

    return search


def _ranked(lists: DataFrame, k: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).filter(F.col("rank") <= k)


def merge_lists(lists: DataFrame, k: int, fan_in: int = FAN_IN) -> DataFrame:
    """One top list per query from those of all shards: (query_id, shard, vec_id, score) to (query_id, rank, vec_id, score)."""
    shards = (lists.agg(F.max("shard")).first()[0] or 0) + 1
    while shards > fan_in:
        lists = _ranked(lists.withColumn("shard", F.floor(F.col("shard") / fan_in)), k, "query_id", "shard").drop("rank")
        shards = -(-shards // fan_in)
    return _ranked(lists, k, "query_id").select("query_id", "rank", "vec_id", "score")


def highest_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, tile_values: int = TILE_VALUES) -> DataFrame:
    """The ``k`` other rows of ``vectors`` (vec_id long, embedding array<float>) with the highest inner products, per query.

    Components x count as floor(scale * x), so scores are whole numbers and exact.  The rows that
    ``is_query`` picks are the queries; each is compared with all rows but those of its own
    vec_id.  Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id;
    fewer rows where there are fewer candidates.

    Vectors that are null or empty, hold null or non-finite components or components beyond
    2**62 / scale, or have another length than most take no part, nor do rows without vec_id.  A
    repeated candidate row can be found as often as it stands in the table; a repeated query is
    asked once (with its smallest vector).  Other columns are not read.
    """
    rows = vectors.select("vec_id", whole_vector(F.col("embedding"), scale).alias("whole"), is_query.alias("asks"))
    rows = rows.filter("vec_id is not null and whole is not null")
    size = usual_size(rows, "whole")
    rows = materialize(rows.filter(F.size("whole") == size), "whole-vectors")
    queries = materialize(rows.filter("asks").groupBy("vec_id").agg(F.min("whole").alias("whole")), "queries")
    tiles = -(-queries.count() * size // tile_values) or 1
    candidates, spark = rows.select("vec_id", "whole"), vectors.sparkSession
    folder, nothing = fresh_store(spark, "top-lists"), spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    nothing.write.parquet(f"{folder}/tile=-1")
    for tile in range(tiles):  # the work of a tile is one pass over all vectors
        asked = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)) == tile).toArrow()
        if len(asked):
            held = asked["vec_id"].to_numpy(), matrix(pa.concat_arrays(asked["whole"].chunks))
            lists = candidates.mapInArrow(_search(spark.sparkContext.broadcast(held), k), "query_id long, shard long, vec_id long, score long")
            merge_lists(materialize(lists, "shard-lists"), k).write.parquet(f"{folder}/tile={tile}")
    return spark.read.schema(nothing.schema).parquet(folder).select(nothing.columns)
