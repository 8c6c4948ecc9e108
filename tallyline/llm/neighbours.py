"""Approximate nearest neighbours by NN-descent and greedy graph search.

Every vector keeps a list of its nearest others.  The lists start from blocks of
vectors on the same sides of random planes.  Then neighbours of neighbours are
compared: each vector's neighbours meet in one row, are scored with each other by a
small matrix product, and improve each other's lists, until the lists hardly change.
A search walks this graph from a row's own place and always goes on from the
best vectors found.

Vectors get one more component that makes all of them equally long, so that the
largest inner product with a query is also the nearest vector in angle.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tallyline.operators.skew import attach_per_key
from tallyline.plans.pipeline import with_position
from tallyline.session import materialize

PLANES = 30
BLOCK = 2_048  # vectors compared with each other at the start
STARTS = 10  # sets of random planes
LIST = 32  # neighbours kept for each vector
JOINED = 24  # neighbours in either direction that meet in one row
SETTLED = 0.01  # share of new list entries at which the graph is good enough
BEAM = 100  # best vectors that a search goes on from
COPIES = 250_000  # rows with one vector that a task takes; more are dealt to several

EDGE = "a long, b long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1), np.float32)


@F.arrow_udf(DoubleType())
def inner_product(left: pa.Array, right: pa.Array) -> pa.Array:
    """Inner products of two columns of vectors, in double precision."""
    return pa.array(np.einsum("ij,ij->i", _matrix(left).astype(np.float64), _matrix(right).astype(np.float64)))


@F.arrow_udf(ArrayType(LongType()))
def _sides(vectors: pa.Array) -> pa.Array:
    """For each set of planes, the sides of them that a vector lies on, as the bits of a number."""
    rows = _matrix(vectors)
    planes = np.random.default_rng(0).normal(size=(rows.shape[1], STARTS * PLANES))
    sides = (rows @ planes > 0).reshape(len(rows), STARTS, PLANES) @ (1 << np.arange(PLANES, dtype=np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * STARTS, pa.int32()), pa.array(sides.ravel()))


def _best(ids: np.ndarray, rows: np.ndarray, most: int, floor: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(a, b, score): for each vector the ``most`` nearest others of a set, if nearer than its ``floor``."""
    score = rows @ rows.T
    np.fill_diagonal(score, -np.inf)
    most = min(most, len(ids) - 1)
    near = np.argpartition(-score, most - 1, axis=1)[:, :most] if most > 0 else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(score, near, axis=1)
    better = found > (-np.inf if floor is None else floor[:, None])
    return np.repeat(ids, better.sum(axis=1)), ids[near[better]], found[better].astype(np.float64)


def _compare_block(block: pa.Table) -> pa.Table:
    ids, rows = block["node"].to_numpy(), _matrix(block["vector"].combine_chunks())
    return pa.table([*map(pa.array, _best(ids, rows, LIST))], ["a", "b", "score"])


@F.arrow_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType()).add("score", DoubleType())))
def _introduce(groups: pa.Array) -> pa.Array:
    """Compare the vectors that meet in each row: nearer pairs than either has in its list."""
    flat = groups.flatten()
    ends = np.cumsum(np.r_[0, groups.value_lengths().to_numpy(zero_copy_only=False)]).astype(int)
    ids, floor, rows = flat.field("node").to_numpy(), flat.field("floor").to_numpy(), _matrix(flat.field("vector"))
    found = [_best(ids[a:b], rows[a:b], LIST // 3, floor[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    columns = [pa.array(np.concatenate([f[k] for f in found]) if found else []) for k in range(3)]
    pairs = pa.StructArray.from_arrays([columns[0].cast(pa.int64()), columns[1].cast(pa.int64()), columns[2].cast(pa.float64())], ["a", "b", "score"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32()), pairs)


def _top(edges: DataFrame, most: int, *order: Column, by: str = "a") -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return edges.withColumn("rank", rank).filter(F.col("rank") <= most).drop("rank")


def _nearest(edges: DataFrame, most: int) -> DataFrame:
    return _top(edges.groupBy("a", "b").agg(F.max("score").alias("score")), most, F.desc("score"), F.col("b"))


def _both_ways(graph: DataFrame, most: int, draw: int = 0) -> DataFrame:
    """(a, b): up to ``most`` neighbours of each vector, and as many of those that list it, drawn by hash."""
    by_hash = F.xxhash64(F.lit(draw), "a", "b"), F.col("b")
    back = graph.select(F.col("b").alias("a"), F.col("a").alias("b"))
    return _top(graph.select("a", "b"), most, *by_hash).union(_top(back, most, *by_hash)).distinct()


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """(a, b, score): the ``LIST`` nearest others found for each of ``vectors`` (node long, vector array<float>)."""
    # Blocks are cut by place in the whole order, so that they are as large however the rows are partitioned.
    sides = vectors.select("node", F.posexplode(_sides("vector")).alias("start", "side"))
    ordered = with_position(sides, ["start", "side", "node"], "place")
    blocks = ordered.select("node", "start", F.floor(F.col("place") / BLOCK).alias("block")).join(vectors, "node")
    edges = blocks.select("start", "block", "node", "vector").groupBy("start", "block").applyInArrow(_compare_block, EDGE)
    graph = materialize(_nearest(edges, LIST), "graph")
    # Lists only ever get nearer, so this ends; larger tables take more turns.
    for turn in itertools.count():
        floor = graph.groupBy(F.col("a").alias("node")).agg(
            F.when(F.count("*") >= LIST, F.min("score")).otherwise(float("-inf")).alias("floor")
        )
        known = vectors.join(floor, "node").select(F.col("node").alias("b"), F.struct("node", "floor", "vector").alias("member"))
        meeting = _both_ways(graph, JOINED, turn).join(known, "b").groupBy("a").agg(F.collect_list("member").alias("members"))
        better = meeting.select(F.inline(_introduce("members")))
        improved = materialize(_nearest(graph.union(better), LIST), "graph")
        new = improved.join(graph, ["a", "b"], "anti").count()
        graph = improved
        if new <= SETTLED * LIST * floor.count():
            return graph


def _walk(queries: DataFrame, vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """(query, b, score): the ``BEAM`` nearest vectors that a walk from each of ``queries`` (query, vector) finds."""
    links = materialize(_both_ways(graph, LIST), "links")
    asked = queries.select("query", F.col("vector").alias("asked"))
    beam = queries.select("query", F.col("query").alias("b"), F.lit(float("inf")).alias("score"), F.lit(False).alias("done"))
    while True:
        open_ends = beam.filter("not done").select("query", F.col("b").alias("a"))
        reached = open_ends.join(links, "a").select("query", "b").distinct().join(beam.select("query", "b"), ["query", "b"], "anti")
        scored = (
            reached.join(vectors.select(F.col("node").alias("b"), "vector"), "b")
            .join(asked, "query")
            .select("query", "b", inner_product("asked", "vector").alias("score"), F.lit(False).alias("done"))
        )
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "b"))
        kept = beam.withColumn("done", F.lit(True)).union(scored).withColumn("rank", rank).filter(F.col("rank") <= BEAM + 1).drop("rank")
        beam = materialize(kept, "beam")
        if beam.filter("not done").isEmpty():
            return beam.select("query", "b", "score")


def nearest_rows(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows found for the rows of ``vectors`` (vec_id long, embedding array<float>) that ``is_query`` picks.

    Nearness is the largest inner product.  Returns query_id, rank (from 1), vec_id and
    score (the inner product of the original vectors, in double precision), nearest first,
    ties to the smaller vec_id; fewer rows where there are fewer candidates.

    Vectors that are null, empty or zero, hold null or non-finite components, or have
    another length than most take no part, nor do rows without vec_id.  Equal
    vectors are one place in the graph and all appear in the result.  Other columns
    are not read.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (usual.n if usual else 0)).groupBy("vec_id", "embedding").agg(F.max("asks").alias("asks"))
    rows = materialize(rows, "usable")
    nodes = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    placed = materialize(attach_per_key(rows, nodes, "embedding", "copies", "vec_id", COPIES), "places")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    nodes = placed.filter("node = vec_id").select("node", "embedding", norm.alias("norm"))
    longest = nodes.agg(F.max("norm")).first()[0] or 1.0
    rest = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest**2) - F.col("norm") ** 2))
    even = F.transform(F.concat(F.col("embedding").cast("array<double>"), F.array(rest)), lambda x: (x / longest).cast("float"))
    levelled = materialize(nodes.select("node", even.alias("vector")), "vectors")
    # A query has no such component: its inner products keep their order.
    asked = placed.filter("asks").select(F.col("node").alias("query")).distinct().join(nodes, F.col("query") == F.col("node"))
    asked = asked.select("query", F.concat(F.col("embedding").cast("array<float>"), F.array(F.lit(0.0).cast("float"))).alias("vector"))
    found = _walk(asked, levelled, neighbour_graph(levelled))

    # Of equal vectors, the k + 1 smallest ids are enough for any query among them.
    copies = _top(placed.select(F.col("node").alias("a"), "vec_id"), k + 1, F.col("vec_id"))
    scored = (
        found.select("query", F.col("b").alias("node"))
        .join(nodes.select("node", "embedding"), "node")
        .join(nodes.select(F.col("node").alias("query"), F.col("embedding").alias("asked")), "query")
        .select("query", F.col("node").alias("a"), inner_product("asked", "embedding").alias("score"))
    )
    # So are the k + 1 nearest places: each holds a row other than the query, but for the query's own.
    scored = _top(scored, k + 1, F.desc("score"), F.col("a"), by="query")
    askers = placed.filter("asks").select(F.col("node").alias("query"), F.col("vec_id").alias("query_id"))
    pairs = askers.join(scored, "query").join(copies, "a").filter("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
