"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import materialize


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node next to it.

    ``upward`` moves the neighbours above a node, otherwise those below it and the
    node itself.  Each pass keeps the components and shortens the paths in them.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else both.filter("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = near.filter("b > a") if upward else near
    linked = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        linked = linked.union(least.select("a", F.col("least").alias("b")))
    return linked.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: ids of one ordered type); root is the smallest node reachable.

    Loops and repeated edges are allowed; nodes without an edge to another node are
    not returned.  The rounds grow with the logarithm of the longest path, and
    each round's edges are written to the shared checkpoint folder.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "edges")
    while True:
        # Done when no node has two parents and no parent has a parent: every edge then names the root.
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        tangled = parents.filter("n > 1").select("a").union(parents.join(edges.select(F.col("b").alias("a")), "a", "semi").select("a"))
        if tangled.isEmpty():
            break
        edges = materialize(_star(_star(edges, upward=True), upward=False), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def groups_by_shared(pairs: DataFrame, member: str, shared: str) -> tuple[DataFrame, DataFrame]:
    """Groups of members tied together, directly or through others, by things they share.

    ``pairs`` (member, shared) is stored and holds no nulls.  Returns (member, group) for every
    member and (shared, group) for every shared thing; group is the smallest member of the group.
    """
    least = materialize(pairs.groupBy(shared).agg(F.min(member).alias("_least")), "least-members")
    roots = components(pairs.join(least, shared).select(F.col(member).alias("a"), F.col("_least").alias("b")))

    def grouped(rows: DataFrame, key: str) -> DataFrame:
        found = rows.join(roots, F.col(key) == F.col("node"), "left")
        return found.withColumn("group", F.coalesce("root", key)).drop("node", "root")

    members = grouped(pairs.select(member).distinct(), member)
    return members, grouped(least, "_least").drop("_least")
