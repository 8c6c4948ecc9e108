"""Near-duplicate documents by min-max hashing of word shingles.

One hash function per permutation gives two signature values, the smallest and
the largest hash of a document's shingles.  Bands of these values bring likely
pairs together; the number of bands follows from the similarity, so that a pair
at the threshold is missed with a chance below ``MISS``.  The bands only decide
which documents are compared: every link is confirmed on the full shingle sets.

Groups of documents that share bands are compared as matrix products inside
tasks, which return the links of a spanning forest instead of all pairs.  A
group too large for one task is cut into parts, and each pair of parts is a task
of its own, so no link is lost.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import SPACED, mix, shingle_codes, words
from tallyline.operators.graph import components
from tallyline.plans.pipeline import with_position
from tallyline.session import materialize

ROWS = 6  # signature values in a band
MISS = 1e-8
PART_NODES = 2_000  # texts of one group that a task compares with each other
PART_SHINGLES = 4_000_000
PANEL = 4_096  # shingles in one matrix product
BLOCK = 32_768  # shingles hashed at once; fits a core's cache


def band_count(similarity: float, rows: int = ROWS) -> int:
    """Bands needed to miss a pair at ``similarity`` with a chance of at most ``MISS``."""
    bands = math.ceil(math.log(MISS) / math.log(1 - similarity**rows)) if similarity < 1 else 1
    return bands + bands * rows % 2


def shingle_sets(texts: pa.Array, width: int):
    """(row, sorted codes of the distinct shingles) of each text; a text of fewer words is one shingle."""
    for part in words(texts, SPACED):
        codes = shingle_codes(part.code, width)
        for i in range(part.texts):
            start, stop = part.first[i], part.first[i + 1]
            n = stop - start
            whole = codes[start : stop - width + 1] if n >= width else shingle_codes(part.code[start:stop], max(n, 1))
            yield part.row + i, np.unique(whole)


def _band_keys(sets: list[np.ndarray], multipliers: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of each non-empty set; equal keys mean that all values of the band agree."""
    codes = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * len(multipliers)), np.uint64)
    for p, by in enumerate(multipliers):
        hashed = (codes ^ (by >> np.uint64(1))) * by
        values[:, 2 * p] = np.minimum.reduceat(hashed, starts)
        values[:, 2 * p + 1] = np.maximum.reduceat(hashed, starts)
    bands = values.reshape(len(sets), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for r in range(rows):
        keys = mix(keys * np.uint64(31) + bands[:, :, r])
    return keys.view(np.int64)


def signature(width: int, similarity: float):
    """Column function of a text: its number of distinct shingles, a digest of their set, and its band keys."""
    kind = "struct<n_shingles: bigint, low: bigint, high: bigint, bands: array<bigint>>"
    multipliers = mix(np.arange(1, band_count(similarity) * ROWS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
    n_bands = band_count(similarity)

    @F.arrow_udf(kind)
    def signed(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        digests = np.zeros((len(texts), 2), np.int64)
        keys, held, pending = [np.zeros((0, n_bands), np.int64)], [], 0
        for row, codes in shingle_sets(texts, width):
            sizes[row] = len(codes)
            if not len(codes):
                continue
            digests[row] = np.frombuffer(hashlib.blake2b(codes.tobytes(), digest_size=16).digest(), np.int64)
            held.append(codes)
            pending += len(codes)
            if pending >= BLOCK:
                keys.append(_band_keys(held, multipliers, ROWS))
                held, pending = [], 0
        if held:
            keys.append(_band_keys(held, multipliers, ROWS))
        ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, n_bands, 0))]).astype(np.int32)
        bands = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).ravel()))
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()), bands],
            ["n_shingles", "low", "high", "bands"],
        )

    return signed


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by matrix products over panels of shingles."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1  # a shingle of one set only adds to no intersection
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for left in range(0, int(shared.sum()), PANEL):
        a, b = np.searchsorted(column, [left, left + PANEL])
        panel = np.zeros((n, min(PANEL, int(shared.sum()) - left)), np.float32)
        panel[row[a:b], column[a:b] - left] = 1
        common += panel @ panel.T
    return common


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position among those it reaches through links."""
    size = np.array([len(s) for s in sets], np.float32)
    common = common_counts(sets)
    linked = 100.0 * common >= percent * (size[:, None] + size[None, :] - common).astype(np.float64)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        least = np.minimum(least, label)[np.minimum(least, label)]
        if (least == label).all():
            return label
        label = least


def _confirm(width: int, percent: int):
    def confirm(block: pa.Table) -> pa.Table:
        block = block.sort_by("node").combine_chunks()
        texts = block.column("text")
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        sets = [codes for _, codes in shingle_sets(texts, width)]
        filled = [i for i, codes in enumerate(sets) if len(codes)]
        node = block.column("node").to_numpy()[filled]
        root = node[forest([sets[i] for i in filled], percent)] if filled else node
        return pa.table({"a": pa.array(node, pa.int64()), "b": pa.array(root, pa.int64())}).filter(pa.array(node != root))

    return confirm


def _blocks(members: DataFrame, part_nodes: int, part_shingles: int) -> DataFrame:
    """Deal the texts of each group to the tasks that compare them: one task, or one for each pair of parts."""
    parts = members.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / part_nodes, F.sum("n_shingles") / part_shingles)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j")),
    )
    return members.join(parts, "root").withColumn("part", part).select("root", "node", F.explode(others).alias("block"))


def _grouped(docs: DataFrame, width: int, percent: int, part_nodes: int, part_shingles: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, first) for each row of ``docs``.

    ``first`` marks the rows of the one text that stands for its group.
    """
    sign, text_key = signature(width, percent / 100), F.xxhash64("text").alias("text_key")
    signed = materialize(docs.select("doc_id", text_key, sign("text").alias("sign")).select("doc_id", "text_key", "sign.*"), "signatures")
    filled = signed.filter("n_shingles > 0 and doc_id is not null")
    # Exact copies have one set: only the first row of each set goes on, as a node.  Nodes are numbered in order of
    # doc_id, so that the smallest node of a group has its smallest doc_id, and two texts under one doc_id stay apart.
    copies = filled.groupBy("low", "high").agg(F.min(F.struct("doc_id", "text_key")).alias("of")).select("low", "high", "of.*")
    numbered = with_position(copies, [F.col("doc_id"), F.col("text_key")], "node")
    nodes = filled.dropDuplicates(["doc_id", "text_key"]).join(numbered.select("doc_id", "text_key", "node"), ["doc_id", "text_key"])
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("root"), F.max("node").alias("last")).filter("root < last")
    groups = components(banded.join(shared.select("band", "root"), "band").select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = materialize(groups.join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node"), "groups")
    texts = docs.select("doc_id", text_key, "text")
    # A merge join at every size: the members grow with the documents, so they are never broadcast.
    blocks = _blocks(members, part_nodes, part_shingles).join(members.select("node", "doc_id", "text_key"), "node")
    blocks = blocks.join(texts.hint("merge"), ["doc_id", "text_key"]).select("root", "block", "node", "text")
    links = blocks.groupBy("root", "block").applyInArrow(_confirm(width, percent), "a long, b long")
    linked = components(links).join(numbered.select(F.col("node").alias("root"), F.col("doc_id").alias("component_id")), "root")
    found = numbered.join(linked, "node", "left").select(
        "low", "high", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.when(F.coalesce("root", "node") == F.col("node"), F.col("text_key")).alias("_first"),
    )
    ids = signed.drop("bands").join(found, ["low", "high"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    alone = F.col("n_shingles") == 0
    first = F.col("doc_id").isNull() | alone | ((F.col("doc_id") == F.col("component_id")) & F.col("text_key").eqNullSafe(F.col("_first")))
    return ids.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(first, F.lit(False)).alias("first"))


def near_copies(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    part_nodes: int = PART_NODES,
    part_shingles: int = PART_SHINGLES,
) -> DataFrame:
    """The group of near copies that each row of ``docs`` (doc_id long, text string) belongs to.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a
    document's set holds its distinct shingles of ``width`` words, or its whole word
    sequence where that is shorter.  Documents are linked where their sets' common
    part is at least ``percent`` per cent of their union.

    Returns a row for each row: doc_id, n_shingles (size of the set), component_id
    (smallest doc_id reachable through links, the row's own included) and kept
    (doc_id = component_id).  A null, empty or blank text has no shingles and is
    linked with nothing.  Rows without doc_id get no component_id and are kept.
    Repeated rows belong to one component; different texts under one doc_id are
    linked on their own.  Other columns are not read.
    """
    found = _grouped(docs, width, percent, part_nodes, part_shingles)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of near copies; all its columns stay.

    Of repeated rows one stays; different texts under one doc_id are different documents.  Rows without
    doc_id stay.
    """
    found = _grouped(docs, width, percent, PART_NODES, PART_SHINGLES)
    kept = found.filter("first and doc_id is not null").select("doc_id", F.col("text_key").alias("_key")).distinct()
    named = docs.filter("doc_id is not null").withColumn("_key", F.xxhash64("text"))
    left = named.join(kept, ["doc_id", "_key"], "semi").dropDuplicates(["doc_id", "_key"])
    return left.select(docs.columns).unionByName(docs.filter("doc_id is null"))
