from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tallyline.llm.queries import benchmark_like_documents
from tallyline.llm.target_draw import draw_like_target


def word_runs(text, longest):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def brute_force(rows, target, percent=10, longest=1, buckets=10_000, least=20, seed="2024"):
    """Rows of (doc_id, n_features, weight, score, rank), by counting every text on its own."""
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    apart = [(doc_id, *word_runs(text, longest)) for doc_id, text in rows]
    raw = Counter(bucket(run) for _, _, runs in apart for run in runs)
    wanted = Counter(bucket(run) for text in target for run in word_runs(text, longest)[1])
    s, t = sum(raw.values()) + buckets, sum(wanted.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1.0) * s / ((raw[b] + 1.0) * t)))
    scored = []
    for doc_id, found, runs in apart:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(run)) for run in runs)
        scored.append((doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(found)))
    able = sorted((r for r in scored if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    rank = {id(r): i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return Counter((*r[:4], rank.get(id(r))) for r in scored)


def test_documents_equal_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    found = Counter(tuple(r) for r in benchmark_like_documents(spark, sf_small).collect())
    assert found == brute_force([tuple(r) for r in docs], target)
    assert sum(r[4] is not None for r in found) > 0


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_runs_across_lines_odd_texts_and_repeated_rows(spark, longest):
    # Made-up texts: short and blank lines between which runs go on, repeated lines and rows, odd characters.
    rows = [
        (1, "one two\nthree\n\nfour five six\none two"), (1, "one two\nthree\n\nfour five six\none two"), (1, "other text"),
        (2, None), (3, ""), (4, "\n\n \n"), (5, "É é\x00Zürich\nzürich 12,5"), (6, "a " * 3000 + "\n" + "x" * 500), (None, "one two"),
        (7, "one two\none two\none two"), (8, "one\ntwo\nthree\nfour\n"), (9, None), (9, None), (10, "one two"), (11, "\none two"),
    ]
    target = ["one two three", None, "x y"]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, line_key int, weight int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = draw_like_target(docs, wanted, percent=50, longest=longest, buckets=97, least_words=2)
    assert Counter(tuple(r) for r in found.collect()) == brute_force(rows, target, 50, longest, 97, 2)


def test_empty_tables(spark):
    docs, nothing = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(nothing, docs).collect() == []
    assert [(r.doc_id, r.n_features, r.rank) for r in draw_like_target(docs, nothing).collect()] == [(1, 2, None)]
