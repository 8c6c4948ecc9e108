from __future__ import annotations

import random
import re

import pytest

from tallyline.operators.graph import components
from tallyline.llm.near_copies import drop_near_copies, near_copies


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(rows, width, percent):
    """doc_id -> (set size, smallest doc_id reachable), comparing every pair."""
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    label = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[k + 1 :]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {doc_id: (len(sets[doc_id]), label[doc_id]) for doc_id in sets}


def made_up_copies(seed=5):
    """Made-up texts: chains of ever more edited copies, exact copies, unrelated and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for group in range(12):
        text = rng.choices(vocabulary, k=rng.choice([8, 40, 150]))
        for _ in range(rng.choice([1, 2, 9, 25])):
            rows.append(" ".join(text))
            if rng.random() < 0.7:
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    rows += [None, "", "  \n\t ", "One", "one", "one two", "ONE\ttwo ", "É é", "é é", " ".join(["same"] * 500)]
    rng.shuffle(rows)
    return [(3 * i + 7, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize(("width", "percent", "part"), [(3, 85, 2000), (5, 80, 2000), (3, 85, 4)])
def test_same_groups_as_comparing_all_pairs(spark, width, percent, part):
    rows = made_up_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, width, percent, part_nodes=part).collect()}
    assert found == brute_force(rows, width, percent)


def test_same_groups_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = near_copies(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    text = "a b c d e f g h"
    docs = spark.createDataFrame(
        [(4, text, 1, "x"), (4, text, 1, "x"), (2, text, 1, None), (None, text, 1, "y"), (9, None, None, "z")],
        "doc_id long, text string, n_shingles int, component_id string",
    )
    rows = [(r.doc_id, r.component_id, r.kept) for r in near_copies(docs).collect()]
    assert sorted(rows, key=str) == sorted(
        [(4, 2, False), (4, 2, False), (2, 2, True), (None, None, True), (9, 9, True)], key=str
    )
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted([r.doc_id for r in left.collect()], key=str) == [2, 9, None]


def test_different_texts_under_one_id_are_both_kept(spark):
    copy, other = "a b c d e f g h i j", "quite another text that has no copy at all"
    rows = [(1, copy), (5, copy), (5, other), (5, other), (7, None), (7, "z y x w v u t"), (8, other + " .")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((r.doc_id, r.text) for r in drop_near_copies(docs, percent=50).collect() if r.text)
    assert left == [(1, copy), (5, other), (7, "z y x w v u t")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(docs).collect() == []


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (60, 70), (70, 60)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 60: 60, 70: 60}
