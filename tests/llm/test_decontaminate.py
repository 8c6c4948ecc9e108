from __future__ import annotations

import random
import re

import pytest

from tallyline.llm.decontaminate import mark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def found_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size=10):
    """(words, hit words, ids of items with a window in the text), trying every window at every place."""
    mine, hit, found = found_words(text), set(), set()
    for item_id, item in items:
        theirs = found_words(item)
        width = min(size, len(theirs))
        for i in range(len(theirs) - width + 1 if theirs else 0):
            for j in range(len(mine) - width + 1):
                if mine[j : j + width] == theirs[i : i + width]:
                    hit.update(range(j, j + width))
                    found.add(str(item_id))
    return len(mine), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_same_as_trying_every_window(spark, block_bytes):
    """Texts are made up of few words, so that passages overlap and repeat."""
    rng = random.Random(8)
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(["a", "B", "é", "no1", "x"], k=n))
    items = [(i, say(n)) for i, n in enumerate([1, 3, 4, 9, 10, 11, 14, 30, 30])] + [(3, say(12)), (20, None), (21, "?!"), (22, ""), (0, "a")]
    docs = [say(n) for n in [0, 1, 5, 9, 10, 40, 200]]
    docs += [say(5) + " | " + (text or "").upper() + "\t" + say(3) for _, text in items] + [None, "", "É", docs[-1]]
    rows = [(i, text, "clash") for i, text in enumerate(docs)]
    marked = mark_passages(
        spark.createDataFrame(rows, "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
        block_bytes=block_bytes,
    )
    for r in marked.collect():
        assert (r.n_words, r.n_hit, r["items"]) == brute_force(docs[r.doc_id], items), docs[r.doc_id]
        assert r.contaminated == (r.n_hit > 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in mark_passages(docs, none).collect()] == [(2, 0, False)]
    assert mark_passages(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect() == []
