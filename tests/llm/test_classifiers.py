"""All texts here are made up for the tests; "vile" and "group" stand for an insult and those it is aimed at."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import LEAST_LANGUAGE_LEAD
from tallyline.llm import queries
from tallyline.llm.importance import resample
from tallyline.llm.language import PIECE, identify_languages, learn_languages, presence
from tallyline.llm.toxicity import learn_toxicity, score_toxicity

ODD = [None, "", " \n", "12 ... !", "x" * 30_000, "word " * 40_000]


def share_right(rows):
    return sum(rows) / len(rows)


@pytest.fixture(scope="module")
def insults(spark):
    """Toxic is the pair of both words; either alone is harmless."""
    rng = random.Random(1)
    rows = []
    for i in range(1_200):
        text, vile, group = rng.choices([f"word{k}" for k in range(80)], k=30), rng.random() < 0.5, rng.random() < 0.5
        text += ["vile"] * vile + ["group"] * group
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(vile and group)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_learns_a_pair_of_terms(insults):
    machine = learn_toxicity(insults.select("doc_id", "text"), insults.filter("doc_id % 4 <> 0").select("doc_id", "toxic"))
    scored = score_toxicity(insults, machine).filter("doc_id % 4 = 0").collect()
    assert share_right([r.predicted == r.toxic for r in scored]) > 0.97


def test_toxicity_of_odd_rows(spark, insults):
    machine = learn_toxicity(insults.select("doc_id", "text"), insults.select("doc_id", "toxic"))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)] * 2, "doc_id long, text string, score string")
    found = score_toxicity(rows, machine).collect()
    assert len(found) == 2 * len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    nothing = learn_toxicity(insults, insults.limit(0).select("doc_id", "toxic"))
    assert {r.predicted for r in score_toxicity(rows, nothing).collect()} == {0}
    assert score_toxicity(rows.limit(0), machine).collect() == []


def test_toxicity_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    machine = learn_toxicity(docs, labels.filter("doc_id % 5 <> 0"))
    scored = score_toxicity(docs, machine).join(labels.filter("doc_id % 5 = 0"), "doc_id").collect()
    clean, toxic = ([r.score for r in scored if r.toxic == value] for value in (0, 1))
    above = [b > a for a in clean for b in toxic]
    assert share_right(above) > 0.85


def test_languages_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = learn_languages(docs, docs.filter("doc_id % 3 <> 1").select("doc_id", "lang"))
    found = identify_languages(docs.filter("doc_id % 3 = 1"), model).collect()
    assert share_right([r.lang == r.lang_pred for r in found]) > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("aba bab aab", "x"), ("oko kok ook", "y"), (None, "y"), ("aba", None)] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs, docs.select("doc_id", "lang"))
    asked = spark.createDataFrame([(t, "clash") for t in [*ODD, "bab baba", "kok oko", "é"]], "text string, lang_pred string")
    found = {r.text: r for r in identify_languages(asked, model).collect()}
    assert [found[t].lang_pred for t in ODD[:4]] == ["und"] * 4
    assert (found["bab baba"].lang_pred, found["kok oko"].lang_pred) == ("x", "y")
    assert all(0 <= r.score <= 1 for r in found.values()) and found["é"].lang_pred in ("x", "y")
    unlearned = learn_languages(docs, docs.limit(0).select("doc_id", "lang"))
    assert {r.lang_pred for r in identify_languages(asked, unlearned).collect()} == {"und"}


def test_short_clean_texts_stand_out_among_many_languages(spark):
    # Thirty made-up languages, each with syllables of its own.
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    spoken = [["".join(rng.choices(letters, k=3)) for _ in range(12)] for _ in range(30)]
    say = lambda lang, n: " ".join("".join(rng.choices(spoken[lang], k=2)) for _ in range(n))
    rows = [(i, say(i % 30, 60), f"l{i % 30}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(say(i % 30, 12), f"l{i % 30}") for i in range(90)], "text string, lang string")
    found = identify_languages(asked, learn_languages(docs, docs.select("doc_id", "lang"))).collect()
    assert share_right([r.lang == r.lang_pred and r.lead >= LEAST_LANGUAGE_LEAD for r in found]) > 0.95


def test_long_texts_are_scored_in_parts_alike():
    text = "".join(random.Random(3).choices("abcdefghij é", k=9_000))
    texts = pa.array(["short", text, None, "another"])
    whole, parts = (list(presence(texts, limit)) for limit in (1 << 18, PIECE))
    assert len(whole) == 1 and len(parts) > 4
    for place in (2, 3):  # vectors, sizes
        assert np.allclose(whole[0][place], np.concatenate([p[place] for p in parts]))
    assert (whole[0][0] + whole[0][1]).tolist() == np.concatenate([p[0] + p[1] for p in parts]).tolist()
    assert whole[0][3].sum() == sum(len(t.encode()) for t in ("short", text, "another"))


def test_resampling_prefers_the_target(spark):
    rng = random.Random(2)
    say = lambda words: " ".join(rng.choices(words, k=40))
    good, bad = [f"g{k}" for k in range(50)], [f"b{k}" for k in range(50)]
    rows = [(i, say(good if i % 4 == 0 else bad)) for i in range(400)] + [(1000 + i, text) for i, text in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(say(good),) for _ in range(100)], "text string")
    found = resample(docs, target, share=0.2).collect()
    chosen = [r.doc_id for r in found if r.selected]
    assert len(found) == len(rows) and len(chosen) == int(0.2 * len(rows))
    assert share_right([i % 4 == 0 for i in chosen if i < 1000]) > 0.95
    assert sorted(r.draw for r in found) == list(range(1, len(rows) + 1))
    assert resample(docs, target.limit(0), share=0.5).filter("selected").count() == len(rows) // 2
    assert resample(docs.limit(0), target).collect() == []


def test_target_counts_every_good_text(spark, tmp_path):
    rows = spark.range(50_000).selectExpr("id AS doc_id", "concat('word', id % 7, ' term', id % 1999) AS text", "int(id % 5 > 0) AS quality")
    rows.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    rows.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    weights = lambda found: {r.doc_id: r.log_weight for r in found.select("doc_id", "log_weight").collect()}
    assert weights(queries.good_text_sample(spark, str(tmp_path))) == pytest.approx(weights(resample(rows, rows.filter("quality = 1"))))
