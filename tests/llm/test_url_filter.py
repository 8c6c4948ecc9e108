"""All addresses here are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tallyline.llm.url_filter import Rule, character_ngrams, judge, train

RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
)


@pytest.fixture(scope="module")
def model(spark):
    bad = [f"http://{a}-{b}.example.org/{i}" for i, a in enumerate(["casino", "poker", "bet"]) for b in ("win", "club", "now")]
    good = [f"http://{a}{b}.example.org/{i}" for i, a in enumerate(["garden", "school", "museum", "river"]) for b in ("", "news", "s")]
    return train(spark.createDataFrame([(u, 1) for u in bad] + [(u, 0) for u in good] + [(None, 1)], "url string, blocked int"))


def test_rules_and_model(spark, model):
    cases = {
        "http://A.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://m.Example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://m.www.example.com/en/?q": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://anexample.com/en/": ("anexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://y.net/es/a://b": ("y.net", "/es/a://b", "net/es/", "block"),
        "https://royal-casino.example.org/a": ("royal-casino.example.org", "/a", None, "block"),
        "https://old-museum.example.org/a": ("old-museum.example.org", "/a", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "a\nb://ÄB.org/\n": ("Äb.org", "/\n", None, "allow"),
        None: ("", "", None, "allow"),
        "http://h.org/" + "x" * 30_000: ("h.org", "/" + "x" * 30_000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.url: r for r in judge(pages, RULES, model).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        r = found[url]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), url


def test_empty_and_repeated(spark, model):
    pages = spark.createDataFrame([(1, "http://a.org/"), (1, "http://a.org/")], "page_id long, url string")
    assert judge(pages, RULES, model).count() == 2
    assert judge(pages.limit(0), RULES, model).collect() == []


def test_long_addresses_take_time_in_proportion(spark):
    grams = lambda n: spark.range(1).select(F.size(character_ngrams(F.repeat(F.lit("aé"), n))).alias("n")).first().n
    grams(10)
    took = []
    for n in (20_000, 160_000):
        start = time.perf_counter()
        assert grams(n) == 3 * (2 * n + 2) - 2 - 3 - 4
        took.append(time.perf_counter() - start)
    assert took[1] < 8 * took[0] + 5


def test_ngrams_of_short_texts_and_characters_beyond_16_bits(spark):
    found = spark.range(1).select(character_ngrams(F.lit("")).alias("none"), character_ngrams(F.lit("😀b")).alias("two")).first()
    assert found.none == [] and found.two == ["^😀b", "😀b$", "^😀b$"]
