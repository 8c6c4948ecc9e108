from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.token_counts import TokenCounter, token_counts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_count(name, text):
    if name.endswith(".model"):
        import sentencepiece

        return len(sentencepiece.SentencePieceProcessor(model_file=path(name)).encode(text))
    from tokenizers import Tokenizer

    return len(Tokenizer.from_file(path(name)).encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def byte_counter():
    from tokenizers import Tokenizer

    with open(path(FILES[0]), "rb") as file:
        return TokenCounter(file.read(), ".json"), Tokenizer.from_file(path(FILES[0]))


PIECES = st.sampled_from(
    [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "a", "it's", "'", "'ll", "É", "12", "...",
     "<|endoftext|>", "<|", "word", "𝔘", "\u0301", "_", "-"]
)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=12).map("".join))
def test_parts_add_up_to_the_whole_text(byte_counter, text):
    counter, model = byte_counter
    assert counter.by_part
    assert counter.counts([text]) == [len(model.encode(text, add_special_tokens=False).ids)]


@pytest.mark.parametrize("name", FILES)
def test_counts_cache_and_limit(spark, tmp_path, name):
    long = "one two three " * 600
    rows = [(1, "Hello  world"), (2, None), (3, ""), (4, "Hello  world"), (5, "a <|endoftext|> b"), (6, long), (None, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_tokens string")
    cache = str(tmp_path / "cache")
    expected = sorted(
        ((i, len((t or "").encode()), n := library_count(name, t or ""), n > 1024) for i, t in rows), key=str
    )
    for _ in range(2):  # the second run finds every count in the cache
        assert sorted(map(tuple, token_counts(docs, path(name), cache).collect()), key=str) == expected
    assert spark.read.parquet(cache).count() == 5


def test_cache_is_kept_apart_by_tokenizer(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Ünïcödé words")], "doc_id long, text string")
    cache = str(tmp_path / "cache")
    found = [token_counts(docs, path(name), cache).first().n_tokens for name in FILES]
    assert found == [library_count(name, "Ünïcödé words") for name in FILES]


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(docs, path(FILES[0]), str(tmp_path / "cache")).collect() == []
