"""Token counts of documents, kept in a cache of content digests.

The cache is a Parquet folder with one row per tokenizer version and content: the
SHA-256 of the tokenizer file, the SHA-256 of the text, and the count.  A run joins
its documents to it, encodes each distinct text that is missing once, and appends
those counts.  A run that is cut short leaves the cache usable: rows appended twice
agree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
BATCH_CHARS = 500_000
MEMO_WORDS = 1_000_000
#: A single space between two characters that are not white space.
_GAP = re.compile(r" (?=\S)(?<=\S )")


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added begin or end tokens.

    A byte-level BPE tokenizer splits a text before every single space between
    words, whatever stands around it, and encodes the parts on their own.  So
    counts of such parts add up to the text's count, and each part is encoded once
    and remembered (up to ``MEMO_WORDS`` parts).  Other tokenizers get whole texts.
    """

    def __init__(self, content: bytes, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.memo: dict[str, int] = {}
        if kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.encode = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.by_part = False
        else:
            import json

            from tokenizers import Tokenizer

            model = Tokenizer.from_str(content.decode())
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            spec = json.loads(content)
            pre = spec.get("pre_tokenizer") or {}
            self.by_part = (
                pre.get("type") == "ByteLevel"
                and pre.get("use_regex", True)
                and not pre.get("add_prefix_space")
                and not spec.get("normalizer")
                and not any(
                    t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"]
                )
            )

    def counts(self, texts: list[str]) -> list[int]:
        if not self.by_part:
            return self.encode(texts)
        split = []
        for text in texts:
            first, *rest = _GAP.split(text)
            split.append([first, *[" " + word for word in rest]])
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = list(set().union(*split) - self.memo.keys())
        self.memo.update(zip(new, self.encode(new), strict=True))
        return [sum(map(self.memo.__getitem__, parts)) for parts in split]


def _encoder(spark: SparkSession, content: bytes, kind: str):
    shared = spark.sparkContext.broadcast(content)  # one tokenizer file

    @F.arrow_udf("bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value, kind)
        for texts in batches:
            found, held, size = [], [], 0
            for text in texts:
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= BATCH_CHARS:
                    found += counter.counts(held)
                    held, size = [], 0
            yield pa.array(found + (counter.counts(held) if held else []), pa.int64())

    return encode


def _cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache table; empty where the folder does not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def token_counts(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text of ``docs`` (doc_id, text), using and filling ``cache``.

    ``tokenizer_file`` is a tokenizers ``.json`` or a sentencepiece ``.model`` file that
    the driver can open; ``cache`` is a folder that all executors share.  Strings of
    special tokens inside a text are treated as the library does by default.

    Returns a row for each row: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more
    than ``limit`` tokens).  A null text counts as an empty one.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = _cache(spark, cache).filter(F.col("tokenizer") == version)
    missing = keyed.select("digest", "text")
    if not known.isEmpty():
        missing = missing.join(known, "digest", "anti")
    encode = _encoder(spark, content, os.path.splitext(tokenizer_file)[1])
    missing.dropDuplicates(["digest"]).select(
        F.lit(version).alias("tokenizer"), "digest", encode("text").alias("n_tokens")
    ).write.mode("append").parquet(cache)
    counts = _cache(spark, cache).filter(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sizes = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
