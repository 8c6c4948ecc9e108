"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the stage before
it kept; ``run`` applies them in order and stores every stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.decontaminate import mark_passages
from tallyline.llm.language import UNKNOWN, identify_languages, learn_languages
from tallyline.llm.mixing import letter_share, mix, word_count
from tallyline.llm.near_copies import drop_near_copies
from tallyline.llm.toxicity import learn_toxicity, score_toxicity
from tallyline.session import materialize

#: A document whose likeliest language is hardly ahead of the second one is in none.
LEAST_LANGUAGE_LEAD = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are likelier clean than toxic.

    Texts that are null, empty or without known words count as clean; repeated rows are judged alike.
    """
    machine = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, machine).filter("predicted = 0").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents written in a language that the corpus names.

    Texts that are null, empty or without letters are in none and go; so does everything where no row names a language.
    """
    found = identify_languages(docs, learn_languages(docs, docs.select("doc_id", "lang")))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("lead") >= LEAST_LANGUAGE_LEAD)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles."""
    return drop_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no ten-word passage of a benchmark item; null and empty texts hold none."""
    marked = mark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.filter("not contaminated").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: each document as often as its source's target takes it, with its words and the number of the copy.

    A null source is one of its own; null and empty texts are taken with whole epochs only.  Input columns named
    size and copy are replaced.
    """
    row = F.struct(*[c for c in docs.columns if c not in ("size", "copy")]).alias("row")
    sized = docs.select(row, "doc_id", "source", word_count(F.col("text")).alias("size"), letter_share(F.col("text")).alias("weight"))
    taken = mix(materialize(sized, "sizes")).filter("repeats > 0")
    return taken.select("row.*", "size", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``folder``'s documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
