"""Named jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.clusters import cluster_vectors
from tallyline.llm.decontaminate import mark_passages
from tallyline.llm.importance import resample
from tallyline.llm.language import identify_languages, learn_languages
from tallyline.llm.mixing import letter_share, mix, word_count
from tallyline.llm.near_copies import near_copies
from tallyline.llm.neighbours import nearest_rows
from tallyline.llm.target_draw import draw_like_target
from tallyline.llm.token_counts import token_counts
from tallyline.llm.top_search import highest_products
from tallyline.llm.toxicity import learn_toxicity, score_toxicity
from tallyline.session import fresh_store, materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A part from 0 to ``parts`` - 1 for each doc_id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four of five parts of the labelled ones; the fifth is held out."""
    docs = table(spark, folder, "documents")
    machine = learn_toxicity(docs, table(spark, folder, "labels").filter(fold(5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items."""
    marked = mark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_rows(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def good_text_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents, drawn so that they read like all those marked as good."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    # A merge join at every size: the ids grow with the documents, so they are never broadcast.
    return resample(docs, docs.join(good.hint("merge"), "doc_id", "left_semi").select("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two of three parts of the documents; the third is held out."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs, docs.filter(fold(3) != 1).select("doc_id", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and the one to keep of each."""
    return near_copies(table(spark, folder, "documents"), width=3, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the byte-level BPE vocabulary in ``TOKENIZER_DIR``, starting from an empty cache."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(table(spark, folder, "documents"), file, fresh_store(spark, "token-cache"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), letter_share(F.col("text")).alias("weight"))
    return mix(materialize(sized, "sizes")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    return draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 other vectors with the highest inner product for every hundredth embedding, without approximation."""
    return highest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster among 40, with how tight its cluster and the whole clustering are."""
    found = materialize(cluster_vectors(table(spark, folder, "embeddings")), "clustered")
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = F.lit(per_cluster.agg(F.sum("cluster_inertia")).first()[0]).cast("long")
    # At most one row for each of the 40 clusters is broadcast.
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256"
    )
