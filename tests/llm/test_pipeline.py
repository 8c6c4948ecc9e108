from __future__ import annotations

import corpus_pipeline


def test_stages_drop_and_keep(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in left.select("doc_id").collect()}
        left = stage(spark, left, sf_mid).persist()
        assert left.columns == docs.columns
        after = {r.doc_id for r in left.select("doc_id").collect()}
        assert after < before or name == "language"
        if name == "toxicity":
            gone = before - after
            assert sum(labels.get(i) == 0 for i in gone) <= 2
            assert sum(labels.get(i) == 1 for i in after) < 0.3 * sum(labels.values())
    mixed = corpus_pipeline.mix_sources(spark, left, sf_mid)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= after


def test_odd_documents(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_mixing_replaces_columns_of_its_own_names(spark):
    rows = [(i, f"some words {i}", "s" if i % 3 else None, "old", "old") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, copy string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert mixed and {r["size"] for r in mixed} == {3} and {r["copy"] for r in mixed} <= {1, 2}
