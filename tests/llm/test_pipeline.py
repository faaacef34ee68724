"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from docketflow.llm import quality_rules
from docketflow.llm.queries import trusted_documents


def test_stages_keep_the_columns_and_drop_only_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").cache()
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir).cache()
        assert kept.schema.names == docs.schema.names
        assert 0 < kept.count() <= count
        docs, count = kept, kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == count


def test_the_learned_score_rejects_what_the_rules_let_through(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    trusted = trusted_documents(spark, small_dir)
    words = docs.join(trusted, "doc_id").orderBy("doc_id").first().text.split()
    # Made up for the test: a good text that ends in one word over and over.
    planted = spark.createDataFrame([(-1, " ".join(words[:100] + words[100:101] * 40))], "doc_id long, text string")
    kept = quality_rules.judge_quality(docs.union(planted), trusted).filter("kept").select("doc_id", "text").cache()
    assert kept.filter("doc_id = -1").count() == 1
    left = corpus_pipeline.apply_quality_classifier(spark, kept, small_dir).cache()
    assert left.filter("doc_id = -1").count() == 0
    assert left.count() > 0.9 * kept.count()


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_columns_named_like_results_come_through(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = ["kept", "n_words", "score", "predicted", "_hash", "blob", "secrets"]
    docs = docs.select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names)).cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, small_dir)
        assert rows.columns == docs.columns
        assert rows.filter(" or ".join(f"`{n}` <> concat('{n} ', doc_id)" for n in names)).count() == 0 < rows.count()
