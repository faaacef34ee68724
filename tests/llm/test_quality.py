"""Quality rules and the learned quality score."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketflow.llm import quality_classifier, quality_rules
from docketflow.llm.batches import remainder
from tests.llm.cases import no_documents, odd_documents, sentence


def plain_measures(text: str) -> tuple:
    words = (text or "").encode().split()
    words = [w.decode() for w in words]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines, seen, doubled = (text or "").split("\n"), set(), 0
    for line in lines:
        if line.encode().split():
            doubled += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), doubled, len(repeated)


@pytest.mark.parametrize(
    "text", ["", "a b c a b c x", "é é é é", "x\nx\n\n\nx y\nx", "a#b | c\n <&> %", "a a a a a b", sentence(1), "🙂 ß\x0b\x1c z"]
)
def test_measures_match_a_plain_count(text):
    assert quality_rules.measures(text.encode()) == plain_measures(text)


def test_text_unlike_the_trusted_one_is_rejected(spark):
    good = [(i, sentence(i)) for i in range(40)]
    debris = [(100 + i, sentence(i + 100).replace(" ", "### $$$")) for i in range(8)]  # made-up markup debris
    short, repeated = (200, "only a few words"), (201, "same three words " * 40)
    docs = spark.createDataFrame([*good, *debris, short, repeated], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id long")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, trusted).filter("kept").collect()}
    assert kept == {i for i, _ in good}


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(21_000).selectExpr("id as doc_id", "sha(string(id)) as text")
    assert np.allclose(quality_rules.trigram_ratios(docs, docs), 0)  # all are trusted, so both sides are the same


def test_rules_take_odd_rows_and_empty_tables(spark):
    trusted = spark.createDataFrame([(4,), (None,)], "doc_id long")
    rows = quality_rules.judge_quality(odd_documents(spark), trusted).collect()
    assert len(rows) == 10 and all(isinstance(r.kept, bool) for r in rows)
    assert {r.n_words for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert quality_rules.judge_quality(no_documents(spark), trusted).count() == 0


def test_held_out_documents_are_told_apart(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs, labels.filter(remainder("doc_id", 5) != 0))
    scored = quality_classifier.score_quality(docs, model)
    rows = scored.join(labels, "doc_id").filter(remainder("doc_id", 5) == 0).collect()
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95


def test_scores_of_odd_rows_and_without_labels(spark):
    labels = spark.createDataFrame([(4, 1), (9, 0), (None, 1), (8, None)], "doc_id long, label int")
    docs = odd_documents(spark)
    rows = quality_classifier.score_quality(docs, quality_classifier.train(docs, labels)).collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 for r in rows)
    untrained = quality_classifier.train(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, untrained).collect()} == {0.5}
    assert quality_classifier.score_quality(no_documents(spark), untrained).count() == 0
