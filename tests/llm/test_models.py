"""Language identification and language-model scores."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from docketflow.llm import language_id, language_model
from docketflow.llm.batches import remainder
from tests.llm.cases import no_documents, odd_documents, sentence


def test_held_out_languages_are_found(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out))
    rows = language_id.identify(docs.filter(held_out), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if r.lang]) > 0.97


def test_texts_without_letters_are_undetermined(spark):
    docs = spark.createDataFrame(
        [(1, "12 ²½ _ !", "en"), (2, None, "en"), (3, "a", None), (4, sentence(1), "en")], "doc_id long, text string, lang string"
    )
    model = language_id.train(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert found[1] == found[2] == ("und", 0.0)
    assert found[3][0] == found[4][0] == "en"
    nothing = language_id.train(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(odd_documents(spark, "lang_pred int, score int"), model).count() == 10


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAIN_SAMPLE", 4)
    texts = ["river stone", "light under", "every garden", "small window"]
    docs = spark.createDataFrame([(t, "en") for t in texts * 10], "text string, lang string")
    assert len(language_id.train(docs).vectors) > 1  # one text alone has one centroid


def test_word_scores_match_their_formula(spark, monkeypatch):
    texts = [sentence(i, 60).title() + " Long" * 9 + "Long" * 9 for i in range(30)]
    texts += ["unseen words only " + "unseen" * 9, "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for t in texts[:30] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for share in (1e-6, 0.01, 1):  # all words looked up in the tasks, some, and none
        monkeypatch.setattr(language_model, "FREQUENT_SHARE", share)
        for r in language_model.score_texts(docs, docs.filter("doc_id < 30")).collect():
            words = tokens(texts[r.doc_id])
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
            assert r.base_score == pytest.approx(base)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)


def test_next_bytes_are_a_distribution():
    training = np.unique(language_model.cells(sentence(1, 500).encode()), return_counts=True)
    above = language_model.above_subtrees(*language_model.subtree_roots(*training))
    seen, unseen = training[0][50] >> 8 << 8, language_model.cells(b"zqzqzqzq")[7] >> 8 << 8
    for context in (seen, unseen):
        row = np.arange(context, context + 256)
        counts = np.zeros(256, np.int64)
        subtree = language_model.merged([training, (row, counts)])
        logs = language_model.cell_logs(*subtree, above)[np.searchsorted(subtree[0], row)]
        assert (10**logs).sum() == pytest.approx(1)


def test_estimator_matches_its_sequential_form():
    expected, zeros, ones = 0.0, 0, 0
    for bit in (1, 1, 0, 1, 0, 0, 0, 1):
        expected += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
        zeros, ones = zeros + (not bit), ones + bit
    assert language_model.estimator_log(np.array([[zeros, ones], [0, 0]])) == pytest.approx([expected, 0])


def plain_log_probability(texts: list[bytes]) -> float:
    """Natural log probability of texts under the weighted tree, node by node."""
    counts = Counter()
    for data in texts:
        b, classes = language_model.bytes_and_contexts(data)
        for byte, *context in zip(b.tolist(), *(c.tolist() for c in classes)):
            bits = f"{byte:08b}"
            for i in range(8):
                for depth in range(language_model.DEPTH + 1):
                    counts[bits[:i], tuple(context[:depth]), bits[i]] += 1
    below, total = Counter(), 0.0
    for bits, context in sorted({k[:2] for k in counts}, key=lambda k: -len(k[1])):
        seen = [[counts[bits, context, "0"], counts[bits, context, "1"]]]
        log = language_model.estimator_log(np.array(seen))[0]
        if len(context) < language_model.DEPTH:
            log = np.logaddexp(log, below[bits, context]) - math.log(2)
        if context:
            below[bits, context[:-1]] += log
        else:
            total += log
    return total


def test_scores_are_ratios_of_weighted_probabilities(spark):
    """One more byte multiplies the probability of the whole tree by its chance."""
    training = [sentence(i, 30).encode() for i in range(4)]
    texts = ["", "r", "\u00e9"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    known = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(training)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, known).collect()}
    before = plain_log_probability(training)
    for i, text in enumerate(texts):
        # The bytes of so short a text follow different contexts at each bit's node only at the root, whose counts hardly change.
        more = (plain_log_probability([*training, text.encode()]) - before) / math.log(10)
        assert found[i] == pytest.approx(more, rel=1e-6 if not text else 0.05)


def test_rare_contexts_are_known_in_a_large_corpus(spark):
    """Four letters nearly always lead to the same fifth, in over 300,000 ways."""
    rng, texts = random.Random(2), []
    follows = rng.choices(range(24), k=24**4)
    for _ in range(400):
        letters = rng.choices(range(24), k=4)
        for _ in range(3000):
            a, b, c, d = letters[-4:]
            letters.append(follows[((a * 24 + b) * 24 + c) * 24 + d] if rng.random() < 0.9 else rng.randrange(24))
        texts.append("".join(chr(97 + x) for x in letters))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scored = language_model.score_texts(docs.filter("doc_id >= 380"), docs.filter("doc_id < 380"))
    assert np.mean([r.score for r in scored.collect()]) / 3000 > -0.6


def test_scores_do_not_depend_on_shards(spark, monkeypatch):
    docs = spark.createDataFrame([(i, sentence(i % 20, 60)) for i in range(40)], "doc_id long, text string")
    scores = lambda: [r.score for r in language_model.score_texts(docs, docs.filter("doc_id < 10")).sort("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(language_model, "SHARD_BYTES", 64)
    monkeypatch.setattr(language_model, "ASKED_CELLS", 0)  # answered in several parts
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    assert language_model.shard_count(4000) == 62
    assert scores() == pytest.approx(whole)


def test_held_out_texts_are_likelier_than_by_word_counts(spark, mid_dir):
    docs = spark.read.parquet(str(Path(mid_dir).parent / "sf0.1" / "documents.parquet")).select("doc_id", "text")
    held_out = remainder("doc_id", 10) == 0
    scored = language_model.score_texts(docs.filter(held_out), docs.filter(~held_out))
    total = scored.selectExpr("sum(score) as score", "sum(base_score) as base").first()
    assert total.score > total.base


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark, "rare int, base int")
    rows = language_model.score_texts(docs, docs).collect()
    assert len(rows) == 10 and all(r.score < 0 and r.base_score <= 0 for r in rows)
    untrained = language_model.score_texts(docs, no_documents(spark)).collect()
    assert {r.n_known for r in untrained} == {0}
    assert language_model.score_texts(no_documents(spark), docs).count() == 0
