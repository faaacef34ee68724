"""Groups by shared word pairs against comparing every pair of sets."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketflow.llm import minhash, queries
from tests.llm.cases import no_documents, odd_documents, sentence


def word_pairs(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(zip(words, words[1:])) or frozenset([tuple(words)] if words else [])


def groups_by_pairs(docs: dict[int, str | None]) -> dict[int, int]:
    """Smallest reachable key per key."""
    sets = {k: word_pairs(t) for k, t in docs.items()}
    group = {k: k for k in docs}
    links = [
        (a, b)
        for a in docs
        for b in docs
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return group


def edited(seed: int, most: int = 14) -> str:
    """One of a few texts with some words changed."""
    rng = random.Random(seed)
    words = sentence(seed % 6, 120).split()
    for _ in range(rng.randrange(most)):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
    return " ".join(words)


@pytest.mark.parametrize(("bucket", "block"), [(minhash.BUCKET, minhash.BLOCK), (3, 700)])
def test_groups_match_all_pairs(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(minhash, "BUCKET", bucket)
    monkeypatch.setattr(minhash, "BLOCK", block)
    docs = {i: edited(i) for i in range(150)}
    found = minhash.near_copies(spark.createDataFrame([*docs.items()], "doc_id long, text string")).collect()
    expected = groups_by_pairs(docs)
    assert {r.doc_id: r.component for r in found} == expected
    assert 6 < len(set(expected.values())) < 150
    assert all(r.kept == (r.doc_id == r.component) for r in found)


def test_signatures_within_reach_share_a_bucket(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 16, minhash.CHUNKS * minhash.WIDTH)
    rows = [(0, base.astype("<u2").tobytes())]
    for i in range(1, 300):
        other = base.copy()
        at = rng.choice(len(base), minhash.REACH, replace=False)
        other[at] = (other[at] + 1) % (1 << 16)
        rows.append((i, other.astype("<u2").tobytes()))
    table = spark.createDataFrame(rows, "id int, sign binary")
    buckets = F.array(*minhash.bucket_names(F.col("sign")))
    names = [set(r[0]) for r in table.orderBy("id").select(buckets).collect()]
    assert all(names[0] & other for other in names[1:])


def test_odd_rows(spark):
    rows = minhash.near_copies(odd_documents(spark, "component string, kept int, _set int")).collect()
    assert len(rows) == 10
    found = {r.doc_id: (r.n_shingles > 0, r.component, r.kept) for r in rows}
    assert [found[i] for i in (1, 2, 3)] == [(False, i, True) for i in (1, 2, 3)]
    assert found[4] == (True, 4, True) and found[5] == (True, 4, False) and found[None] == (True, None, True)
    assert found[9] == (True, 9, True)
    assert minhash.near_copies(no_documents(spark)).count() == 0


def test_groups_of_all_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.word_pair_groups(spark, small_dir).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_pairs(docs)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(word_pairs(t)) for k, t in docs.items()}
