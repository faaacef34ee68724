"""Near-copy groups against comparing every pair."""

from __future__ import annotations

import random

from docketflow.llm import simhash
from docketflow.operators.components import connected_components
from tests.llm.cases import no_documents, odd_documents, sentence


def groups_by_pairs(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable key per key, from all pairs of fingerprints."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                near = ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= simhash.RADIUS
                if near and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        words = sentence(i % 15, 300).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    found = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = groups_by_pairs({r.doc_id: r.fingerprint for r in found})
    assert {r.doc_id: r.component for r in found} == expected
    assert 15 <= len(set(expected.values())) < 120


def test_shards_find_every_link_of_two_bits(spark):
    rng = random.Random(5)
    base = rng.getrandbits(63)
    values = [base] + [base ^ (1 << i) ^ (1 << j) for i in range(0, 63, 5) for j in range(i + 1, 63, 7)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = connected_components(simhash.fingerprint_links(prints)).collect()
    assert len(groups) == len(set(values)) and {r.component for r in groups} == {min(values)}


def test_long_chains_join(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_odd_rows_and_one_of_each_group(spark):
    docs = odd_documents(spark, "component string, fingerprint string")
    found = simhash.near_copies(docs).collect()
    assert len(found) == 10
    assert {r.component for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert {r.component for r in found if r.doc_id in (4, 5)} == {4}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "7", "8", "9", "None"]
    assert simhash.near_copies(no_documents(spark)).count() == 0


def test_different_texts_under_one_key_are_kept(spark):
    rows = [(1, sentence(1)), (1, sentence(2)), (1, sentence(2)), (2, sentence(2))]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted({(1, sentence(1)), (1, sentence(2))})
