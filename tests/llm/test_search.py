"""Exact top-k search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from docketflow.llm import topk


def expected(rows: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    scores = [(-sum(a * b for a, b in zip(v, rows[query])), i) for i, v in rows.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def search(spark, rows, k=5):
    vectors = spark.createDataFrame([*rows], "vec_id long, vector array<long>")
    found: dict[int, list] = {}
    for r in topk.top_inner_products(vectors, F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_results_match_all_pairs_with_many_ties(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = {i: rng.integers(-300, 300, 8).tolist() for i in range(400)}
    rows |= {i: rows[7] for i in range(400, 600)}
    for size in (topk.SLICE_ROWS, 90):  # one group of vectors, and several
        monkeypatch.setattr(topk, "SLICE_ROWS", size)
        found = search(spark, rows.items())
        assert found == {q: expected(rows, q, 5) for q in rows if q % 10 == 0}


def test_odd_vectors(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, None), (2, [1, None]), (3, [5, 5]), (None, [9, 9]), (4, [7]), (10, [0, 0])]
    assert search(spark, rows) == {0: [(3, 15), (10, 0)], 10: [(0, 0), (3, 0)]}
    assert search(spark, []) == {}
