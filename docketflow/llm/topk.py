"""Exact top-k search by inner product with vector-approximation files.

Each vector has an approximation: the cell of a coarse grid that every
component falls into.  A scan of the cells gives bounds on all scores.  Exact
vectors are then read in the order of their bounds until no unread one can
still enter the best k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Grid cells per component.
CELLS = 64
#: Vectors and queries that one task holds at a time, about.
SLICE_ROWS = 1 << 15
#: Bounds held at once, and exact vectors read at once for a query.
TILE_BOUNDS, READ = 1 << 22, 32


class Approximation:
    """Vectors of integers with their grid cells."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.exact = vectors
        self.low = vectors.min(axis=0)
        self.width = np.maximum(1, -(-(vectors.max(axis=0) - self.low + 1) // CELLS))
        self.cells = ((vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest score that each query can have with each vector, and
        per query how far below it the least possible score lies."""
        scaled, slack = (queries * self.width).astype(np.float64), (self.width - 1).astype(np.float64)
        most = scaled @ self.cells.T.astype(np.float64)
        most += (queries @ self.low + np.maximum(queries, 0) @ slack)[:, None]
        return most, np.abs(queries) @ slack


def best(found: Approximation, ids: np.ndarray, query: np.ndarray, most: np.ndarray, gap: float, k: int) -> list:
    """``(score, id)`` of the k best vectors for one query; ties go to the smaller id."""
    possible = np.flatnonzero(most > -np.inf)
    if len(possible) > k:
        least = np.partition(most[possible], -k)[-k] - gap  # k vectors reach this score for certain
        possible = possible[most[possible] >= least]
    order = possible[np.argsort(-most[possible], kind="stable")]
    top: list[tuple[int, int]] = []
    for start in range(0, len(order), READ):
        if len(top) == k and -top[-1][0] > most[order[start]]:
            break
        part = order[start : start + READ]
        scores = found.exact[part] @ query
        top = sorted(top + [(-int(s), i) for s, i in zip(scores, ids[part].tolist())])[:k]
    return [(-s, i) for s, i in top]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """``(query_id, rank, <key>, score)`` of the k greatest inner products of
    each query with all vectors but itself.

    ``vectors`` has a long key and arrays of longs.  Rows with a null key,
    vector or component take no part.  Rows that repeat a key count once,
    with the smallest vector.  Only vectors of equal length are compared.
    """
    valid = F.col("_vector").isNotNull() & ~F.exists("_vector", lambda x: x.isNull()) & F.col("_id").isNotNull()
    rows = (
        vectors.select(F.col(key).alias("_id"), F.col(vector).alias("_vector"), is_query.alias("_asked"))
        .filter(valid)
        .groupBy("_id")
        .agg(F.min("_vector").alias("_vector"), F.max("_asked").alias("_asked"))
        .withColumn("_size", F.size("_vector"))
    )
    size = rows.agg(F.count("*").alias("n"), F.count_if("_asked").alias("asked")).first()
    slices, blocks = (max(1, -(-n // SLICE_ROWS)) for n in (size.n, size.asked))
    deal = lambda n: F.pmod(F.xxhash64("_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each slice of vectors meets each block of queries once, in a group of bounded size.
    candidates = rows.select("_size", "_id", "_vector", deal(slices).alias("_slice"), every(blocks).alias("_block"))
    queries = rows.filter("_asked").select(
        "_size", "_id", "_vector", deal(blocks).alias("_block"), every(slices).alias("_slice")
    )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("_vector").combine_chunks()
        return table.column("_id").to_numpy(), column.flatten().to_numpy().reshape(table.num_rows, -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            (ids, exact), (asked, wanted) = matrix(left), matrix(right)
            found = Approximation(exact)
            step = max(1, TILE_BOUNDS // len(ids))
            for start in range(0, len(asked), step):
                part = slice(start, start + step)
                most, gaps = found.bounds(wanted[part])
                most[asked[part, None] == ids] = -np.inf
                for name, query, row, gap in zip(asked[part].tolist(), wanted[part], most, gaps):
                    out += [(name, i, s) for s, i in best(found, ids, query, row, gap, k)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "id", "score"])

    groups = ("_size", "_slice", "_block")
    found = (
        candidates.groupBy(*groups)
        .cogroup(queries.groupBy(*groups))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
