"""Near-copy groups by shared word pairs, through a multi-index join of MinHash signatures.

1. Each text's set of word shingles gets a signature of ``CHUNKS * WIDTH``
   values of 16 bits.  Two texts differ in about as many values as their sets
   differ in shingles.
2. Signatures that differ in at most ``REACH`` values have a chunk with at most
   ``ERRORS`` differences.  So a signature goes to one bucket for each chunk and
   each choice of ``ERRORS`` values that may differ there, and every such pair meets in
   a bucket.  Pairs within reach form clusters.
3. In each cluster the full sets are compared, and only texts that share enough
   shingles are linked.

Equal sets are one entry throughout.  Inside a bucket or a cluster, a search
compares each entry only with those not reached yet, and gives no more links than
entries.  A bucket with more than ``BUCKET`` entries becomes one cluster without a
look at the signatures.  A cluster is cut into blocks of bounded size, and each
pair of blocks is compared by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, texts
from docketflow.operators.components import connected_components
from docketflow.session import written

SHINGLE_WORDS = 2
#: Least share of shingles that linked texts have in common, in percent of all shingles of both.
SIMILARITY = 80
CHUNKS, WIDTH, ERRORS = 10, 5, 1
#: Most differing values of two signatures that are certain to share a bucket.
REACH = CHUNKS * (ERRORS + 1) - 1
#: Entries of a bucket whose signatures are compared.
BUCKET = 4_000
#: Shingles in a block of a cluster.
BLOCK = 500_000
VALUE_BYTES = 2
#: Odd factors that turn one hash of a shingle into the hashes of a signature.
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, CHUNKS * WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(data: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; with fewer words, of them all as one."""
    found = data.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    runs = {*zip(*(found[i:] for i in range(words)))} or {tuple(found)}
    digest, join = xxhash.xxh3_64_intdigest, b" ".join
    return np.unique(np.array([digest(join(run)) for run in runs], np.uint64))


def signature(hashes: np.ndarray) -> bytes:
    """For every factor, the last bits of the least product with a hash."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 1 << 14):
        np.minimum(least, (hashes[start : start + (1 << 14), None] * FACTORS).min(axis=0), out=least)
    return least.astype("<u2").tobytes()


def bucket_names(sign: Column) -> list[Column]:
    """The buckets of a signature: per chunk, its values without each choice of ``ERRORS`` of them."""
    names = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(WIDTH), WIDTH - ERRORS):
            values = [F.substring(sign, VALUE_BYTES * (chunk * WIDTH + i) + 1, VALUE_BYTES) for i in kept]
            names.append(F.xxhash64(F.lit(len(names)), F.concat(*values)))
    return names


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the entries 0 to ``size - 1`` as ``near`` does, one per entry at most.

    ``near`` tells which of some entries are near a given one.
    """
    waiting = np.arange(size)
    while len(waiting) > 1:
        todo, waiting = [int(waiting[0])], waiting[1:]
        while todo and len(waiting):
            at = todo.pop()
            hit = near(at, waiting)
            reached = waiting[hit].tolist()
            yield from ((at, other) for other in reached)
            todo += reached
            waiting = waiting[~hit]


def near_signatures(signs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links between signatures, one a row, within reach."""
    if len(signs) == 2:
        return iter([(0, 1)] if np.count_nonzero(signs[0] != signs[1]) <= REACH else [])
    return spanning_links(len(signs), lambda at, rest: np.count_nonzero(signs[rest] != signs[at], axis=1) <= REACH)


def near_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Links between non-empty sets that have enough in common."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)

    def near(at: int, rest: np.ndarray) -> np.ndarray:
        mine = np.zeros(len(known), bool)
        mine[numbers[ends[at] - sizes[at] : ends[at]]] = True
        common = np.add.reduceat(mine[numbers], ends - sizes, dtype=np.int64)[rest]
        return 100 * common >= similarity * (sizes[at] + sizes[rest] - common)

    return spanning_links(len(sets), near)


def link_table(names: pa.Array, links: Iterator[tuple[int, int]]) -> pa.Table:
    """``(a, b)`` names of linked entries."""
    pairs = np.array([*links], np.int64).reshape(-1, 2)
    return pa.table({"a": names.take(pa.array(pairs[:, 0])), "b": names.take(pa.array(pairs[:, 1]))})


def clusters(sets: DataFrame) -> DataFrame:
    """``(id, component)`` of the sets ``(_set, _sign)`` that others may be near to."""
    rows = sets.select(F.explode(F.array(*bucket_names(F.col("_sign")))).alias("_bucket"), "_set")
    shared = rows.groupBy("_bucket").agg(F.count("*").alias("_size")).filter("_size > 1")
    met = written(rows.join(shared, "_bucket"), "buckets")
    # Entries of a large bucket are tied to the bucket itself.
    large = met.filter(F.col("_size") > BUCKET).select(F.col("_set").alias("a"), F.unhex(F.hex("_bucket")).alias("b"))
    small = (
        met.filter(F.col("_size") <= BUCKET)
        .join(sets, "_set")
        .groupBy("_bucket")
        .agg(F.collect_list(F.struct("_set", "_sign")).alias("members"))
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            names, signs = members.flatten().flatten()
            table = np.frombuffer(b"".join(signs.to_pylist()), "<u2").reshape(len(signs), -1)
            ends = np.cumsum(members.value_lengths().to_numpy()).tolist()
            found = (
                (start + a, start + b)
                for start, end in zip([0, *ends], ends)
                for a, b in near_signatures(table[start:end])
            )
            yield from link_table(names, found).to_batches()

    return connected_components(small.mapInArrow(link, "a binary, b binary").union(large))


def confirmed_links(docs: DataFrame, near: DataFrame, similarity: int, words: int) -> DataFrame:
    """``(a, b)`` sets of the clusters ``near`` that have enough shingles in common.

    ``near`` holds ``_set``, ``_cluster``, ``_blocks`` and the ``_row`` of ``docs`` that has the text.
    """
    blocks = F.col("_blocks")
    own = F.pmod(F.xxhash64("_set"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: F.struct(F.least(x, own), F.greatest(x, own)))
    found = docs.join(near, "_row").dropDuplicates(["_set"])
    cut = found.select("_cluster", F.explode(cells).alias("_cell"), "_set", "_text")

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = [shingles(x, words) for x in texts(table.column("_text"))]
        return link_table(table.column("_set"), near_sets(sets, similarity))

    return cut.groupBy("_cluster", "_cell").applyInArrow(link, "a binary, b binary")


def near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: int = SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles`` (size of its set),
    ``component`` (the smallest key reachable over links) and ``kept``.

    Null texts and texts without words have empty sets and are linked with
    nothing.  A row without a key joins its text's group but names none.
    Different texts under one key are told apart.  ``kept`` marks the rows whose
    key names their group; repeated rows are all kept.  Other columns are ignored.
    """
    fields = [("n_shingles", T.LongType()), ("_set", T.BinaryType()), ("_sign", T.BinaryType())]

    def described(data: bytes) -> tuple:
        found = shingles(data, words)
        if not len(found):
            return 0, None, None
        return len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), signature(found)

    def build():
        return lambda piece: [*zip(*map(described, texts(piece.column("_text"))))]

    row = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    source = docs.select(F.col(key).alias("_key"), row.alias("_row"), F.col(text).alias("_text"))
    prints = add_columns(source, "_text", build, T.StructType([T.StructField(*f) for f in fields]))
    prints = written(prints.drop("_text"), "signatures")
    sets = prints.filter("_set is not null").groupBy("_set").agg(
        F.min("_key").alias("_least"), F.min("_row").alias("_row"), F.min("n_shingles").alias("n"), F.min("_sign").alias("_sign")
    )
    sets = written(sets, "sets")

    near = sets.drop("_least", "_sign").join(clusters(sets.select("_set", "_sign")).toDF("_set", "_cluster"), "_set")
    near = written(near, "clusters")
    sizes = near.groupBy("_cluster").agg(F.ceil(F.sum("n") / BLOCK).alias("_blocks"), F.count("*").alias("_size"))
    near = near.join(sizes.filter("_size > 1"), "_cluster").select("_set", "_cluster", "_blocks", "_row")
    links = confirmed_links(source.select("_row", "_text"), near, similarity, words)

    groups = sets.select("_set", "_least").join(connected_components(links).toDF("_set", "_group"), "_set", "left")
    groups = groups.withColumn("_group", F.coalesce("_group", "_set"))
    names = groups.groupBy("_group").agg(F.min("_least").alias("component"))
    named = prints.join(groups.join(names, "_group").select("_set", "component"), "_set", "left")
    component = F.when(F.col("_set").isNull(), F.col("_key")).otherwise(F.col("component"))
    return named.select(
        F.col("_key").alias(key), "n_shingles", component.alias("component"), F.col("_key").eqNullSafe(component).alias("kept")
    )
