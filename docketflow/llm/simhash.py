"""Near-copy groups by SimHash fingerprints and BK-trees.

Every text gets a 64-bit fingerprint of its word shingles.  Texts whose
fingerprints differ in few bits are linked, and links join into groups.

The fingerprints are dealt into shards that each hold a BK-tree.  A
fingerprint is cut into eight bytes; two fingerprints within two bits of each
other agree in at least six of them.  So each fingerprint goes to the 28
shards named by six of its bytes, and every link shows up in one of them.  A
shard's members differ in 16 bits at most, which bounds its tree at 65,536
nodes however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, texts
from docketflow.operators.components import connected_components
from docketflow.session import written

SHINGLE_WORDS = 3
#: Most differing bits of two linked fingerprints.
RADIUS = 2
HASH_SEED = 42
BYTES = 8


def fingerprint(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; zero without words."""
    words = data.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(words[i : i + shingle_words]), HASH_SEED) for i in range(last)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


class BKTree:
    """Fingerprints in which each child hangs on the edge numbered by its
    distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Values within the radius; only edges that can lead to one are followed."""
        todo = [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (value ^ node).bit_count()
            if distance <= radius:
                yield node
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    todo.append(children[edge])


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join a shard's members as its tree does: at most one a member."""
    tree, parent = BKTree(), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                parent[a] = b
                yield value, other
        tree.add(value)


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)`` pairs of the distinct ``fingerprint`` values of ``prints``
    that connect all fingerprints within the radius, directly or in steps."""
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the shards find links of up to {RADIUS} bits")
    masks = []
    for free in combinations(range(BYTES), RADIUS):
        mask = sum(0xFF << (8 * i) for i in range(BYTES) if i not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = (
        prints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))))
        .groupBy("pos", "col")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                signed = np.sort(members.values.to_numpy())
                pairs = np.array([*shard_links(signed.view(np.uint64).tolist(), radius)], np.uint64).reshape(-1, 2)
                a, b = pairs.view(np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], names=["a", "b"])

    return shards.mapInArrow(link, "a long, b long").distinct()


def copy_groups(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """``(_key, fingerprint)`` per row of ``docs``, and per fingerprint the
    ``first`` row of its near-copy group: its ``_key`` and the ``_hash`` of its
    text.  It is null if no row of the group has a key."""
    field = T.StructType([T.StructField("fingerprint", T.LongType())])

    def build():
        return lambda piece: [[fingerprint(x) for x in texts(piece.column("_text"))]]

    source = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    prints = written(add_columns(source, "_text", build, field).drop("_text"), "fingerprints")
    row = F.when(F.col("_key").isNotNull(), F.struct("_key", "_hash"))
    least = prints.groupBy("fingerprint").agg(F.min(row).alias("least"))
    groups = connected_components(fingerprint_links(prints)).withColumnRenamed("id", "fingerprint")
    grouped = least.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    first = grouped.groupBy("component").agg(F.min("least").alias("first"))
    return prints.drop("_hash"), grouped.join(first, "component").select("fingerprint", "first")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, its ``fingerprint`` (signed long) and its
    ``component``, the smallest key reachable over links.

    Null and empty texts share the fingerprint zero.  A row without a key
    joins the group of its fingerprint but names none.  Repeated rows stay
    repeated; other columns are ignored.
    """
    prints, groups = copy_groups(docs, key, text)
    return prints.join(groups, "fingerprint").select(
        F.col("_key").alias(key), "fingerprint", F.col("first._key").alias("component")
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-copy group: that of the smallest
    key, once if rows repeat.  Different texts under one key are told apart.
    Rows without a key are all kept, as no group can name them."""
    _, groups = copy_groups(docs, key, text)
    first = groups.filter("first is not null").select(F.col("first._key").alias(key), "first._hash").distinct()
    kept = docs.withColumn("_hash", F.xxhash64(text)).join(first, [key, "_hash"], "left_semi")
    return kept.dropDuplicates([key, "_hash"]).select(docs.columns).union(docs.filter(F.col(key).isNull()))
