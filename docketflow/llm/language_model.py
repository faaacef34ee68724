"""Language-model scores of texts: context-tree weighting over bytes, beside
a smoothed word unigram baseline.

The byte model predicts each byte bit by bit.  Every node of the tree of
preceding bytes keeps a Krichevsky-Trofimov estimate per bit, and context-tree
weighting mixes the estimates of all depths by how well each explains the
training texts.  Preceding bytes are read as one of 32 classes, six deep, and
every context that occurs is a node, however rare it is.

So the tree grows with the corpus, and no process holds it whole.  The nearest
three classes name a subtree; subtrees are dealt into shards that tasks weigh
on their own, the more shards the more text there is.  Only the few nodes above
them are weighed on the driver.  Texts are scored in blocks: each asks the
shards for the bytes and contexts that it has, once each, and gets their log
probabilities.  A shard answers a bounded part of what it is asked at a time.

The baseline needs the count of every word, a table that grows with the
corpus.  Words so frequent that only a bounded number can exist are looked up
in the tasks; all rarer ones are joined by a shuffle that no frequent word
can skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, arrow_type, slices, texts
from docketflow.session import written

#: A word is frequent if it makes up this share of all tokens; so at most a million words are.
FREQUENT_SHARE = 1e-6
#: Longer words are looked up by their digest, which bounds that table's bytes.
FREQUENT_BYTES = 32
SMOOTHING = 0.1
WHITE_SPACE = r"[\x20\x09-\x0D]+"

DEPTH, CLASS_BITS = 6, 5
CLASSES = 1 << CLASS_BITS
#: Nearest classes that name a subtree, and training bytes for each shard of subtrees.
TOP, SHARD_BYTES = 3, 2 << 20
#: A prime above the number of subtrees, by which they are spread over the shards.
SPREAD, STEP = 32771, 20011
#: Text bytes of a block, beside a single longer text.
BLOCK_BYTES = 64 << 20
#: Follows the last byte of a text; UTF-8 never contains it.
END = 0xFF
#: Counted cells that a task holds before it first merges them, and merged ones from which it hands them on.
PENDING_CELLS, MOST_CELLS = 1 << 21, 1 << 22
#: Cells that a shard answers at once, or twice as many as it has itself.
ASKED_CELLS = 1 << 21

#: Class of a preceding byte: each lower-case letter, then space, other
#: controls, digits, other ASCII, first and later bytes of longer characters.
BYTE_CLASS = np.full(256, 29, np.int64)
BYTE_CLASS[97:123] = np.arange(26)
BYTE_CLASS[:32], BYTE_CLASS[32], BYTE_CLASS[48:58] = 27, 26, 28
BYTE_CLASS[192:], BYTE_CLASS[128:192] = 30, 31
START_CLASS = 27


def bytes_and_contexts(data: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bytes of a lower-cased text with its end, and the classes before each, nearest first."""
    b = np.frombuffer(data + bytes([END]), np.uint8)
    before = np.concatenate((np.full(DEPTH, START_CLASS), BYTE_CLASS[b[:-1]]))
    return b, [before[DEPTH - back : DEPTH - back + len(b)] for back in range(1, DEPTH + 1)]


def cells(data: bytes) -> np.ndarray:
    """For each byte of a text and its end: context * 256 + byte; the nearest class takes the highest bits."""
    b, classes = bytes_and_contexts(data)
    context = np.zeros(len(b), np.int64)
    for c in classes:
        context = context << CLASS_BITS | c
    return context << 8 | b


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    y = x + 8
    below = np.prod([x + i for i in range(8)], axis=0)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(below)


def estimator_log(counts: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to bits with these counts of 0 and 1 (last axis)."""
    out, seen = np.zeros(counts.shape[:-1]), counts.any(axis=-1)
    zeros, ones = counts[seen].T
    out[seen] = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)
    return out


def estimate(counts: np.ndarray) -> np.ndarray:
    """The estimator's chance of a 1 after these counts."""
    return (counts[..., 1] + 0.5) / (counts.sum(axis=-1) + 1)


def climb(key: np.ndarray, counts: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, ...]:
    """From nodes to their parents.  A key is context * 256 + the bits of the next byte so far, after a 1.

    Returns the parents' keys, counts and weighted log probabilities, then each
    node's parent, and the weight of each parent's own estimate.
    """
    parents, up = np.unique(key >> 8 + CLASS_BITS << 8 | key & 255, return_inverse=True)
    total = np.stack([np.bincount(up, c, len(parents)) for c in counts.T], axis=-1)
    return parents, total, *weigh(total, np.bincount(up, logs, len(parents))), up


def weigh(counts: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log probability of nodes, from that of all their children, and the weight of their own estimate."""
    alone = estimator_log(counts) - np.log(2)
    mixed = np.logaddexp(alone, below - np.log(2))
    return mixed, np.exp(alone - mixed)


def bit_nodes(cell: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and counts of the deepest nodes for one bit of the next byte, and each cell's node.  Cells are in order."""
    key = cell >> 8 << 8 | 1 << bit | (cell & 255) >> 8 - bit
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
    ones = cell >> 7 - bit & 1
    return key[first], np.stack([np.bincount(place, n * (ones == x), len(first)) for x in (0, 1)], axis=-1), place


def subtree_roots(cell: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts and weighted log probabilities of the subtrees that these cells fill."""
    parts = []
    for bit in range(8):
        key, counts, _ = bit_nodes(cell, n, bit)
        logs = estimator_log(counts)
        for _ in range(DEPTH - TOP):
            key, counts, logs, _, _ = climb(key, counts, logs)
        parts.append((key, counts, logs))
    return tuple(np.concatenate(x) for x in zip(*parts))


def above_subtrees(key: np.ndarray, counts: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the nodes above the subtrees add to the chance of a 1, and the
    weight that they leave to the subtree, by the key of its parent."""
    parent, size = key >> 8 + CLASS_BITS << 8 | key & 255, CLASSES ** (TOP - 1) * 256
    total = np.stack([np.bincount(parent, c, size) for c in counts.T], axis=-1).reshape(-1, 256, 2)
    below, levels = np.bincount(parent, logs, size).reshape(-1, 256), []
    for _ in range(TOP):
        mixed, stay = weigh(total, below)
        levels.append((stay, estimate(total)))
        if len(total) > 1:
            total, below = total.reshape(-1, CLASSES, 256, 2).sum(axis=1), mixed.reshape(-1, CLASSES, 256).sum(axis=1)
    given, reach = np.zeros((1, 256)), np.ones((1, 256))
    for stay, chance in reversed(levels):
        given, reach = (np.repeat(x, len(stay) // len(x), axis=0) for x in (given, reach))
        given, reach = given + reach * stay * chance, reach * (1 - stay)
    return given.reshape(-1), reach.reshape(-1)


def cell_logs(cell: np.ndarray, n: np.ndarray, above: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of each cell's byte in its context.  The cells are in
    order and hold whole subtrees; those that were never seen count 0."""
    out = np.zeros(len(cell))
    for bit in range(8):
        deepest, counts, place = bit_nodes(cell, n, bit)
        key, logs, chance, at = deepest, estimator_log(counts), estimate(counts), np.arange(len(deepest))
        for _ in range(DEPTH - TOP):
            key, counts, logs, stay, up = climb(key, counts, logs)
            at = up[at]
            chance = stay[at] * estimate(counts)[at] + (1 - stay[at]) * chance
        parent = deepest >> 8 + CLASS_BITS * (DEPTH - TOP + 1) << 8 | deepest & 255
        chance = above[0][parent] + above[1][parent] * chance
        out += np.log10(np.where(cell >> 7 - bit & 1, chance[place], 1 - chance[place]))
    return out


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Cells in order, with their counts added up."""
    if len(parts) == 1:
        return parts[0]
    cell = np.concatenate([c for c, _ in parts])
    order = np.argsort(cell, kind="stable")
    cell = cell[order]
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    return cell[first], np.add.reduceat(np.concatenate([n for _, n in parts])[order], first) if len(cell) else cell


class Counted:
    """Counted cells, added up whenever as many again have come in."""

    def __init__(self) -> None:
        self.parts, self.size, self.most = [], 0, PENDING_CELLS

    def add(self, cell: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((cell, n))
        self.size += len(cell)
        if self.size > self.most:
            self.parts = [merged(self.parts)]
            self.size = len(self.parts[0][0])
            self.most = max(PENDING_CELLS, 2 * self.size)


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def packed_cells(cell: np.ndarray) -> bytes:
    """Cells in order, as their differences."""
    return packed(np.diff(cell, prepend=0))


def unpacked_cells(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


PACKETS = "shard int, block long, cells binary, counts binary"


def shard_count(size: int) -> int:
    """Shards for this many training bytes; at most one for each subtree, which itself is of bounded size."""
    return max(1, min(CLASSES**TOP, size // SHARD_BYTES))


def packets(cell: np.ndarray, n: np.ndarray, block: int | None, shards: int) -> pa.RecordBatch:
    """Counted cells by shard.  A block asks for its cells, so it sends no counts."""
    shard = (cell >> 8 + CLASS_BITS * (DEPTH - TOP)) * STEP % SPREAD % shards
    order = np.argsort(shard.astype(np.int16), kind="stable")
    cell, n = cell[order], n[order]
    numbers, first = np.unique(shard[order], return_index=True)
    ends = np.append(first[1:], len(cell))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(numbers, pa.int32()),
            pa.array([block] * len(numbers), pa.int64()),
            pa.array([packed_cells(cell[a:b]) for a, b in zip(first, ends)], pa.binary()),
            pa.array([packed(n[a:b]) if block is None else None for a, b in zip(first, ends)], pa.binary()),
        ],
        names=["shard", "block", "cells", "counts"],
    )


def cell_packets(docs: DataFrame, shards: int) -> DataFrame:
    """Packets of all cells of ``_text``, apart for each ``_block``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = Counted(), None
        for batch in batches:
            for part in runs(batch, "_block"):
                here = part.column("_block")[0].as_py()
                if held.parts and here != block:
                    yield packets(*merged(held.parts), block, shards)
                    held = Counted()
                block = here
                for piece in slices(part, "_text"):
                    found = np.concatenate([cells(x.lower()) for x in texts(piece.column("_text"))])
                    held.add(*np.unique(found, return_counts=True))
                    if held.most > 2 * MOST_CELLS:
                        yield packets(*merged(held.parts), block, shards)
                        held = Counted()
        if held.parts:
            yield packets(*merged(held.parts), block, shards)

    return docs.select("_block", "_text").mapInArrow(count, PACKETS)


def runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the column, which holds numbers or only nulls, changes."""
    values = batch.column(column).fill_null(-1).to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def in_blocks(source: DataFrame) -> DataFrame:
    """``source`` with ``_block``, a number that texts of ``BLOCK_BYTES`` in all share."""

    def build():
        task, total = TaskContext.get().partitionId(), 0

        def number(piece: pa.RecordBatch):
            nonlocal total
            total += piece.column("_text").nbytes
            return [[task << 32 | total // BLOCK_BYTES] * piece.num_rows]

        return number

    return add_columns(source, "_text", build, T.StructType([T.StructField("_block", T.LongType())]))


def by_shard(packets: DataFrame) -> DataFrame:
    """The packets of each shard in one task, one after another, those with counts first."""
    return packets.repartition("shard").sortWithinPartitions("shard", F.col("block").asc_nulls_first())


def shard_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """``(shard, (block, packed cells, cells, counts or None))`` for packets in the order of ``by_shard``."""
    for batch in batches:
        for shard, *packet in zip(*(batch.column(c).to_pylist() for c in ("shard", "block", "cells", "counts"))):
            block, cell, n = packet
            yield shard, (block, cell, unpacked_cells(cell), None if n is None else unpacked(n))


WEIGHED = "shard int, block long, cells binary, counts binary, keys binary, seen binary, logs binary"


def weigh_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per shard: all its counted cells, and the roots of their subtrees."""
    for shard, group in groupby(shard_runs(batches), lambda x: x[0]):
        held = Counted()
        for _, (_, _, cell, n) in group:
            held.add(cell, n)
        cell, n = merged(held.parts)
        columns = packed_cells(cell), packed(n), *(packed(x) for x in subtree_roots(cell, n))
        row = [pa.array([shard], pa.int32()), pa.array([None], pa.int64()), *(pa.array([x], pa.binary()) for x in columns)]
        yield pa.RecordBatch.from_arrays(row, names=["shard", "block", "cells", "counts", "keys", "seen", "logs"])


def block_logs(blocks: DataFrame, training: DataFrame, size: int, text: str = "text") -> DataFrame:
    """``(_block, cells, logs)``: packed log10 probabilities of the cells of
    every block, in parts, under a model of all training texts, ``size`` bytes."""
    shards = shard_count(size)
    known = training.select(F.lit(None).cast("long").alias("_block"), F.col(text).alias("_text"))
    model = written(by_shard(cell_packets(known, shards)).mapInArrow(weigh_shards, WEIGHED), "weighed-contexts")
    # A subtree has a row per bit of the next byte, so the driver gets under 2**23 nodes for any corpus.
    roots = model.select("keys", "seen", "logs").toArrow()
    kinds = {"keys": np.int64, "seen": np.float64, "logs": np.float64}
    key, seen, logs = (np.concatenate([np.zeros(0, k), *(unpacked(x, k) for x in roots[c].to_pylist())]) for c, k in kinds.items())
    above = blocks.sparkSession.sparkContext.broadcast(above_subtrees(key, seen.reshape(-1, 2), logs))

    def answers(counted: tuple[np.ndarray, np.ndarray], asked: list[tuple]) -> pa.RecordBatch:
        cell, n = merged([counted, *((c, np.zeros(len(c), np.int64)) for _, _, c in asked)])
        found = cell_logs(cell, n, above.value).astype(np.float32)
        logs = [packed(found[np.searchsorted(cell, c)]) for _, _, c in asked]
        blocks, packets, _ = zip(*asked)
        columns = [pa.array(blocks, pa.int64()), pa.array(packets, pa.binary()), pa.array(logs, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["_block", "cells", "logs"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(shard_runs(batches), lambda x: x[0]):
            counted, asked, size = (np.zeros(0, np.int64),) * 2, [], 0
            for _, (block, packet, cell, n) in group:
                if n is not None:
                    counted = cell, n
                    continue
                asked.append((block, packet, cell))
                size += len(cell)
                if size > max(ASKED_CELLS, 2 * len(counted[0])):
                    yield answers(counted, asked)
                    asked, size = [], 0
            if asked:
                yield answers(counted, asked)

    questions = cell_packets(blocks, shards).unionByName(model.select("shard", "block", "cells", "counts"))
    return by_shard(questions).mapInArrow(answer, "_block long, cells binary, logs binary")


class ByteLogs:
    """Looks up the log10 probability of a block's texts."""

    def __init__(self, answers: pa.Table) -> None:
        cell = [unpacked_cells(x) for x in answers["cells"].to_pylist()]
        logs = [unpacked(x, np.float32) for x in answers["logs"].to_pylist()]
        # A block that was cut into several packets can name a cell twice.
        found, first = np.unique(np.concatenate(cell), return_index=True)
        self.index, self.logs = pd.Index(found), np.concatenate(logs)[first]

    def score(self, data: bytes) -> float:
        return float(self.logs[self.index.get_indexer(cells(data))].sum(dtype=np.float64))


def long_word(word: bytes) -> bytes:
    """Stands for a word of over ``FREQUENT_BYTES`` bytes, and is no shorter word."""
    return sha256(word).digest() + b"\0"


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all texts, A-Z lower-cased."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode(F.split(F.col(text), WHITE_SPACE)).alias("word")).filter("word <> ''")
    # Lower-casing distinct words after a first count spares it for every occurrence.
    counted = words.groupBy("word").agg(F.count("*").alias("n"))
    return counted.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (word unigrams) and ``score`` (log10 probability of the
    text's bytes and its end under the context tree), all over whole texts.

    Tokens are white-space separated words and one end per text.  Null texts
    count as empty.  Without training texts every token is unknown.  Repeated
    rows are scored alike; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    counts = written(word_counts(training, text), "word-counts")
    size = F.sum(F.col("n") * (F.octet_length("word") + 1))
    total = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v"), F.coalesce(size, F.lit(0)).alias("size")
    ).first()
    ends = training.count()
    n, vocabulary = total.n + ends, total.v + (ends > 0)
    bound = F.lit(max(1.0, FREQUENT_SHARE * n))
    is_frequent = F.col("n") >= bound
    digest = F.concat(F.unhex(F.sha2("word", 256)), F.lit(b"\0"))  # as long_word gives it
    name = F.when(F.octet_length("word") <= FREQUENT_BYTES, F.col("word").cast("binary")).otherwise(digest)
    frequent = counts.filter(is_frequent).select(name.alias("word"), "n").toArrow()
    words = frequent["word"].to_pylist()
    known = dict(zip(words, np.log10(frequent["n"].to_numpy() + SMOOTHING).tolist()))
    shared = spark.sparkContext.broadcast(known)
    end_score = float(np.log10(ends + SMOOTHING))
    unseen, norm = float(np.log10(SMOOTHING)), float(np.log10(n + SMOOTHING * (vocabulary + 1)))

    source = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    blocks = written(in_blocks(source), "text-blocks")
    fields = T.StructType(
        [
            blocks.schema["_key"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("found", T.LongType()),
            T.StructField("base", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rare", T.ArrayType(T.StringType())),
        ]
    )

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        table, model, rows = shared.value, ByteLogs(answers), []
        for batch in block.select(["_text"]).to_batches():
            for data in texts(batch.column("_text")):
                data = data.lower()
                words = data.split()
                found = [table[w] for w in words if w in table]
                rare = [w for w in words if w not in table]
                if any(len(w) > FREQUENT_BYTES for w in rare):
                    names = [long_word(w) if len(w) > FREQUENT_BYTES else w for w in rare]
                    found += [table[x] for x in names if x in table]
                    rare = [w for w, x in zip(rare, names) if x not in table]
                rows.append((len(words) + 1, len(found), sum(found), model.score(data), rare))
        made = [pa.array(x, arrow_type(f.dataType)) for x, f in zip(zip(*rows), fields[1:])]
        return pa.table([block["_key"], *made], names=fields.names)

    logs = block_logs(blocks, training, total.size + ends, text)
    scored = blocks.groupBy("_block").cogroup(logs.groupBy("_block")).applyInArrow(score, fields)
    rows = written(scored.withColumn("_row", F.monotonically_increasing_id()), "scored-texts")
    rare = (
        rows.select("_row", F.explode("rare").alias("word"))
        .join(counts.filter(~is_frequent), "word")
        .groupBy("_row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + SMOOTHING) - unseen).alias("gain"))
    )
    base = F.col("base") + end_score + unseen * F.size("rare") + F.coalesce("gain", F.lit(0.0)) - norm * F.col("n_tokens")
    return rows.join(rare, "_row", "left").select(
        F.col("_key").alias(key),
        "n_tokens",
        (F.col("found") + F.coalesce("more", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        "score",
    )
