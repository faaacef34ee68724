"""Rule-based quality filter with a log-likelihood ratio against trusted text.

Two multinomials over hashed byte trigrams are counted: one over the whole
corpus and one over documents that reviewers trust.  A document's score is
the mean, over its trigrams, of log(trusted share / corpus share).  Text like
the trusted one scores near or above zero; markup debris, tables and shouting
score far below.  Repetition and length are judged by plain counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, byte_trigrams, slices, texts

#: Trigram buckets of the two multinomials.
BUCKETS = 1 << 15
#: Part of the corpus in the trusted multinomial, so that a trigram without trusted text counts as rare there, not as impossible.
CORPUS_SHARE = 0.01
#: Mean log-likelihood ratio per trigram below which a document is rejected.
LEAST_RATIO = -0.1
#: Fewest words, and largest percentage of words in repeated windows, of a kept document.
LEAST_WORDS, MOST_REPEATED = 50, 50

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

MEASURES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("log_ratio", T.DoubleType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def measures(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    continuation = len(data) - len(data.decode("utf-8", "replace")) if not data.isascii() else 0
    return (
        len(words),
        len(data) - continuation - sum(data.count(c) for c in SPACES),
        sum(data.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def trigram_ratios(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """log(trusted share / corpus share) per bucket.

    Counts cover every document of ``docs``, and on the trusted side every one
    whose key is in ``trusted``.  With no trusted text all ratios are zero.
    """
    keys = trusted.select(F.col(key).alias("_key")).na.drop().distinct().withColumn("_trusted", F.lit(True))
    # The keys grow with the corpus, so they are dealt out rather than broadcast; hashing them spares sorting the texts.
    marked = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(keys.hint("shuffle_hash"), "_key", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for piece in slices(batch, "_text"):
                good = piece.column("_trusted").to_pylist()
                data = texts(piece.column("_text"))
                for row, chosen in ((0, data), (1, [d for d, g in zip(data, good) if g])):
                    if chosen:
                        counts[row] += np.bincount(np.concatenate([byte_trigrams(d, BUCKETS) for d in chosen]), minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int32()), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
            names=["bucket", "corpus", "trusted"],
        )

    rows = (
        marked.select("_text", "_trusted")
        .mapInArrow(count, "bucket int, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()  # a row per bucket at most
    )
    if not rows.trusted.sum():
        return np.zeros(BUCKETS)
    corpus, good = rows.corpus / rows.corpus.sum(), rows.trusted / rows.trusted.sum()
    ratios = np.zeros(BUCKETS)
    ratios[rows.bucket] = np.log((1 - CORPUS_SHARE) * good / corpus + CORPUS_SHARE)
    return ratios


def judge_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", least_ratio: float = LEAST_RATIO
) -> DataFrame:
    """``docs`` with the columns of ``MEASURES``.

    ``trusted`` holds the keys of documents known to be good.  Null text
    counts as empty; texts under ``LEAST_WORDS`` words fail, the empty one
    too.  Repeated rows are judged alike, and an empty table gives an empty
    result.  Columns of ``docs`` named like a measure are replaced.
    """
    ratios = trigram_ratios(docs, trusted, key, text)

    def build():
        def judge(piece: pa.RecordBatch):
            rows = []
            for data in texts(piece.column(text)):
                n, chars, symbols, lines, repeated = measures(data)
                grams = byte_trigrams(data, BUCKETS)
                ratio = float(ratios[grams].mean()) if len(grams) else 0.0
                failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED * n
                rows.append((n, chars, symbols, lines, repeated, failed, ratio, not failed and ratio >= least_ratio))
            return zip(*rows)

        return lambda piece: [list(x) for x in judge(piece)]

    return add_columns(docs, text, build, MEASURES)
