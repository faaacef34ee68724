"""Language identification by nearest centroids.

A text becomes a normalised TF-IDF vector of hashed letter trigrams.  Each
language has several centroids, found by clustering a sample of its texts, so
that mixed registers keep their own.  A text takes the language of the
centroid with the greatest cosine.  A text further from it than nearly all of
the centroid's own training texts is marked as not ``confident``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, byte_trigrams, slices, texts

BUCKETS = 1 << 12
#: Texts per language that the centroids are fitted on at most.
TRAIN_SAMPLE = 400
CENTROIDS, ROUNDS = 4, 10
#: Share of a centroid's own texts that may lie beyond its rejection distance.
REJECTED_SHARE = 0.01
UNKNOWN = "und"
#: Texts whose dense vectors are held at once.
BLOCK = 512

NOT_LETTERS = re.compile(r"[\W\d_]+")


def counts(data: bytes) -> np.ndarray | None:
    """Trigram counts of a text's lower-cased letters; None without a letter."""
    letters = NOT_LETTERS.sub(" ", data.decode("utf-8", "replace").lower())
    if not any(c.isalpha() for c in letters):  # stops at the first letter
        return None
    return np.bincount(byte_trigrams(f" {letters.strip()} ".encode(), BUCKETS), minlength=BUCKETS)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """Centroid vectors with their languages and rejection cosines."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray
    limits: np.ndarray

    def weigh(self, rows: list[np.ndarray]) -> np.ndarray:
        return unit(np.log1p(np.array(rows, np.float32)) * self.idf)


def cluster(rows: np.ndarray, k: int = CENTROIDS) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids and each row's centroid.  Starts from rows
    that are each the furthest from those chosen before."""
    chosen = [rows.mean(axis=0)]
    while len(chosen) < min(k, len(rows)):
        chosen.append(rows[np.argmin((rows @ np.array(chosen).T).max(axis=1))])
    centers = unit(np.array(chosen))
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centers.T, axis=1)
        centers = unit(np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)]))
    return centers, np.argmax(rows @ centers.T, axis=1)


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each trigram bucket occurs, and how many texts have letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for piece in slices(batch, "_text"):
                for found in map(counts, texts(piece.column("_text"))):
                    if found is not None:
                        total[:-1] += found > 0
                        total[-1] += 1
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["bucket", "n"])

    rows = (
        docs.select(F.col(text).alias("_text"))
        .mapInArrow(count, "bucket int, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # a row per bucket at most
    )
    total = np.zeros(BUCKETS + 1)
    total[rows.bucket] = rows.n
    return total[:-1], int(total[-1])


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> Centroids:
    """Centroids of every language that ``docs`` names.

    Document frequencies cover all rows with a language.  The centroids are
    fitted on at most ``TRAIN_SAMPLE`` different texts per language, chosen by
    hash.
    """
    known = docs.select(F.col(text).alias("_text"), F.col(lang).alias("_lang")).filter("_lang is not null")
    frequency, n = document_frequencies(known, "_text")
    idf = np.log((1 + n) / (1 + frequency)).astype(np.float32) + np.float32(0.1)
    hashed = known.filter("_text is not null").withColumn("_hash", F.xxhash64("_text"))
    order = Window.partitionBy("_lang").orderBy("_hash")
    # Only hashes are sorted; the texts of the chosen ones follow by a join with the few that were chosen.
    chosen = (
        hashed.select("_lang", "_hash")
        .distinct()  # copies of one text would fill the sample
        .withColumn("_rank", F.row_number().over(order))
        .filter(F.col("_rank") <= TRAIN_SAMPLE)
        .select("_lang", "_hash")
    )
    field = T.StructType([T.StructField("vector", T.BinaryType())])

    def build():
        def vectors(piece: pa.RecordBatch):
            found = map(counts, texts(piece.column("_text")))
            return [[None if x is None else np.minimum(x, 65535).astype(np.uint16).tobytes() for x in found]]

        return vectors

    picked = hashed.join(F.broadcast(chosen), ["_lang", "_hash"]).dropDuplicates(["_lang", "_hash"])
    sample = add_columns(picked.select("_lang", "_hash", "_text"), "_text", build, field)
    rows = sample.select("_lang", "_hash", "vector").filter("vector is not null").toPandas()
    model = Centroids(idf, np.zeros((0, BUCKETS), np.float32), np.array([], object), np.array([]))
    parts = []
    for name, group in rows.sort_values(["_lang", "_hash"]).groupby("_lang"):
        weighed = model.weigh([np.frombuffer(x, np.uint16) for x in group.vector])
        centers, nearest = cluster(weighed)
        cosine = (weighed * centers[nearest]).sum(axis=1)
        for i in np.unique(nearest):
            parts.append((centers[i], name, np.quantile(cosine[nearest == i], REJECTED_SHARE)))
    if parts:
        model.vectors = np.array([p[0] for p in parts], np.float32)
        model.languages = np.array([p[1] for p in parts], object)
        model.limits = np.array([p[2] for p in parts])
    return model


def identify(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``confident``.

    Whole texts are judged.  Null texts and texts without a letter are
    ``und`` with score 0, and so is every text if the model knows no language.
    Columns of ``docs`` with these names are replaced.
    """
    fields = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("confident", T.BooleanType()),
        ]
    )

    def build():
        def judge(piece: pa.RecordBatch):
            n = piece.num_rows
            names, scores, sure = [UNKNOWN] * n, [0.0] * n, [False] * n
            data = texts(piece.column(text))
            for start in range(0, n if len(model.vectors) else 0, BLOCK):
                found = [(i, c) for i, x in enumerate(data[start : start + BLOCK], start) if (c := counts(x)) is not None]
                if not found:
                    continue
                cosines = model.weigh([c for _, c in found]) @ model.vectors.T
                best = cosines.argmax(axis=1)
                for (i, _), b, row in zip(found, best, cosines):
                    names[i], scores[i] = model.languages[b], float(min(1.0, max(0.0, row[b])))
                    sure[i] = bool(row[b] >= model.limits[b])
            return names, scores, sure

        return judge

    return add_columns(docs, text, build, fields)
