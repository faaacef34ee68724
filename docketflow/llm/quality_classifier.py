"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is encoded as shares of
character classes and measures of repetition.  A gated attention layer weighs
the passages, and the weighted representation is scored.  Only document
labels are needed: the attention learns which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, bounded_sample, slices, texts, word_starts

#: Labelled documents that the model is fitted on at most.
TRAIN_SAMPLE = 3_000
PASSAGE_WORDS = 64
HIDDEN, STEPS, RATE, DECAY = 16, 300, 0.02, 1e-4
#: Score from which a document counts as good.
THRESHOLD = 0.3

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Character classes: lower case, upper case, digits, white space, other bytes, and each punctuation mark.
CLASSES = np.full(256, 4, np.uint8)
for _i, _range in enumerate((range(97, 123), range(65, 91), range(48, 58), (9, 10, 11, 12, 13, 32))):
    CLASSES[list(_range)] = _i
CLASSES[list(PUNCTUATION)] = np.arange(5, 5 + len(PUNCTUATION))
WIDTH = 5 + len(PUNCTUATION) + 4


def encode(data: bytes) -> np.ndarray:
    """One row per passage of a text; an empty text has one passage of zeros."""
    words = data.split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), WIDTH), np.float32)
    for row, start in zip(out, range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        joined = b" ".join(passage)
        counts = np.bincount(CLASSES[np.frombuffer(joined, np.uint8)], minlength=WIDTH - 4)
        n = len(passage)
        row[:-4] = np.sqrt(counts / len(joined))
        row[-4:] = (
            len(set(passage)) / n,
            sum(a == b for a, b in zip(passage, passage[1:])) / n,
            min(len(joined) / n / 10, 3),
            n / PASSAGE_WORDS,
        )
    return out


class AttentionModel:
    """Gated attention over passages and a logistic score of their mean."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        shapes = {"W": (WIDTH, HIDDEN), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "c": (HIDDEN,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
        self.p |= {"b": np.zeros(HIDDEN), "d": np.zeros(1)}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        p, sizes = self.p, np.diff(starts)
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts[:-1]), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts[:-1]), sizes)
        z = np.add.reduceat(a[:, None] * h, starts[:-1])
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ p["c"] + p["d"])))}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        return self.forward(np.concatenate(bags), word_starts([len(b) for b in bags]))["y"]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        """Adam on the logistic loss over all bags at once."""
        x, starts = np.concatenate(bags).astype(np.float64), word_starts([len(b) for b in bags])
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.01
        sizes, p = np.diff(starts), self.p
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            f = self.forward(x, starts)
            dy = (f["y"] - labels) / len(labels)
            dz = np.repeat(dy[:, None] * p["c"], sizes, axis=0)
            da = (dz * f["h"]).sum(axis=1)
            de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts[:-1]), sizes))
            gated = de[:, None] * p["w"]
            dt, dg = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
            dh = (f["a"][:, None] * dz + dt @ p["V"].T + dg @ p["U"].T) * (1 - f["h"] ** 2)
            slopes = {
                "W": f["x"].T @ dh,
                "b": dh.sum(axis=0),
                "V": f["h"].T @ dt,
                "U": f["h"].T @ dg,
                "w": (f["t"] * f["g"]).T @ de,
                "c": f["z"].T @ dy,
                "d": dy.sum(keepdims=True),
            }
            for k, slope in slopes.items():
                slope = slope + DECAY * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                p[k] -= RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> AttentionModel:
    """A model fitted on at most ``TRAIN_SAMPLE`` labelled documents.

    ``labels`` has the key and a column ``label`` of 0 and 1.  Rows with a
    null in either are left out; without any labelled text, the model scores
    every document 0.5.
    """
    chosen = bounded_sample(
        labels.select(F.col(key).alias("_key"), F.col("label").cast("int").alias("_label"))
        .filter("_key is not null and _label in (0, 1)")
        .distinct(),
        TRAIN_SAMPLE,
        "_key",
        "_label",
    )
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_key")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "_text"):
                encoded = [encode(x).astype(np.float16).tobytes() for x in texts(piece.column("_text"))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(encoded, pa.binary()), piece.column("_key").cast(pa.string()), piece.column("_label")],
                    names=["bag", "id", "label"],
                )

    found = rows.mapInArrow(bags, "bag binary, id string, label int").toPandas()
    found = found.sort_values(["id", "label"], kind="stable")  # one order of sums in every partitioning
    model = AttentionModel()
    if found.empty:
        model.p["c"][:] = 0
        return model
    return model.fit(
        [np.frombuffer(x, np.float16).reshape(-1, WIDTH).astype(np.float32) for x in found.bag],
        found.label.to_numpy(np.float64),
    )


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on).

    Whole texts are scored.  Null and empty texts have one empty passage.
    Columns of ``docs`` with these two names are replaced.
    """
    fields = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def build():
        def score(piece: pa.RecordBatch):
            scores = model.score([encode(x) for x in texts(piece.column(text))])
            return scores, (scores >= THRESHOLD).astype(np.int32)

        return score

    return add_columns(docs, text, build, fields)
