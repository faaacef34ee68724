"""Small tables of texts, made up for the tests."""

from __future__ import annotations

import random

WORDS = "river stone light under every garden small window paper morning bring cloud table green seven".split()


def sentence(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "er"]) for _ in range(words))


#: Null and empty texts, white space only, repeated rows, a null key and a long text.
ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, sentence(4)),
    (4, sentence(4)),
    (5, sentence(4)),
    (None, sentence(6)),
    (7, "é ß 日本語 🙂 " * 5),
    (8, sentence(8, 30_000)),
    (9, "one"),
]


def odd_documents(spark, clashing: str = "score string, kept int, ids string"):
    """The odd rows with extra columns named like results."""
    extra = [None] * len(clashing.split(","))
    return spark.createDataFrame([(*row, *extra) for row in ODD_TEXTS], f"doc_id long, text string, {clashing}")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string")
