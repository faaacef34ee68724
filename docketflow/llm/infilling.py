"""Fill-in-the-middle training texts, and the way back.

A text is cut in two places into prefix, middle and suffix, each led by a
sentinel.  Moving the suffix before the middle teaches a model to write what
lies between two given parts.

All of it happens in one byte array per text.  Two neighbouring segments change
places by three reversals: each of them, then both together.  The same
rotation with the segments' new lengths restores the text exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, texts

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
#: Percentage of texts that stay as they are, and of the others that start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Text before the key in the hash that decides where and how a text is cut.
SEED = "1"


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Let ``data[start:middle]`` and ``data[middle:end]`` change places."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def token_starts(data: bytes) -> np.ndarray:
    """Offsets at which a run of ASCII letters or another character starts."""
    b = np.frombuffer(data, np.uint8)
    letter = ((b | 0x20) - np.uint8(ord("a"))) < 26
    starts = (b & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def characters(data: bytes) -> int:
    """Number of code points in UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def arrange(data: bytes, first: int, second: int, form: str) -> bytes:
    """A text cut at two offsets, in the order of ``form``."""
    if form == PLAIN:
        return data
    row = bytearray(data)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        row[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(row, middle, suffix, len(row))
    if form == SUFFIX_FIRST:
        rotate(row, 0, middle, middle + len(row) - suffix)
    return bytes(row)


def rebuild(data: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given, from its result alone."""
    if form == PLAIN:
        return data
    row = bytearray(data)
    if form == SUFFIX_FIRST:
        rotate(row, 0, row.index(PREFIX), row.index(MIDDLE))
    rotate(row, row.index(SUFFIX), row.index(MIDDLE), len(row))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = row.index(sentinel)
        del row[at : at + len(sentinel)]
    return bytes(row)


def choose(data: bytes, key: object, seed: str = SEED) -> tuple[int, int, int, str]:
    """Number of tokens, the offsets of both cuts and the form of a text."""
    name = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[i : i + 8], 16) for i in range(0, 32, 8))
    starts = np.append(token_starts(data), len(data))
    n = len(starts) - 1
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not data or h3 % 100 >= 100 - PLAIN_PERCENT or any(s in data for s in SENTINELS):
        form = PLAIN
    else:
        form = SUFFIX_FIRST if h4 % 100 < SUFFIX_FIRST_PERCENT else PREFIX_FIRST
    return n, int(starts[first]), int(starts[second]), form


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: str = SEED) -> DataFrame:
    """``docs`` with ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``arranged``, the training text.

    A hash of the key decides, so every run gives the same texts.  Null and
    empty texts, and texts that hold a sentinel, stay plain: their ``arranged``
    is the text itself (empty for null) and they have no prefix or middle.  A
    null key counts as an empty one.  Columns named like a new one are replaced.
    """
    fields = [("n_tokens", T.LongType()), ("form", T.StringType()), ("prefix_chars", T.LongType())]
    fields += [("middle_chars", T.LongType()), ("arranged", T.StringType())]

    def made(data: bytes, name: object) -> tuple:
        n, first, second, form = choose(data, name, seed)
        sizes = (None, None) if form == PLAIN else (characters(data[:first]), characters(data[first:second]))
        return n, form, *sizes, arrange(data, first, second, form)

    def build():
        def columns(piece: pa.RecordBatch):
            rows = [made(*row) for row in zip(texts(piece.column(text)), piece.column(key).to_pylist())]
            return [*zip(*rows)] if rows else [[] for _ in fields]

        return columns

    return add_columns(docs, text, build, T.StructType([T.StructField(*f) for f in fields]))


def restore(rows: DataFrame, arranged: str = "arranged", form: str = "form") -> DataFrame:
    """``rows`` with ``restored``, the text before it was cut and rearranged.
    A null text counts as empty.  A column named ``restored`` is replaced."""

    def build():
        return lambda piece: [[*map(rebuild, texts(piece.column(arranged)), piece.column(form).to_pylist())]]

    return add_columns(rows, arranged, build, T.StructType([T.StructField("restored", T.StringType())]))
