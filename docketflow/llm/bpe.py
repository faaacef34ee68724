"""Byte-pair encoding through one table of distinct words, and decoding
through a table of pieces.

Texts are split where the tokenizer always splits: before a space that
follows a visible character, and between a letter and ASCII punctuation.
Spark counts the distinct words of the corpus.  The most used ones, a bounded
number, form a table in which each is encoded once, and whose ids are joined
to the texts by position.  Other words are encoded once per batch of texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import add_columns, frugal, slices, word_starts
from docketflow.session import written

#: Stands between words while a text is split.  Texts that hold it are encoded as a whole.
CUT = "\x1f"
SPACE = r"\pZ\x09-\x0d\x1c-\x1f\x{85}"
PUNCTUATION = r"!-/:-@\[-`{-~"
#: Bytes of the longest word in the table.  A text with a longer one is encoded as a whole.
LONGEST_WORD = 256
#: Words, or whole texts, that the tokenizer gets at once.
TOGETHER = 1000
#: Words in the table, at most.
COMMON_WORDS = 1 << 18


class Encoder:
    """The tokenizer, and the split of texts into words."""

    def __init__(self, tokenizer_json: str, special: list[str] | None = None) -> None:
        self.definition = tokenizer_json
        # Read here once: the parsed definition takes many times its size, in every task that parses it.
        self.special = [t["content"] for t in json.loads(tokenizer_json).get("added_tokens", [])] if special is None else special

    def __reduce__(self):
        return type(self), (self.definition, self.special)

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text.  The tokenizer's own results take far more memory than ids, so few are held at once."""
        parts = (texts[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER))
        return [code.ids for part in parts for code in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """The words of all texts in a row, where each text's words start and
        end, and which texts are to be encoded as a whole (their words do not count)."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring(texts, CUT)
        for token in self.special:  # it may lie across words
            whole = pc.or_(whole, pc.match_substring(texts, token))
        texts = pc.if_else(whole, "", texts)
        if pc.any(pc.match_substring_regex(texts, f"[{SPACE}] ")).as_py():  # the last space of a run belongs to the run
            parted = pc.replace_substring_regex(texts, f"([^{SPACE}]) ", rf"\1{CUT} ")
        else:
            parted = pc.replace_substring(texts, " ", f"{CUT} ")
        parted = pc.replace_substring_regex(parted, rf"(\pL)([{PUNCTUATION}])", rf"\1{CUT}\2")
        rows = pc.split_pattern(parted, CUT)
        words, bounds = rows.flatten().dictionary_encode(), rows.offsets.to_numpy()
        long = pc.greater(pc.binary_length(words.dictionary), LONGEST_WORD).to_numpy(zero_copy_only=False)
        whole = whole.to_numpy(zero_copy_only=False).copy()
        if long.any():
            whole[np.searchsorted(bounds, np.flatnonzero(long[words.indices.to_numpy()]), "right") - 1] = True
        return words, bounds, whole


class Lexicon(NamedTuple):
    """The common words and their ids, as every task holds them: as columns, which take a fraction of a dictionary's memory."""

    words: pa.Array
    ids: pa.ListArray


def word_counts(docs: DataFrame, encoder: Encoder, text: str) -> DataFrame:
    """Every distinct word with its number of uses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                words, bounds, whole = encoder.split(piece.column(text))
                used = words.indices.to_numpy()[np.repeat(~whole, np.diff(bounds))]
                uses = np.bincount(used, minlength=len(words.dictionary))
                table = pa.RecordBatch.from_arrays([words.dictionary, pa.array(uses, pa.int64())], names=["word", "uses"])
                yield table.filter(pa.array(uses > 0))

    counted = docs.select(text).mapInArrow(frugal(count), "word string, uses long")
    return written(counted.groupBy("word").agg(F.sum("uses").alias("uses")), "words")


def most_used(words: DataFrame, most: int) -> DataFrame:
    """The most used words, at most ``most``.  Words of similar use are taken or left together."""
    band = F.floor(8 * F.log2("uses"))  # at most 8 * 63 bands
    total, least = 0, 1 << 10
    for row in sorted(words.groupBy(band.alias("band")).count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row.band
    return words.filter(band >= least)


def word_table(words: DataFrame, encoder: Encoder) -> Lexicon:
    """A bounded number of words with their ids, each encoded once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array(encoder.encode(batch.column("word").to_pylist()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), ids], names=["word", "ids"])

    found = words.select("word").mapInArrow(frugal(encode), "word string, ids array<int>").toArrow()
    column = lambda name, kind: pa.concat_arrays([pa.array([], kind), *(c.cast(kind) for c in found.column(name).chunks)])
    return Lexicon(column("word", pa.string()), column("ids", pa.list_(pa.int32())))


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", most: int = COMMON_WORDS) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text (null text: none).

    For byte-level tokenizers.  A text that holds a special token's string, or
    a word of more than 256 bytes, is encoded as a whole.  A column named
    ``ids`` is replaced.
    """
    encoder = Encoder(tokenizer_json)
    common = most_used(word_counts(docs, encoder, text), most)
    table = docs.sparkSession.sparkContext.broadcast(word_table(common, encoder))

    def build():
        lexicon = table.value

        def ids(piece: pa.RecordBatch):
            texts = piece.column(text)
            words, bounds, whole = encoder.split(texts)
            at = pc.fill_null(pc.index_in(words.dictionary, lexicon.words), -1).to_numpy().astype(np.int64)
            other = np.flatnonzero(at < 0)
            at[other] = len(lexicon.ids) + np.arange(len(other))
            new = pa.array(encoder.encode(words.dictionary.take(pa.array(other)).to_pylist()), lexicon.ids.type)
            known = pa.concat_arrays([lexicon.ids, new]).take(pa.array(at))
            joined = known.take(words.indices)
            flat, ends = joined.flatten().to_numpy(), joined.offsets.to_numpy()[bounds]
            own = np.flatnonzero(whole)
            if len(own):
                rows = [flat[a:b] for a, b in zip(ends, ends[1:])]
                for i, found in zip(own, encoder.encode(texts.take(pa.array(own)).to_pylist())):
                    rows[i] = np.array(found, np.int32)
                flat, ends = np.concatenate(rows), word_starts([len(r) for r in rows])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]

        return ids

    return add_columns(docs, text, build, T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of every id.

    Byte-level vocabularies write a byte as a printable character: visible
    Latin-1 characters stand for themselves, and the other bytes, in order,
    for the characters from 256 on.  Other strings stand for their UTF-8.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    definition = json.loads(tokenizer_json)
    vocabulary = definition["model"]["vocab"] | {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for piece, number in vocabulary.items():
        table[number] = bytes(byte[c] for c in piece) if all(c in byte for c in piece) else piece.encode()
    return table


def decode(rows: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of their ids: each id is joined to its
    piece.  Null and empty lists give empty text, unknown ids nothing, and broken
    UTF-8 the replacement character.  A column named ``decoded`` is replaced."""
    table = pa.array([*pieces(tokenizer_json), b""], pa.binary())
    unknown = len(table) - 1

    def build():
        def join(piece: pa.RecordBatch):
            lists = piece.column(ids)
            flat = pc.fill_null(lists.flatten(), unknown).to_numpy()
            found = table.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
            starts = word_starts(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found), b"")
            try:
                return [joined.cast(pa.string())]
            except pa.ArrowInvalid:  # ids that end within a character
                return [[x.decode("utf-8", "replace") for x in joined.to_pylist()]]

        return join

    return add_columns(rows, ids, build, T.StructType([T.StructField("decoded", T.StringType())]))
