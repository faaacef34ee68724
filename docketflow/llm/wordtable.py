"""Token ids of many texts at once, through tables of distinct words.

A text is parted at spaces and before punctuation, where the tokenizer parts
it as well.  All words of many texts become one column, of which only the
distinct values are encoded; their ids then take the place of the words.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters that no normalisation changes but lower-casing, and ASCII punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
PUNCTUATION = r"!-/:-@\[-`{-~"
#: Words that are encoded in one go.
TOGETHER = 200


class WordTable:
    """The ids of the words seen so far, at most ``most`` beside those of the present call."""

    def __init__(self, tokenizer_json: str, most: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread a task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        definition = json.loads(tokenizer_json)
        self.special = [t["content"] for t in definition.get("added_tokens", [])]
        suffix = definition["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for piece, number in self.tokenizer.get_vocab().items():
            self.ends[number] = bool(suffix) and piece.endswith(suffix)
        self.ignores_case = self._each(["AQZ"])[0] == self._each(["aqz"])[0]
        self.most = most
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Words, in an order of their own, and their ids.

        Words of letters only, or of punctuation only, end in one closing piece
        each, so many are encoded as one text and parted by those pieces.
        """
        plain = pc.match_substring_regex(words, f"^([{LETTERS}]+|[{PUNCTUATION}]+)$")
        single, alone = words.filter(plain), words.filter(pc.invert(plain))
        listed = single.to_pylist()
        runs = [" ".join(listed[i : i + TOGETHER]) for i in range(0, len(listed), TOGETHER)]
        flat = np.fromiter((i for ids in self._each(runs) for i in ids), np.int32)
        stops = np.flatnonzero(self.ends[flat]) + 1
        if len(stops) != len(listed):  # a tokenizer without closing pieces
            single, alone, flat, stops = words.slice(0, 0), words, flat[:0], stops[:0]
        found = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(flat))
        rest = pa.array(self._each(alone.to_pylist()), pa.list_(pa.int32()))
        return pa.concat_arrays([single, alone]), pa.concat_arrays([found.cast(rest.type), rest])

    def look_up(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        at = pc.index_in(words, self.words)
        if at.null_count:
            new, ids = self._encode(words.filter(at.is_null()))
            if len(self.words) + len(new) > self.most:
                kept = at.drop_null()
                self.words, self.ids = self.words.take(kept), self.ids.take(kept)
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, ids])
            at = pc.index_in(words, self.words)
        return self.ids.take(at)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start and end; null counts as empty."""
        plain = pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), "\n", " ")
        parted = pc.replace_substring_regex(plain, f"([{LETTERS}])([{PUNCTUATION}])", r"\1 \2")
        if self.ignores_case:  # a mark that joins the letter before it may do so in one case only
            parted = pc.if_else(pc.match_substring_regex(plain, r"\pM"), parted, pc.ascii_lower(parted))
        for token in self.special:  # its characters belong together
            parted = pc.if_else(pc.match_substring(plain, token, ignore_case=True), plain, parted)
        words = pc.split_pattern(parted, " ")
        coded = words.flatten().dictionary_encode()
        expanded = self.look_up(coded.dictionary).take(coded.indices)
        return expanded.flatten().to_numpy(), expanded.offsets.to_numpy()[words.offsets.to_numpy()]


@lru_cache(maxsize=1)
def shared_word_table(tokenizer_json: str) -> WordTable:
    """The table of this Python process: later tasks find it filled."""
    return WordTable(tokenizer_json)
