"""Packing and byte-pair encoding against the tokenizer itself."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docketflow.llm import bpe, packing, wordtable
from docketflow.llm.queries import tokenizer_json
from tests.llm.cases import no_documents, odd_documents, sentence

TEXTS = [
    "a  b", " a", "  a  ", "a\n b", "x <|endoftext|> y", "a<|endoftext|>", None, "", "\t", "a\x1c b", "\u3000 b c's 12  ",
    "It's, THE end!!! (really) 3.14 é È日本 語 ñandú,", "H\u0331 \u0301x Σας ΣΑΣ İstanbul ǅ", sentence(1, 3000),
]


ODD_WORDS = [
    "don't DON'T it's' ''s a's.b (x)y. a.b,c;d 3.14abc a1b2 x_y", "İstanbul's İ. ŉ' Ǆ, ß. ſ.", "A\u0301. e\u0301, q.\u0301",
    "a<|endoftext|>.b A<|ENDOFTEXT|>. <|startoftext|", "日本.語 🙂! naïve-café", "...", "'s 's", "a\tb.\tc\x0bd",
]


@pytest.mark.parametrize(("name", "most"), [("word_bpe_49k.json", 10**6), ("word_bpe_49k.json", 5)])
def test_word_table_gives_the_tokenizers_ids(name, most):
    definition = tokenizer_json(name)
    own, table = Tokenizer.from_str(definition), wordtable.WordTable(definition, most)
    for texts in (TEXTS + ODD_WORDS, ODD_WORDS[::-1], [None], []):
        ids, bounds = table.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, bounds, bounds[1:]):
            assert ids[start:end].tolist() == own.encode(text or "", add_special_tokens=False).ids, text


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")


@pytest.mark.parametrize("most", [bpe.COMMON_WORDS, 40, 0])  # all words in the table, some, none
def test_ids_and_decoded_text_are_the_tokenizers_own(spark, most):
    definition = tokenizer_json("byte_bpe_50k.json")
    own = Tokenizer.from_str(definition)
    texts = [*TEXTS, *ODD_WORDS, "x" * 300 + " y", "\u3000  b, \x85 c\x1f d", "we'll 'll it's'd (a) b.'s", TEXTS[-1]]
    twice = spark.createDataFrame([*enumerate(texts), *enumerate(texts)], "doc_id long, text string")
    rows = bpe.decode(bpe.encode(twice.repartition(3), definition, most=most), definition).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        text = texts[r.doc_id]
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert r.ids == ids, text
        assert r.decoded == own.decode(ids, skip_special_tokens=False)


def test_pieces_rebuild_every_document_without_padding(docs):
    definition = tokenizer_json("word_bpe_49k.json")
    own = Tokenizer.from_str(definition)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.repartition(2), definition).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = own.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [x for _, part, _ in sorted(pieces[i]) for x in part] == ids, text
        assert {n for *_, n in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY and at & (at - 1) == 0


def lengths_of(seed: int, most: int, count: int = 3000) -> list[int]:
    rng = np.random.default_rng(seed)
    return [*rng.integers(1, most, count).tolist(), *[1] * 500]


@pytest.mark.parametrize("most", [40, 900, 4096, 20_000])
def test_documents_stay_whole_where_they_can(most):
    lengths = lengths_of(most, most)
    np.random.default_rng(0).shuffle(lengths)
    docs = [packing.Piece(i, 0, np.append(np.full(n - 1, 9), packing.END_ID), n) for i, n in enumerate(lengths)]
    sequences = [*packing.fill(docs)]
    sizes = [sum(len(p.ids) for p in s) for s in sequences]
    assert sum(sizes) == sum(lengths)
    assert sum(n < packing.CAPACITY for n in sizes) <= 12 and all(n & (n - 1) == 0 for n in sizes)
    pieces = [p for s in sequences for p in s]
    short = [p for p in pieces if p.total <= packing.CAPACITY]
    assert len(short) < 2 * len({p.key for p in short})
    assert all(any((p.ids != packing.END_ID).any() for p in s) for s in sequences)


def test_odd_rows(spark):
    definition = tokenizer_json("word_bpe_49k.json")
    packed = packing.pack(odd_documents(spark, "start int, ids int"), definition).collect()
    assert {r.doc_id for r in packed} == {None, 1, 2, 3, 4, 5, 7, 8, 9}
    assert packing.pack(no_documents(spark), definition).count() == 0
    assert bpe.encode(odd_documents(spark), definition).count() == 10
    assert bpe.encode(no_documents(spark), definition).count() == 0


def test_the_tokenizer_gets_few_words_at_once():
    sizes = []

    class Counting:
        def encode_batch_fast(self, texts, add_special_tokens):
            sizes.append(len(texts))
            return [SimpleNamespace(ids=[len(text)]) for text in texts]

    encoder = bpe.Encoder('{"added_tokens": []}')
    encoder.tokenizer = Counting()
    assert encoder.encode(["a" * (i % 7) for i in range(2500)]) == [[i % 7] for i in range(2500)]
    assert max(sizes) <= 1000
