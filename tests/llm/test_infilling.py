"""Fill-in-the-middle texts against cutting with a regular expression, and their round trip."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from docketflow.llm import infilling, queries
from tests.llm.cases import no_documents, odd_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(key: int, text: str | None) -> tuple:
    """Tokens, form, lengths and the arranged text, put together from parts."""
    text, name = text or "", sha(f"1:{key}")
    h1, h2, h3, h4 = (int(name[i : i + 8], 16) for i in (0, 8, 16, 24))
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_plain_cutting_and_come_back(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice("ab C<>PSM\n1é🙂") for _ in range(rng.randrange(40)))) for i in range(400)]
    docs = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = infilling.restore(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_tokens, r.form, r.prefix_chars, r.middle_chars, r.arranged) == plainly(r.doc_id, r.text)
        assert r.restored == r.text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("size", [0, 1, 2, 5])
def test_segments_change_places(size):
    data = bytearray(b"..abcde" + b"X" * size + b"..")
    infilling.rotate(data, 2, 7, 7 + size)
    assert data == b".." + b"X" * size + b"abcde.."


def test_odd_rows(spark):
    docs = infilling.restore(infilling.fill_in_middle(odd_documents(spark, "form int, arranged int, restored int, extra int")))
    rows = docs.collect()
    assert len(rows) == 10 and "extra" in docs.columns
    assert all(r.restored == (r.text or "") for r in rows)
    assert infilling.restore(infilling.fill_in_middle(no_documents(spark))).count() == 0


def test_digests_of_all_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = queries.infilling_texts(spark, small_dir).collect()
    assert len(found) == len(docs)
    for r in found:
        n, form, prefix, middle, arranged = plainly(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(arranged), sha(docs[r.doc_id] or ""))
