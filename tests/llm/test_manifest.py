"""Merkle proofs against a plain tree in Python."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docketflow.llm import manifest, queries
from tests.llm.cases import no_documents


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The top node, and per leaf its siblings on the way up, joined."""
    proofs, at, nodes = [""] * len(leaves), [*range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for i, a in enumerate(at):
            proofs[i] += "".join(x for j, x in enumerate(runs[a // fanout]) if j != a % fanout)
        at, nodes = [a // fanout for a in at], [sha(*run) for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> tuple[str, list[tuple]]:
    """The root, and key, leaf, subroot and siblings per ``(key, group, leaf)``."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names}
    root, upper = tree([trees[g][0] for g in names], fanout)
    out = []
    for g, rest in zip(names, upper):
        for (known, key, leaf), proof in zip(sorted(groups[g]), trees[g][1]):
            out.append((key if known else None, leaf, trees[g][0], proof + rest))
    return root, out


@pytest.mark.parametrize(("fanout", "levels"), [(2, 2), (3, 1), (2, 8)])
def test_proofs_match_a_plain_tree(spark, fanout, levels):
    groups = ["en"] * 70 + ["de"] * 9 + [None] * 5 + ["é", "z", ""]
    rows = [(i * 7 % 101, g, sha(str(i))) for i, g in enumerate(groups)] + [(None, "en", sha("a")), (3, "en", sha("b"))] * 2
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    found = manifest.manifest(leaves.repartition(3), fanout=fanout, levels=levels)
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path")))
    found = found.withColumn("proof", manifest.siblings(F.col("path"))).collect()
    root, proofs = expected(rows, fanout)
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    order = lambda row: tuple(map(str, row))
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.proof) for r in found), key=order) == sorted(proofs, key=order)


def test_one_row_no_rows_and_clashing_columns(spark):
    one = spark.createDataFrame([(1, None, "ab", "x", 5)], "doc_id long, lang string, leaf string, root string, _at int")
    row = manifest.manifest(one).first()
    assert (row.root, row.subroot, row.path, row["_at"]) == ("ab", "ab", [], 5)
    empty = no_documents(spark).select("doc_id", F.lit("en").alias("lang"), F.lit("").alias("leaf"))
    assert manifest.manifest(empty).count() == 0


def test_values_cannot_run_into_each_other(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", "é")]
    table = spark.createDataFrame(rows, "a string, b string")
    found = {r[0] for r in table.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()}
    field = lambda x: "-" if x is None else f"{len(x.encode())}:{x}"
    assert found == {sha(field(a), field(b)) for a, b in rows} and len(found) == len(rows)


def test_the_tampered_documents_fail(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = [(d.doc_id, d.lang, sha(*map(field, (d.doc_id, d.source, d.lang, d.n_chars, d.text)))) for d in docs]
    root, proofs = expected(leaves, 2)
    found = queries.document_manifest(spark, small_dir).collect()
    assert {r.root for r in found} == {root}
    assert {(r.doc_id, r.leaf, r.subroot, r.proof_sha256) for r in found} == {(*p[:3], sha(p[3])) for p in proofs}
    assert {r.doc_id for r in found if not r.verified} == {
        d.doc_id for d in docs if zlib.crc32(str(d.doc_id).encode()) % 7 == 0 and d.n_chars is not None
    }
