"""The corpus operators over the tables of one folder, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import (
    bpe,
    infilling,
    language_id,
    language_model,
    manifest,
    minhash,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    topk,
    url_filter,
)
from docketflow.llm.batches import remainder
from docketflow.session import new_work_dir

#: Sites that are let through or kept out whatever their pages hold.
SITE_RULES = (
    url_filter.SiteRule("allow", "com/"),
    url_filter.SiteRule("block", "example.com/en/"),
    url_filter.SiteRule("allow", "www.example.com/en/"),
    url_filter.SiteRule("block", "net/es/"),
    url_filter.SiteRule("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition, read on the driver from ``folder`` or ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of documents that reviewers found good."""
    return _table(spark, folder, "labels").filter("quality = 1").select("doc_id")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality_classifier.AttentionModel:
    """A quality model that has not seen the held-out fifth of the labels."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.train(docs, labels.filter(remainder("doc_id", 5) != 0))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plain measures of every document and whether it is worth keeping."""
    return quality_rules.judge_quality(_documents(spark, folder), trusted_documents(spark, folder)).drop("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = _documents(spark, folder)
    scored = quality_classifier.score_quality(docs, quality_model(spark, folder, docs))
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_copies(_documents(spark, folder)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def secret_ledger(spark: SparkSession) -> str:
    """Where the secrets found in each text are kept.

    The setting ``spark.docketflow.secretLedger`` names a stored ledger, so that
    runs scan new texts only.  Without it, each run begins its own and scans all.
    """
    return spark.conf.get("spark.docketflow.secretLedger", None) or new_work_dir(spark, "secret-ledger")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind and all spans."""
    spans = F.col("secrets")
    return secrets.scan_versions(_documents(spark, folder), secret_ledger(spark)).select(
        "doc_id",
        *(secrets.count_of(spans, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(secrets.span_text(spans), 256).alias("base_sha256"),
        secrets.span_text(spans).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training sequences of 4096."""
    return packing.pack(_documents(spark, folder), tokenizer_json("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a known one."""
    docs = _table(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language_id.train(docs.filter(~held_out).select("text", "lang"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url.  Pages that a site rule decides are the
    labelled examples that the path templates of other pages are judged by."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    vectors = _table(spark, folder, "embeddings").filter(F.forall("embedding", finite))
    return topk.top_inner_products(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    encoded = bpe.encode(_documents(spark, folder), tokenizer).drop("text")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under models of nine tenths of them."""
    docs = _documents(spark, folder)
    held_out = remainder("doc_id", 10) == 0
    scored = language_model.score_texts(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored: sizes and digests."""
    arranged = infilling.fill_in_middle(_documents(spark, folder)).drop("text")
    return infilling.restore(arranged).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("arranged", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, and a drill in which about every seventh was tampered with."""
    docs = _table(spark, folder, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*values[:3], F.col("n_chars") + 1, values[4]]
    leaf = manifest.leaf_digest(*values)
    received = F.when(remainder("doc_id", 7) == 0, manifest.leaf_digest(*changed)).otherwise(leaf)
    proven = manifest.manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), received.alias("received")))
    folded = manifest.fold(F.col("received"), F.col("path"))
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def word_pair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document by shared word pairs, and the one document of each to keep."""
    found = minhash.near_copies(_documents(spark, folder))
    return found.withColumnRenamed("component", "component_id")
