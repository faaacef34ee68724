"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept: plain quality rules, a learned
quality score, near copies, secrets, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow.llm import packing, quality_classifier, quality_rules, secrets, simhash
from docketflow.llm.queries import quality_model, secret_ledger, tokenizer_json, trusted_documents
from docketflow.session import written


def set_aside(docs: DataFrame) -> DataFrame:
    """Key and text of ``docs``, with all columns but the text in ``_row``,
    where no result of a stage can take their place."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("_row"))


def put_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """What is left of ``set_aside(docs)``, with the columns of ``docs``."""
    return rows.select(*("text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike trusted text."""
    judged = quality_rules.judge_quality(set_aside(docs), trusted_documents(spark, sf_dir))
    return put_back(judged.filter("kept"), docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned model takes for bad ones.

    The model learns from the labelled documents of the whole table: those
    that earlier stages kept hold hardly any example of a bad one.
    """
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = quality_classifier.score_quality(set_aside(docs), quality_model(spark, sf_dir, labelled))
    return put_back(scored.filter("predicted = 1"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return put_back(simhash.keep_one(set_aside(docs)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, and count characters anew where that changed a text."""
    clean = secrets.redact(F.col("text"), F.col("secrets"))
    found = secrets.scan_versions(set_aside(docs), secret_ledger(spark)).withColumn("text", clean)
    if "n_chars" in docs.columns:
        size = F.when(F.size("secrets") > 0, F.char_length("text").cast("long")).otherwise(F.col("_row.n_chars"))
        found = found.withColumn("_row", F.col("_row").withField("n_chars", size))
    return put_back(found, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096, one row per piece of a document."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of one folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
