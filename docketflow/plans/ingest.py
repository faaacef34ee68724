"""Batch ingestion jobs: pull, land, transform, rebuild and retry.

The marks a job needs (one number per known source) come from the spans stored
with each load and are used as literals, so the time bounds reach the Parquet
scans as pushed filters, and old loads are not opened.  No event row passes
through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from docketflow import schema as S
from docketflow.functions import codec
from docketflow.functions import payload as P
from docketflow.operators import marks as M
from docketflow.operators import normalize as N
from docketflow.operators import wrap as W
from docketflow.session import new_work_dir
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, Warehouse, new_load_id, write_snapshot


@dataclass
class LoadResult:
    load_id: str
    wrote_events: bool = False
    wrote_letters: bool = False
    wrote_landing: bool = False


def dead_letter_rows(failures: DataFrame, payload_col: str = "event") -> DataFrame:
    """Dead-letter rows (new message id, payload, reason, time) for failures."""
    return failures.select(
        F.expr("uuid()").alias("message_id"),
        F.col(payload_col).alias("payload"),
        F.col("reason"),
        F.current_timestamp().alias("failed_at"),
    )


def new_letters(failures: DataFrame, existing: DataFrame, payload_col: str = "event") -> DataFrame:
    """Failures whose (payload, reason) is not quarantined yet; repeats kept."""
    known = existing.select("payload", "reason")
    return failures.join(
        known,
        (failures[payload_col] == known["payload"]) & (failures["reason"] == known["reason"]),
        "left_anti",
    )


def transform_increment(
    warehouse: Warehouse,
    load_id: str | None = None,
    sources: Sequence[str] = S.KNOWN_SOURCES,
    mappings: Mapping[str, N.PayloadMapping] = N.DEFAULT_MAPPINGS,
) -> LoadResult:
    """Move landing rows at or after each source's canonical mark into the
    canonical history.

    Rows equal in all eleven columns to a history row at or after the mark
    are skipped, so a rerun adds nothing.  A retry under the same load id
    leaves that load out of the comparison and writes it anew.  Rows that fail mapping are
    quarantined once per (payload, reason).
    """
    load_id = load_id or new_load_id("transform")
    mark_by_source = warehouse.marks(EVENTS, sources, without_load=load_id)
    boundary = warehouse.read_since(EVENTS, mark_by_source, without_load=load_id)
    scan = warehouse.read_since(LANDING, mark_by_source)
    mapped = N.split_landing(scan, mappings).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = mapped.where(F.col("reason").isNull()).select(*S.EVENT_COLUMNS)
        fresh = good.join(boundary, S.EVENT_COLUMNS, "left_anti")
        failures = mapped.where(F.col("reason").isNotNull()).select("event", "reason")
        letters = dead_letter_rows(new_letters(failures, warehouse.read(DEAD_LETTERS, without_load=load_id)))
        result = LoadResult(load_id)
        result.wrote_events = warehouse.append(fresh, EVENTS, load_id)
        result.wrote_letters = warehouse.append(letters, DEAD_LETTERS, load_id)
        return result
    finally:
        mapped.unpersist()


def land_extracts(
    warehouse: Warehouse,
    documents: DataFrame,
    crm_records: DataFrame,
    load_id: str,
) -> bool:
    """Pull both sources past their landing marks and land them raw, in one load."""
    mark = warehouse.marks(LANDING, without_load=load_id)
    docs = M.extract_documents(documents, mark[S.MONGO])
    crm = M.extract_crm(crm_records, mark[S.SALESFORCE])
    raw = W.union_sources(W.wrap_documents(docs), W.wrap_crm(crm))
    return warehouse.append(raw, LANDING, load_id)


def batch_ingest(
    warehouse: Warehouse,
    documents: DataFrame,
    crm_records: DataFrame,
    load_id: str | None = None,
) -> LoadResult:
    """The hourly job: land new records of both sources, then transform."""
    load_id = load_id or new_load_id("batch")
    landed = land_extracts(warehouse, documents, crm_records, load_id)
    result = transform_increment(warehouse, load_id)
    result.wrote_landing = landed
    return result


def rebuild_events(
    landing: DataFrame,
    out_path: str,
    mappings: Mapping[str, N.PayloadMapping] = N.DEFAULT_MAPPINGS,
) -> tuple[DataFrame, DataFrame]:
    """Replay the whole landing table into a fresh canonical table.

    One pass writes ``out_path`` (replacing an earlier rebuild), parted by
    whether a row failed; returns the events and the dead letters, read back.
    The result depends only on the landing rows.
    """
    spark = landing.sparkSession
    failed = F.col("reason").isNotNull()
    (
        N.split_landing(landing, mappings)
        .select(*S.EVENT_COLUMNS, F.when(failed, F.col("event")).alias("payload"), "reason", failed.alias("failed"))
        .sortWithinPartitions("failed", *S.STORAGE_KEY, "event_timestamp")
        .write.mode("overwrite")
        .partitionBy("failed")
        .parquet(out_path)
    )
    fields = [*S.EVENTS_SCHEMA.fields, *(StructField(n, StringType()) for n in ("payload", "reason"))]
    rows = spark.read.schema(StructType([*fields, StructField("failed", BooleanType())])).parquet(out_path)
    events = rows.where(~F.col("failed")).select(*S.EVENT_COLUMNS)
    return events, rows.where("failed").select("payload", "reason")


def decode_letter_payloads(letters: DataFrame) -> DataFrame:
    """Recover the payload text of quarantined letters.

    A payload that parses as a JSON object is used as it is; anything else is
    read as base64 of UTF-8 JSON.  Adds ``text`` and ``decode_reason``.
    """
    raw = F.col("payload")
    direct = P.is_object(P.parse(raw))
    decoded = codec.decode_base64(raw)
    text = codec.decode_utf8(decoded)
    parsed = P.parse(text)
    reason = (
        F.when(direct, F.lit(None))
        .when(decoded.isNull(), F.lit(S.BAD_BASE64))
        .when(text.isNull(), F.lit(S.BAD_UTF8))
        .when(parsed.isNull(), F.lit(S.BAD_JSON))
        .when(~P.is_object(parsed), F.lit(S.NOT_OBJECT))
    )
    return letters.select(
        "*",
        F.when(direct, raw).otherwise(text).alias("text"),
        reason.alias("decode_reason"),
    )


def map_letters(letters: DataFrame, mappings: Mapping[str, N.PayloadMapping] = N.DEFAULT_MAPPINGS) -> DataFrame:
    """Letters with their canonical mapping and new ``reason`` (null = passes)."""
    decoded = decode_letter_payloads(letters)
    kept = [c for c in letters.columns if c not in ("reason", "failed_at")]
    staged = decoded.select(
        *kept,
        "text",
        "decode_reason",
        P.text_at(P.parse(F.col("text")), "$.source").alias("_payload_source"),
    )
    mapped = N.map_payload_columns(
        staged,
        "_payload_source",
        P.parse(F.col("text")),
        mappings,
        keep=[*kept, "decode_reason"],
    )
    return mapped.withColumn("reason", F.coalesce(F.col("decode_reason"), F.col("reason"))).drop("decode_reason")


def retry_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Replay the quarantine through decoding and mapping.

    Recovered rows are appended to the canonical history, and the quarantine is
    rewritten with the letters that still fail, each with its new reason.
    Returns the recovered rows with their message ids.  A run that repeats one
    which failed before the rewrite replaces that run's rows.
    """
    load_id = f"retry-{warehouse.rewrites(DEAD_LETTERS)}"
    letters = warehouse.read(DEAD_LETTERS)
    mapped = write_snapshot(map_letters(letters), new_work_dir(warehouse.spark, "mapped-letters"))
    recovered = mapped.where(F.col("reason").isNull())
    warehouse.append(recovered.select(*S.EVENT_COLUMNS), EVENTS, load_id)
    failing = mapped.where(F.col("reason").isNotNull())
    warehouse.rewrite(failing.withColumn("failed_at", F.current_timestamp()), DEAD_LETTERS)
    return recovered.select("message_id", *S.EVENT_COLUMNS)
