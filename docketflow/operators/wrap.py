"""Shape pulled source records into raw landing rows.

A landing row keeps the source name, the event time cut to the second and
the whole record as JSON text, so the landing table stays schema-on-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.times import truncate_to_second, utc_text

# JSON rendering keeps null fields as JSON null, like the records they came from.
JSON_OPTIONS = {"ignoreNullFields": "false"}

CRM_PAYLOAD_COLUMNS = [
    "event_timestamp",
    "case_id",
    "client_id",
    "attorney_id",
    "attorney_email",
    "status",
    "case_type",
    "confidence_score",
    "case_last_action",
]


def project_crm(records: DataFrame) -> DataFrame:
    """The flat CRM payload: fields as pulled, a missing score becomes 0.0."""
    return records.select(
        "record_id",
        "event_timestamp",
        "case_id",
        "client_id",
        "attorney_id",
        "attorney_email",
        "status",
        "case_type",
        "case_last_action",
        F.coalesce(F.col("confidence_score"), F.lit(0.0).cast("float")).alias("confidence_score"),
    )


def _as_json(df: DataFrame, columns: list[str], time_columns: set[str]):
    fields = [utc_text(F.col(c)).alias(c) if c in time_columns else F.col(c) for c in columns]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def wrap_documents(documents: DataFrame, source: str = S.MONGO) -> DataFrame:
    """Landing rows for document-store records that carry a time."""
    columns = documents.columns
    return documents.where(F.col("event_timestamp").isNotNull()).select(
        F.lit(source).alias("source_system"),
        truncate_to_second(F.col("event_timestamp")).alias("event_time"),
        _as_json(documents, columns, {"event_timestamp"}).alias("event"),
    )


def wrap_crm(records: DataFrame, source: str = S.SALESFORCE) -> DataFrame:
    """Landing rows for CRM records, holding the flat CRM payload."""
    flat = project_crm(records)
    return flat.select(
        F.lit(source).alias("source_system"),
        truncate_to_second(F.col("event_timestamp")).alias("event_time"),
        _as_json(flat, CRM_PAYLOAD_COLUMNS, {"event_timestamp"}).alias("event"),
    )


def union_sources(*landing_rows: DataFrame) -> DataFrame:
    """All wrapped extracts as one set of landing rows; duplicates are kept."""
    out = landing_rows[0].select(*S.LANDING_COLUMNS)
    for part in landing_rows[1:]:
        out = out.unionByName(part.select(*S.LANDING_COLUMNS))
    return out
