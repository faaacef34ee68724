"""Stream deliveries: unpack, decode, land and map each pushed record.

A delivery holds a list of records whose data is base64 of a UTF-8 JSON
payload.  Every check is a ``try_`` expression, so one bad record never
fails a task; it gets the first failing check as its reason instead:
``bad_base64``, ``bad_utf8``, ``bad_json``, ``not_object``,
``bad_timestamp``, ``unknown_source``, ``missing_key``.  The same
expressions work on a static DataFrame and inside a streaming query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions import codec
from docketflow.functions import payload as P
from docketflow.functions.text import source_name
from docketflow.functions.times import parse_event_time, truncate_to_second
from docketflow.operators import normalize as N
from docketflow.operators.observe import observed


def stream_records(batches: DataFrame) -> DataFrame:
    """One row per delivered record; null or empty lists give none."""
    exploded = batches.select(
        "batch_id",
        "received_at",
        F.posexplode("records").alias("position", "r"),
    )
    records = exploded.select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.kinesis.sequenceNumber").alias("sequence_number"),
        F.col("r.kinesis.data").alias("data"),
        F.col("r.kinesis.approximateArrivalTimestamp").alias("arrived_at"),
        "received_at",
    )
    # The observation point also ends the generated code of the explode, so
    # the decoding steps compile as their own small stage.
    return observed(records, "stream-records")


def _decoded(records: DataFrame) -> DataFrame:
    """Records with ``payload`` (decoded JSON object text or null), the
    decoded text whatever it holds, its variant and the decoding reason."""
    raw = records.select("*", codec.decode_base64(F.col("data")).alias("_raw"))
    text = raw.select("*", codec.decode_utf8(F.col("_raw")).alias("_text"))
    parsed = text.select("*", P.parse(F.col("_text")).alias("_v"))
    v = F.col("_v")
    reason = (
        F.when(F.col("_raw").isNull(), F.lit(S.BAD_BASE64))
        .when(F.col("_text").isNull(), F.lit(S.BAD_UTF8))
        .when(v.isNull(), F.lit(S.BAD_JSON))
        .when(~P.is_object(v), F.lit(S.NOT_OBJECT))
    )
    flagged = parsed.select(*records.columns, "_text", "_v", reason.alias("decode_reason"))
    decoded = flagged.select(
        *records.columns,
        F.when(F.col("decode_reason").isNull(), F.col("_text")).alias("payload"),
        F.col("_text").alias("_decoded_text"),
        F.when(F.col("decode_reason").isNull(), F.col("_v")).alias("_payload_v"),
        "decode_reason",
    )
    return observed(decoded, "record-decoding", F.count(F.col("decode_reason")).alias("failures"))


def decode_records(records: DataFrame) -> DataFrame:
    """batch_id, position, sequence_number, decoded payload and failure reason."""
    return _decoded(records).select(
        "batch_id",
        "position",
        "sequence_number",
        "payload",
        F.col("decode_reason").alias("reason"),
    )


def _with_landing_fields(decoded: DataFrame) -> DataFrame:
    """Add ``landed_source`` (string $.source, trimmed, lower-cased) and
    ``landed_time`` (payload time cut to the second)."""
    v = F.col("_payload_v")
    texts = decoded.select(
        "*",
        F.when(P.is_string(v, "$.source"), source_name(P.text_at(v, "$.source"))).alias("landed_source"),
        P.first_text(v, N.DEFAULT_MAPPING.time_paths).alias("_time_text"),
    )
    landed = texts.select(
        *decoded.columns,
        "landed_source",
        truncate_to_second(parse_event_time(F.col("_time_text"))).alias("landed_time"),
    )
    return observed(landed, "record-landing")


def land_payloads(records: DataFrame) -> DataFrame:
    """Landing rows for decodable records with a string source and a valid time."""
    landed = _with_landing_fields(_decoded(records).where(F.col("decode_reason").isNull()))
    return landed.select(
        "batch_id",
        "position",
        F.col("landed_source").alias("source_system"),
        F.col("landed_time").alias("event_time"),
        F.col("payload").alias("event"),
    ).where(F.col("source_system").isNotNull() & F.col("event_time").isNotNull())


def record_outcomes(records: DataFrame, mappings: Mapping[str, N.PayloadMapping] = N.DEFAULT_MAPPINGS) -> DataFrame:
    """Every record with its landing row (if landable), canonical columns and
    first failure reason (null when it maps).

    ``landed`` is true for a decodable payload with a string source and a
    valid time; such records are landed even when mapping then fails.
    ``letter_payload`` is the decoded text, or the data as received when
    decoding failed.
    """
    staged = _with_landing_fields(_decoded(records))
    keep = ["batch_id", "position", "sequence_number", "received_at", "data", "payload", "_decoded_text", "decode_reason",
            "landed_source", "landed_time"]
    mapped = N.map_payload_columns(staged, "landed_source", F.col("_payload_v"), mappings, keep=keep)
    return mapped.select(
        "batch_id",
        "position",
        "sequence_number",
        "received_at",
        F.when(F.col("decode_reason").isin(S.BAD_BASE64, S.BAD_UTF8), F.col("data"))
        .otherwise(F.col("_decoded_text"))
        .alias("letter_payload"),
        (
            F.col("decode_reason").isNull()
            & F.col("landed_source").isNotNull()
            & F.col("landed_time").isNotNull()
        ).alias("landed"),
        "landed_source",
        "landed_time",
        "payload",
        *S.EVENT_COLUMNS,
        F.coalesce(F.col("decode_reason"), F.col("reason")).alias("reason"),
    )
