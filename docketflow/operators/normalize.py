"""Map landed raw payloads of every shape to canonical event rows.

Three payload shapes reach the landing table: document-store objects (type,
event_timestamp and flat attributes), nested CRM objects (event_type,
timestamp and an ``attributes`` object whose last action is spelt
``Case_last_action``) and flat CRM records (no type, no version).  One set of
path rules covers all of them: for each canonical column the first present,
non-null path wins.

A row that cannot be mapped gets the first failing check as its reason, in
this order: ``bad_json`` (not JSON), ``not_object`` (JSON but not an object),
``bad_timestamp`` (no time, or not in the accepted form), ``unknown_source``
and ``missing_key`` (case, client or e-mail not a non-empty string).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions import payload as P
from docketflow.functions.text import source_name
from docketflow.functions.times import epoch_micros, parse_event_time, truncate_to_second
from docketflow.operators.observe import observed


@dataclass(frozen=True, eq=False)
class PayloadMapping:
    """Where each canonical column is found in a payload."""

    type_paths: tuple[str, ...] = ("$.type", "$.event_type")
    time_paths: tuple[str, ...] = ("$.event_timestamp", "$.timestamp")
    key_paths: Mapping[str, str] = field(
        default_factory=lambda: {
            "case_id": "$.case_id",
            "client_id": "$.client_id",
            "attorney_email": "$.attorney_email",
        }
    )
    text_attribute_paths: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "status": ("$.attributes.status", "$.status"),
            "case_type": ("$.attributes.case_type", "$.case_type"),
            "case_last_action": ("$.attributes.Case_last_action", "$.case_last_action"),
        }
    )
    score_paths: tuple[str, ...] = ("$.attributes.confidence_score", "$.confidence_score")
    version_path: str | None = "$.version"
    default_type: str = S.DEFAULT_TYPE


DEFAULT_MAPPING = PayloadMapping()
DEFAULT_MAPPINGS: dict[str, PayloadMapping] = {s: DEFAULT_MAPPING for s in S.KNOWN_SOURCES}


def _per_source(source: Column, mappings: Mapping[str, PayloadMapping], build) -> Column:
    """One expression per mapping, chosen by source when mappings differ."""
    distinct = list(dict.fromkeys(mappings.values()))
    if len(distinct) == 1:
        return build(distinct[0])
    expr = None
    for name, mapping in mappings.items():
        expr = (F.when if expr is None else expr.when)(source == name, build(mapping))
    return expr


def map_payload_columns(
    df: DataFrame,
    source_col: str,
    payload: Column,
    mappings: Mapping[str, PayloadMapping] = DEFAULT_MAPPINGS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the eleven canonical columns and a ``reason`` to ``df``.

    ``source_col`` holds the source system as received and ``payload`` is the
    parsed payload.  ``reason`` is null for rows that map; canonical columns of
    failing rows are undefined.  Columns named in ``keep`` are carried along.
    """
    carried = list(dict.fromkeys([*keep]))
    parsed = df.select(
        *carried,
        source_name(F.col(source_col)).alias("_source"),
        payload.alias("_v"),
    )
    v = F.col("_v")
    src = F.col("_source")
    known = list(mappings.keys())

    time_text = _per_source(src, mappings, lambda m: P.first_text(v, m.time_paths))
    keys_ok = _per_source(
        src,
        mappings,
        lambda m: _all([P.nonempty_string(v, p) for p in m.key_paths.values()]),
    )
    # Separate projections keep each parsed value computed once per row.
    texts = parsed.select(*carried, src, v, time_text.alias("_time_text"), keys_ok.alias("_keys_ok"))
    staged = texts.select(
        *carried,
        src,
        v,
        parse_event_time(F.col("_time_text")).alias("_time"),
        "_keys_ok",
    )
    t = F.col("_time")
    reason = (
        F.when(v.isNull(), F.lit(S.BAD_JSON))
        .when(~P.is_object(v), F.lit(S.NOT_OBJECT))
        .when(t.isNull(), F.lit(S.BAD_TIMESTAMP))
        .when(~F.coalesce(src.isin(known), F.lit(False)), F.lit(S.UNKNOWN_SOURCE))
        .when(~F.col("_keys_ok"), F.lit(S.MISSING_KEY))
    )

    def version_of(m: PayloadMapping) -> Column:
        fallback = epoch_micros(t)
        if m.version_path is None:
            return fallback
        return F.when(P.is_integer(v, m.version_path), F.try_variant_get(v, m.version_path, "bigint")).otherwise(
            fallback
        )

    columns = {
        "source_system": src,
        "type": _per_source(
            src, mappings, lambda m: F.coalesce(P.first_text(v, m.type_paths), F.lit(m.default_type))
        ),
        "case_id": _per_source(src, mappings, lambda m: P.text_at(v, m.key_paths["case_id"])),
        "client_id": _per_source(src, mappings, lambda m: P.text_at(v, m.key_paths["client_id"])),
        "attorney_email": _per_source(src, mappings, lambda m: P.text_at(v, m.key_paths["attorney_email"])),
        "event_timestamp": truncate_to_second(t),
        "status": _per_source(
            src, mappings, lambda m: F.coalesce(P.first_text(v, m.text_attribute_paths["status"]), F.lit(""))
        ),
        "confidence_score": _per_source(
            src, mappings, lambda m: F.coalesce(P.first_float(v, m.score_paths), F.lit(0.0).cast("float"))
        ),
        "case_type": _per_source(
            src, mappings, lambda m: F.coalesce(P.first_text(v, m.text_attribute_paths["case_type"]), F.lit(""))
        ),
        "case_last_action": _per_source(
            src,
            mappings,
            lambda m: F.coalesce(P.first_text(v, m.text_attribute_paths["case_last_action"]), F.lit("")),
        ),
        "version": _per_source(src, mappings, version_of),
    }
    mapped = staged.select(
        *carried,
        *[columns[c].cast(S.EVENTS_SCHEMA[c].dataType).alias(c) for c in S.EVENT_COLUMNS],
        reason.alias("reason"),
    )
    return observed(mapped, "payload-mapping", F.count(F.col("reason")).alias("failures"))


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def _mapped(landing: DataFrame, mappings: Mapping[str, PayloadMapping]) -> DataFrame:
    renamed = landing.select(
        F.col("source_system").alias("_landed_source"),
        F.col("event_time").alias("_landed_time"),
        F.col("event").alias("_landed_event"),
    )
    return map_payload_columns(
        renamed,
        "_landed_source",
        P.parse(F.col("_landed_event")),
        mappings,
        keep=["_landed_source", "_landed_time", "_landed_event"],
    )


def normalize_events(landing: DataFrame, mappings: Mapping[str, PayloadMapping] = DEFAULT_MAPPINGS) -> DataFrame:
    """Canonical rows for every landing row that maps; repeats are kept."""
    return _mapped(landing, mappings).where(F.col("reason").isNull()).select(*S.EVENT_COLUMNS)


def route_failures(landing: DataFrame, mappings: Mapping[str, PayloadMapping] = DEFAULT_MAPPINGS) -> DataFrame:
    """Landing rows that cannot be mapped, as stored, with their first reason."""
    return (
        _mapped(landing, mappings)
        .where(F.col("reason").isNotNull())
        .select(
            F.col("_landed_source").alias("source_system"),
            F.col("_landed_time").alias("event_time"),
            F.col("_landed_event").alias("event"),
            "reason",
        )
    )


def split_landing(landing: DataFrame, mappings: Mapping[str, PayloadMapping] = DEFAULT_MAPPINGS) -> DataFrame:
    """Landing rows, as stored, next to their mapping and reason (one pass)."""
    return _mapped(landing, mappings).select(
        F.col("_landed_source").alias("landed_source"),
        F.col("_landed_time").alias("event_time"),
        F.col("_landed_event").alias("event"),
        *S.EVENT_COLUMNS,
        "reason",
    )


def of_source(landing: DataFrame, source: str) -> DataFrame:
    return landing.where(source_name(F.col("source_system")) == source)


def normalize_documents(landing: DataFrame) -> DataFrame:
    """Canonical rows for landed document-store payloads."""
    return normalize_events(of_source(landing, S.MONGO))


def normalize_crm(landing: DataFrame) -> DataFrame:
    """Canonical rows for landed CRM payloads, nested or flat."""
    return normalize_events(of_source(landing, S.SALESFORCE))
