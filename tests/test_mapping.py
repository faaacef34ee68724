"""Payload mapping, failure reasons, stream decoding and extracts."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators import marks as M
from docketflow.operators import normalize as N
from docketflow.operators import records as REC
from docketflow.operators import wrap as W
from tests.util import at, landing

# Payloads below are made up for the tests, in the three shapes the sources send.
NESTED_CRM = {
    "source": "salesforce",
    "salesforce_object_id": "SF-1",
    "event_type": "attorney actions",
    "timestamp": "2025-06-03T16:05:00Z",
    "case_id": "CASE-1",
    "client_id": "CLIENT-1",
    "attorney_email": "attorney1@example.com",
    "attributes": {
        "status": "Likely to Repeat",
        "confidence_score": 0.37,
        "case_type": "Probate",
        "Case_last_action": "Called client",
    },
}
DOCUMENT = {
    "source": "Mongo",
    "_id": "M-1",
    "type": "client call",
    "event_timestamp": "2025-06-03 18:05:00.250000",
    "case_id": "CASE-1",
    "client_id": "CLIENT-1",
    "attorney_email": "attorney1@example.com",
    "status": "Service Closure",
    "confidence_score": 0.37,
    "case_type": "Probate",
    "case_last_action": "Closed file",
    "version": 7,
}
FLAT_CRM = {
    "event_timestamp": "2025-06-03T16:05:00+02:00",
    "case_id": "CASE-2",
    "client_id": "CLIENT-2",
    "attorney_id": "ATT-1",
    "attorney_email": "attorney2@example.com",
    "status": None,
    "case_type": "Family",
    "confidence_score": None,
    "case_last_action": "Emailed",
}


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_three_shapes_map_to_canonical_rows(spark):
    land = landing(
        spark,
        [
            ("salesforce", "2025-06-03 16:05:00", json.dumps(NESTED_CRM)),
            (" Mongo ", "2025-06-03 18:05:00", json.dumps(DOCUMENT)),
            ("SALESFORCE", "2025-06-03 14:05:00", json.dumps(FLAT_CRM)),
        ],
    )
    out = N.normalize_events(land).withColumn("ts", F.unix_micros("event_timestamp")).drop("event_timestamp")
    rows = {r["case_id"] + r["source_system"]: r for r in _rows(out)}
    nested = rows["CASE-1salesforce"]
    assert nested["type"] == "attorney actions"
    assert (nested["status"], nested["case_last_action"]) == ("Likely to Repeat", "Called client")
    assert abs(nested["confidence_score"] - 0.37) < 1e-6
    assert nested["version"] == int(at("2025-06-03 16:05:00").timestamp()) * 1_000_000
    doc = rows["CASE-1mongo"]
    assert (doc["type"], doc["status"], doc["version"]) == ("client call", "Service Closure", 7)
    assert doc["ts"] == int(at("2025-06-03 18:05:00").timestamp()) * 1_000_000
    flat = rows["CASE-2salesforce"]
    assert (flat["type"], flat["status"], flat["confidence_score"]) == (S.DEFAULT_TYPE, "", 0.0)
    assert flat["ts"] == int(at("2025-06-03 14:05:00").timestamp()) * 1_000_000


def test_first_failing_check_gives_the_reason(spark):
    no_time = dict(DOCUMENT)
    no_time.pop("event_timestamp")
    bad_time = dict(DOCUMENT, event_timestamp="2025-02-30 10:00:00")
    empty_case = dict(DOCUMENT, case_id="")
    numeric_client = dict(DOCUMENT, client_id=42)
    land = landing(
        spark,
        [
            ("mongo", "2025-06-03 10:00:00", '{"case_id": "C", '),
            ("mongo", "2025-06-03 10:00:00", "[1, 2]"),
            ("mongo", "2025-06-03 10:00:00", json.dumps(no_time)),
            ("mongo", "2025-06-03 10:00:00", json.dumps(bad_time)),
            ("hubspot", "2025-06-03 10:00:00", json.dumps(DOCUMENT)),
            ("mongo", "2025-06-03 10:00:00", json.dumps(empty_case)),
            ("mongo", "2025-06-03 10:00:00", json.dumps(numeric_client)),
            ("mongo", "2025-06-03 10:00:00", json.dumps(DOCUMENT)),
        ],
    )
    reasons = [r.reason for r in N.route_failures(land).collect()]
    assert reasons == ["bad_json", "not_object", "bad_timestamp", "bad_timestamp", "unknown_source", "missing_key",
                       "missing_key"]
    assert N.normalize_events(land).count() == 1


def test_every_landing_row_maps_or_fails(spark, small_dir):
    from docketflow.sources.tables import Tables

    land = Tables(spark, small_dir).landing_events
    assert N.normalize_events(land).count() + N.route_failures(land).count() == land.count()


def _b64(text: bytes) -> str:
    return base64.b64encode(text).decode()


def test_decoding_reasons_and_empty_deliveries(spark):
    good = json.dumps(DOCUMENT).encode()
    records = [
        ("!!!", "bad_base64"),
        ("ey Jh", "bad_base64"),
        (_b64(b"\xff\xfe"), "bad_utf8"),
        (_b64(b"{bad"), "bad_json"),
        (_b64(b"[1]"), "not_object"),
        (_b64(good).rstrip("="), None),
        (_b64(good), None),
    ]
    batch_schema = S.STREAM_BATCH_SCHEMA
    recs = [(None, None, (None, str(i), data, None)) for i, (data, _) in enumerate(records)]
    batches = spark.createDataFrame(
        [(1, "shard", at("2025-06-03 10:00:00"), recs), (2, "shard", at("2025-06-03 10:00:00"), []),
         (3, "shard", at("2025-06-03 10:00:00"), None)],
        batch_schema,
    )
    decoded = REC.decode_records(REC.stream_records(batches)).orderBy("position").collect()
    assert [r.reason for r in decoded] == [reason for _, reason in records]
    assert decoded[-1].payload == good.decode()
    assert {r.batch_id for r in decoded} == {1}


def test_extract_boundary_is_strict_on_whole_seconds(spark):
    docs = spark.createDataFrame(
        [
            ("a", at("2025-01-01 09:59:59")),
            ("b", at("2025-01-01 10:00:00")),
            ("c", at("2025-01-01 10:00:00.500000")),
            ("d", at("2025-01-01 10:00:01")),
            ("e", None),
        ],
        "_id string, event_timestamp timestamp",
    )
    mark = int(at("2025-01-01 10:00:00").timestamp()) * 1_000_000
    assert [r._id for r in M.extract_documents(docs, mark).collect()] == ["d"]


def test_first_run_mark_and_marks_per_source(spark):
    empty = landing(spark, [])
    marks = {r.source_system: r.mark for r in M.landing_marks(empty).collect()}
    assert set(marks) == {"mongo", "salesforce"}
    got = M.collect_marks(M.landing_marks(empty))
    assert got["mongo"] == int(S.FIRST_MARK.timestamp()) * 1_000_000
    land = landing(spark, [(" MONGO", "2025-01-01 10:00:00", "{}"), ("zendesk", "2025-02-01 10:00:00", "{}")])
    got = M.collect_marks(M.landing_marks(land))
    assert got["mongo"] == int(at("2025-01-01 10:00:00").timestamp()) * 1_000_000
    assert got["salesforce"] == int(S.FIRST_MARK.timestamp()) * 1_000_000


def test_wrapped_records_round_trip_through_mapping(spark):
    docs = spark.createDataFrame(
        [("M-9", "mongo", "client call", at("2025-03-01 10:00:00.123456"), "CASE-9", "CLIENT-9", "x@example.com",
          None, 0.25, "Family", "note", 11)],
        S.DOCUMENTS_SCHEMA,
    )
    wrapped = W.wrap_documents(docs)
    row = wrapped.collect()[0]
    payload = json.loads(row.event)
    assert payload["event_timestamp"] == "2025-03-01 10:00:00.123456"
    assert payload["status"] is None and payload["_id"] == "M-9"
    mapped = N.normalize_events(wrapped).collect()[0]
    assert (mapped.version, mapped.status, mapped.type) == (11, "", "client call")
