"""Masking personal data: landed payloads still map, and mapping a masked
payload gives the masked canonical row."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators import normalize as N
from docketflow.operators.privacy import EMAIL_PATTERN, mask_events, mask_landing, mask_text, masked_records, pseudonym
from docketflow.sources.tables import Tables
from tests.util import landing

KEY = "test-key"


def _payloads():
    # Made-up payloads for the test: notes with addresses, phone numbers,
    # escapes and non-ASCII text, in the three shapes the sources send.
    nested = {
        "source": "salesforce",
        "event_type": "attorney actions",
        "timestamp": "2025-06-03T16:05:00Z",
        "case_id": "CASE-1000001234",
        "client_id": "CLIENT-1",
        "attorney_email": "Jane.Doe@example.com",
        "attributes": {"status": "Open", "Case_last_action": "Call +1 (555) 123-4567 or mail jane.doe@example.com"},
    }
    document = {
        "source": "mongo",
        "type": "client call",
        "event_timestamp": "2025-06-03 18:05:00",
        "case_id": "CASE-2",
        "client_id": "CLIENT-2",
        "attorney_email": "aéb@example.org",
        "case_last_action": "Left note à 5551234567\nthen \"quoted\" text",
        "version": 3,
    }
    flat = {
        "event_timestamp": "2025-06-03T16:05:00+02:00",
        "case_id": "CASE-3",
        "client_id": "CLIENT-3",
        "attorney_id": "ATT-1",
        "attorney_email": "plain@example.net",
        "case_last_action": None,
    }
    return [
        ("salesforce", "2025-06-03 16:05:00", json.dumps(nested)),
        ("mongo", "2025-06-03 18:05:00", json.dumps(document, ensure_ascii=True)),
        ("mongo", "2025-06-03 18:06:00", json.dumps(document, ensure_ascii=False, separators=(",", ":"))),
        ("salesforce", "2025-06-03 14:05:00", json.dumps(flat)),
        ("mongo", "2025-06-03 14:05:00", "{not json"),
    ]


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if c == "event_timestamp" else F.col(c) for c in df.columns]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_mapping_a_masked_payload_gives_the_masked_row(spark):
    land = landing(spark, _payloads())
    expected = _rows(mask_events(N.normalize_events(land), KEY))
    got = _rows(N.normalize_events(mask_landing(land, KEY)))
    assert got == expected
    assert len(got) == 4


def test_no_address_or_phone_number_survives(spark):
    land = landing(spark, _payloads())
    texts = [r.event for r in mask_landing(land, KEY).collect()]
    joined = "\n".join(t for t in texts if t)
    for secret in ["Jane.Doe@example.com", "jane.doe@example.com", "plain@example.net", "5551234567", "123-4567"]:
        assert secret not in joined
    assert "CASE-1000001234" in joined
    assert "2025-06-03T16:05:00Z" in joined
    assert "{not json" in texts
    for t in texts:
        if t != "{not json":
            json.loads(t)


def test_pseudonyms_are_stable_and_distinct(spark):
    land = landing(spark, _payloads())
    masked = mask_events(N.normalize_events(land), KEY)
    emails = {r.case_id: r.attorney_email for r in masked.collect()}
    assert emails["CASE-1000001234"] != emails["CASE-3"]
    assert all(e.endswith("@masked.invalid") for e in emails.values())
    again = {r.case_id: r.attorney_email for r in mask_events(N.normalize_events(land), KEY).collect()}
    assert again == emails


def test_notes_hold_exactly_the_pseudonyms_of_their_addresses(spark):
    # Made-up addresses, some of which end in another one.
    addresses = [f"{'jim' * (i % 2)}bob{i // 2}@x{i % 7}.example" for i in range(2000)]
    notes = [(a, f"see {a}, {addresses[i - 1]}; call 555 123 4567 or 0{i:07}") for i, a in enumerate(addresses)]
    table = spark.createDataFrame(notes, "a string, note string")
    named = {r.a: r.p for r in table.select("a", pseudonym(F.col("a"), KEY).alias("p")).collect()}
    for i, r in enumerate(table.select("a", mask_text(F.col("note"), KEY).alias("t")).collect()):
        assert r.t == f"see {named[r.a]}, {named[addresses[i - 1]]}; call [phone] or [phone]"


def test_masked_records_cover_both_tables(spark, small_dir):
    t = Tables(spark, small_dir)
    out = masked_records(t.landing_events, t.case_events, KEY)
    counts = {r["table"]: r["count"] for r in out.groupBy("table").count().collect()}
    assert counts == {"landing": t.landing_events.count(), "canonical": t.case_events.count()}
    originals = t.case_events.select(F.col("attorney_email").alias("address")).where("address is not null").distinct()
    found = out.select(F.explode(F.regexp_extract_all("record", F.lit(EMAIL_PATTERN), 0)).alias("address"))
    assert originals.count() > 0
    assert found.join(originals, "address").count() == 0
