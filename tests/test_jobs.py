"""Jobs that write: reruns add nothing, failures retry, streams restart cleanly."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.state import latest_state
from docketflow.plans.ingest import batch_ingest, transform_increment
from docketflow.plans.reminder_job import reminder_run
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, LEDGER, OUTBOX, SEND_RESULTS, Warehouse
from docketflow.sources.tables import Tables
from docketflow.streaming.ingest import run_stream_ingest
from docketflow.streaming.latest import (
    current_generation,
    delta_folders,
    read_latest_state_table,
    run_latest_state_upsert,
    upsert_batch,
)
from tests.util import at, events, intervals, landing


def _doc(case_id: str, ts: str, status: str = "Open") -> str:
    # A made-up document-store payload.
    return json.dumps(
        {"source": "mongo", "_id": case_id, "type": "client call", "event_timestamp": ts, "case_id": case_id,
         "client_id": "CLIENT-1", "attorney_email": "a@example.com", "status": status, "version": 1}
    )


def test_marks_and_bounded_reads_leave_old_loads_alone(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    for day in range(1, 6):
        rows = [{"event_timestamp": f"2025-01-0{day} 10:00:00", "case_id": f"C{day}"}]
        wh.append(events(spark, rows), EVENTS, f"day-{day}")
    marks = wh.marks(EVENTS)
    recent = wh.read_since(EVENTS, marks)
    assert [r.case_id for r in recent.collect()] == ["C5"]
    assert all("load_id=day-5" in f for f in recent.inputFiles())
    assert wh.marks(EVENTS, without_load="day-5")["mongo"] < marks["mongo"] > marks["salesforce"]
    # Old loads may be out of reach: no later run opens them.
    for day in range(1, 5):
        for part in Path(wh.load_path(EVENTS, f"day-{day}")).glob("*.parquet"):
            part.write_bytes(b"unreadable")
    wh.append(landing(spark, [("Mongo", "2025-01-05 11:00:00", _doc("C6", "2025-01-05T11:00:00Z"))]), LANDING, "six")
    assert transform_increment(wh, "next").wrote_events
    assert [r.case_id for r in wh.read_load(EVENTS, "next").collect()] == ["C6"]


def test_missing_spans_are_made_up_for(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    row = events(spark, [{"event_timestamp": "2025-01-02 10:00:00"}])
    row.write.parquet(wh.load_path(EVENTS, "cut-short"))
    row.write.parquet(f"{scratch}-archive")
    based = Warehouse(spark, f"{scratch}-new", {EVENTS: [f"{scratch}-archive"]})
    assert wh.marks(EVENTS) == based.marks(EVENTS)
    assert wh.read_since(EVENTS, wh.marks(EVENTS)).count() == based.read_since(EVENTS, {"mongo": 0}).count() == 1
    assert based.read_since(EVENTS, {"mongo": based.marks(EVENTS)["mongo"] + 1}).count() == 0


def test_transform_boundary_and_rerun(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    history = events(
        spark,
        [{"event_timestamp": "2025-01-01 10:00:00", "case_id": "A", "type": "client call", "status": "Open",
          "version": 1, "confidence_score": 0.0, "case_type": "", "case_last_action": ""}],
    )
    wh.append(history, EVENTS, "seed")
    wh.append(
        landing(
            spark,
            [
                ("mongo", "2025-01-01 10:00:00", _doc("A", "2025-01-01 10:00:00")),
                ("mongo", "2025-01-01 10:00:00", _doc("B", "2025-01-01 10:00:00")),
                ("mongo", "2025-01-01 09:00:00", _doc("C", "2025-01-01 09:00:00")),
                ("mongo", "2025-01-01 11:00:00", "{truncated"),
            ],
        ),
        LANDING,
        "seed",
    )
    first = transform_increment(wh)
    added = wh.read_load(EVENTS, first.load_id).collect()
    assert [r.case_id for r in added] == ["B"]
    assert [r.reason for r in wh.read_load(DEAD_LETTERS, first.load_id).collect()] == ["bad_json"]
    again = transform_increment(wh)
    assert not again.wrote_events and not again.wrote_letters
    assert wh.read(EVENTS).count() == 2


def test_create_tables_only_creates_what_is_absent(spark, scratch):
    wh = Warehouse(spark, scratch, {LANDING: [f"{scratch}/archive"]})
    landing(spark, [("mongo", "2025-01-01 10:00:00", _doc("A", "2025-01-01 10:00:00"))]).write.parquet(
        f"{scratch}/archive"
    )
    first = wh.create_missing()
    assert LANDING not in first and EVENTS in first and SEND_RESULTS in first
    assert wh.create_missing() == []
    wh.append(
        events(spark, [{"event_timestamp": "2025-01-01 10:00:00", "case_id": "A", "version": 1}]), EVENTS, "seed"
    )
    wh.register_views()
    assert spark.sql("SELECT count(*) AS n FROM vw_reminder_ready").first().n == 1
    report = {r.table_name: r for r in wh.describe(first).collect()}
    assert report[LANDING].row_count == 1 and not report[LANDING].created
    assert report[EVENTS].row_count == 1 and report[EVENTS].created
    assert report["vw_reminder_ready"].kind == "view"


def test_batch_ingest_rerun_lands_and_adds_nothing(spark, scratch, small_dir):
    t = Tables(spark, small_dir)
    wh = Warehouse(
        spark,
        scratch,
        {LANDING: [t.path("landing_events")], EVENTS: [t.path("case_events")], DEAD_LETTERS: [t.path("failed_payloads")]},
    )
    first = batch_ingest(wh, t.case_documents, t.crm_records)
    assert first.wrote_landing and first.wrote_events
    second = batch_ingest(wh, t.case_documents, t.crm_records)
    assert not second.wrote_landing and not second.wrote_events and not second.wrote_letters


def test_failed_sends_stay_due_and_rerun_sends_nothing(spark, scratch):
    wh = Warehouse(spark, scratch).create()
    wh.append(
        events(
            spark,
            [
                {"event_timestamp": "2025-01-01 08:00:00", "case_id": "OK"},
                {"event_timestamp": "2025-01-01 08:00:00", "case_id": "REJECT"},
                {"event_timestamp": "2025-01-01 08:00:00", "case_id": "RAISE"},
            ],
        ),
        EVENTS,
        "seed",
    )
    settings = intervals(spark)
    as_of = at("2025-01-01 12:00:00")

    def flaky(message, key):
        if "REJECT" in message["body"]:
            return False
        if "RAISE" in message["body"]:
            raise RuntimeError("mail service down")
        return True

    run1 = reminder_run(wh, settings, as_of, sender=flaky)
    assert [r.case_id for r in wh.read_load(LEDGER, run1).collect()] == ["OK"]
    results = {r.case_id: (r.ok, r.error) for r in wh.read_load(SEND_RESULTS, run1).collect()}
    assert results["RAISE"][0] is False and "mail service down" in results["RAISE"][1]
    keys = {r.idempotency_key for r in wh.read_load(SEND_RESULTS, run1).collect()}
    assert len(keys) == 3

    run2 = reminder_run(wh, settings, as_of, sender=lambda m, k: True)
    assert sorted(r.case_id for r in wh.read_load(LEDGER, run2).collect()) == ["RAISE", "REJECT"]
    run3 = reminder_run(wh, settings, as_of)
    assert wh.read_load(LEDGER, run3).count() == 0


def test_reminder_run_from_maintained_latest_state_matches_history(spark, scratch, small_dir):
    ev = Tables(spark, small_dir).case_events
    settings = Tables(spark, small_dir).reminder_intervals
    as_of = at("2030-01-01 00:00:00")
    ev.write.parquet(f"{scratch}/events/part")
    table = f"{scratch}/latest"
    run_latest_state_upsert(spark, f"{scratch}/events/part", table, f"{scratch}/ckpt", pattern="*.parquet")

    from_history = Warehouse(spark, f"{scratch}/a", {EVENTS: [f"{scratch}/events/part"]})
    from_table = Warehouse(spark, f"{scratch}/b", {EVENTS: [f"{scratch}/events/part"]})
    run_a = reminder_run(from_history, settings, as_of)
    run_b = reminder_run(from_table, settings, as_of, latest=read_latest_state_table(spark, table))

    def outbox(wh, run):
        return sorted(map(tuple, wh.read_load(OUTBOX, run).drop("idempotency_key").collect()))

    assert outbox(from_history, run_a) == outbox(from_table, run_b)
    assert len(outbox(from_table, run_b)) > 0


def test_stream_restart_neither_loses_nor_doubles(spark, scratch, small_dir):
    batches = Tables(spark, small_dir).stream_batches
    ids = sorted(r.batch_id for r in batches.select("batch_id").collect())
    half = ids[len(ids) // 2]
    incoming = f"{scratch}/incoming"
    batches.where(F.col("batch_id") < half).write.parquet(f"{incoming}/part-1")
    wh = Warehouse(spark, f"{scratch}/tables")
    checkpoint = f"{scratch}/checkpoint"
    run_stream_ingest(spark, f"{incoming}/part-1", wh, checkpoint, pattern="*.parquet")
    first_count = wh.read(EVENTS).count()
    assert first_count > 0

    # A restart over the same folder processes nothing again.
    run_stream_ingest(spark, f"{incoming}/part-1", wh, checkpoint, pattern="*.parquet")
    assert wh.read(EVENTS).count() == first_count

    once = Warehouse(spark, f"{scratch}/once")
    batches.write.parquet(f"{incoming}/all")
    run_stream_ingest(spark, f"{incoming}/all", once, f"{scratch}/checkpoint-once", pattern="*.parquet")
    records = batches.select(F.explode("records")).count()
    canonical = once.read(EVENTS).count()
    letters = once.read(DEAD_LETTERS).count()
    assert canonical + letters == records
    assert once.read(LANDING).count() >= canonical


def test_latest_state_upsert_equals_batch_result(spark, scratch, small_dir):
    ev = Tables(spark, small_dir).case_events
    folder = f"{scratch}/events"
    # Three files in scrambled order, with repeats, fed one per micro-batch.
    ev.where(F.col("version") % 3 == 0).write.parquet(f"{folder}/c")
    ev.where(F.col("version") % 3 == 1).unionByName(ev.limit(50)).write.parquet(f"{folder}/a")
    ev.where(F.col("version") % 3 == 2).write.parquet(f"{folder}/b")
    table = f"{scratch}/latest"
    want = sorted(map(tuple, latest_state(ev).collect()))
    # Compacting after every second delta: the third run writes its delta
    # on top of the first compacted snapshot.
    for part in ["c", "a", "b"]:
        run_latest_state_upsert(
            spark, f"{folder}/{part}", table, f"{scratch}/ckpt-{part}", pattern="*.parquet", compact_every=2
        )
    assert current_generation(spark, table) == 1
    assert len(delta_folders(spark, table, 1)) == 1
    got = sorted(map(tuple, read_latest_state_table(spark, table).collect()))
    assert got == want
    assert len(got) == ev.select(*S.BUSINESS_KEY).distinct().count()


def test_latest_state_upsert_replayed_batches_change_nothing(spark, scratch):
    rows = [
        {"event_timestamp": "2025-01-01 10:00:00", "case_id": "A", "version": 1, "status": "open"},
        {"event_timestamp": "2025-01-01 11:00:00", "case_id": "A", "version": 2, "status": "closed"},
        {"event_timestamp": "2025-01-01 09:00:00", "case_id": "B", "version": 1},
    ]
    first, second = events(spark, rows[:1]), events(spark, rows[1:])
    table = f"{scratch}/latest"
    upsert_batch(first, table, 0, "s", compact_every=3)
    upsert_batch(first, table, 0, "s", compact_every=3)
    assert len(delta_folders(spark, table, 0)) == 1
    upsert_batch(second, table, 1, "s", compact_every=3)
    # A replay after the batch was already merged into a snapshot.
    upsert_batch(second, table, 1, "t", compact_every=2)
    assert current_generation(spark, table) == 1
    upsert_batch(first, table, 0, "s", compact_every=3)
    got = sorted(map(tuple, read_latest_state_table(spark, table).collect()))
    want = sorted(map(tuple, latest_state(first.unionByName(second)).collect()))
    assert got == want
    assert {r.case_id: r.status for r in read_latest_state_table(spark, table).collect()} == {
        "A": "closed",
        "B": "Open",
    }
