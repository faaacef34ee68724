"""Streams with memory against plain loops over all deliveries, for any split into micro-batches."""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketflow import queries as Q
from docketflow import schema as S
from docketflow.operators.records import stream_records
from docketflow.sinks.warehouse import LEDGER, OUTBOX, SENT_TIMES, SIGNALS, Warehouse
from docketflow.sources.tables import Tables
from docketflow.streaming.ingest import read_deliveries
from docketflow.streaming.keyed import streamed_events
from docketflow.streaming.signals import run_repeat_signals, run_unique_deliveries
from docketflow.streaming.timers import run_reminder_timers

MINUTE, DAY = 60 * 10**6, 86_400 * 10**6


def in_micros(df, *columns):
    return df.select(*(F.unix_micros(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in columns or df.columns))


@pytest.fixture(scope="module")
def deliveries(spark, small_dir):
    return Tables(spark, small_dir).stream_batches


@pytest.fixture(scope="module")
def split(deliveries, tmp_path_factory):
    """The deliveries in three files, in the order in which they came."""
    folder = tmp_path_factory.mktemp("deliveries")
    rows = deliveries.toArrow().sort_by("received_at")
    for i in range(3):
        step = -(-len(rows) // 3)
        pq.write_table(rows.slice(i * step, step), folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (i * 100, i * 100))
    return folder


def late(folder, spark, run):
    """Run over the first file, then again over all of them, one a micro-batch, as after a stop."""
    run(read_deliveries(spark, str(folder), "0.parquet*", 1))
    run(read_deliveries(spark, str(folder), "*.parquet", 1))


def rows_of(df):
    return sorted(map(tuple, in_micros(df).collect()), key=str)


def test_each_reminder_leaves_once_when_its_delay_ends(spark, small_dir, deliveries, split, scratch):
    t = Tables(spark, small_dir)
    delays = {r.type: r.interval_minutes for r in t.reminder_intervals.collect()}
    known: dict = defaultdict(dict)
    for *key, event, received in in_micros(streamed_events(deliveries), *S.REMINDER_KEY, "received_at").collect():
        events = known[tuple(key)]
        events[event] = min(received, events.get(event, received))
    last = in_micros(deliveries, "received_at").agg(F.max("received_at")).first()[0]
    ledger = {tuple(r) for r in in_micros(t.reminder_ledger).collect()}
    expected = []
    for key, events in known.items():
        for event, received in events.items():
            moment = max(received, event + max(delays.get(key[0], 60), 0) * MINUTE)
            newer = any(e > event and k <= moment for e, k in events.items())
            if not newer and moment <= last and (*key, event) not in ledger:
                expected.append((*key, event, moment))
    assert len(expected) > 20
    assert rows_of(Q.reminder_timers(spark, small_dir)) == sorted(expected, key=str)

    wh = Warehouse(spark, scratch, {LEDGER: [t.path("reminder_ledger")]})
    late(split, spark, lambda stream: run_reminder_timers(wh, stream, t.reminder_intervals, f"{scratch}/checkpoint"))
    assert rows_of(wh.read(SENT_TIMES)) == sorted(expected, key=str)
    assert wh.read(OUTBOX).count() == len(expected) == wh.read(LEDGER).count() - t.reminder_ledger.count()


def test_closures_meet_likely_events_in_either_order(spark, mid_dir, scratch):
    wide = Tables(spark, mid_dir).stream_batches
    receipts = defaultdict(lambda: (defaultdict(list), []))
    columns = ["case_id", "client_id", "attorney_email", "source_system", "status", "event_timestamp", "received_at"]
    for *key, source, status, event, received in in_micros(streamed_events(wide), *columns).collect():
        closures, likely = receipts[tuple(key)]
        if (source, status) == ("mongo", "Service Closure"):
            closures[event].append(received)
        if (source, status) == ("salesforce", "Likely to Repeat"):
            likely.append(received)
    expected = []
    for key, (closures, likely) in receipts.items():
        for event, received in closures.items():
            met = [max(a, b) for a in received for b in likely if abs(a - b) <= 30 * DAY]
            expected += [(*key, event, min(met))] if met else []
    assert rows_of(Q.stream_repeat_signals(spark, mid_dir)) == sorted(expected, key=str)


def made_up_delivery(number: int, day: float, source: str, status: str, closed: int = 1) -> tuple:
    """A delivery with one record; its payload is made up for the test."""
    when = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)
    payload = {"source": source, "type": "t", "event_timestamp": f"2025-01-01 00:00:0{closed}", "case_id": "C"}
    payload |= {"client_id": "K", "attorney_email": "e", "status": status}
    if source == "salesforce":
        payload = {**payload, "timestamp": payload["event_timestamp"], "attributes": {"status": status}}
    data = base64.b64encode(json.dumps(payload).encode()).decode()
    return number, "shard", when, [(None, None, ("p", f"{source}{status}{closed}", data, None))]


def test_signals_and_single_deliveries_over_time(spark, scratch):
    closed = lambda n, day, which=1: made_up_delivery(n, day, "mongo", "Service Closure", which)
    likely = lambda n, day: made_up_delivery(n, day, "salesforce", "Likely to Repeat")
    steps = [closed(1, 0), likely(2, 30), closed(3, 60, 2), closed(4, 60.5, 2), closed(5, 61, 3), closed(6, 61.1, 3), likely(7, 91.05), closed(8, 92)]
    os.makedirs(f"{scratch}/in")
    wh = Warehouse(spark, scratch)
    for i, row in enumerate(steps):
        spark.createDataFrame([row], S.STREAM_BATCH_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        if i in (3, len(steps) - 1):
            run_repeat_signals(wh, read_deliveries(spark, f"{scratch}/in", "*"), f"{scratch}/signals-checkpoint")
            passed = run_unique_deliveries(read_deliveries(spark, f"{scratch}/in", "*"), f"{scratch}/out", f"{scratch}/checkpoint")
    start = 1_735_689_600 * 10**6
    found = [(r.closed_at - start, (r.signalled_at - start) / DAY) for r in in_micros(wh.read(SIGNALS)).collect()]
    assert sorted(found) == [(10**6, 30.0), (2 * 10**6, 60.0), (3 * 10**6, 91.05)]
    assert sorted(r.batch_id for r in passed.collect()) == [1, 2, 3, 5, 7, 8]


def test_records_pass_again_only_after_a_day(spark, mid_dir):
    deliveries = Tables(spark, mid_dir).stream_batches
    rows = in_micros(stream_records(deliveries), "received_at", "batch_id", "position", "sequence_number").collect()
    passed: dict = {}
    expected = []
    for received, batch, position, number in sorted(rows, key=lambda r: r[:3]):
        before = passed.get(number)
        if number is None or not before or (before[1] != batch and received - before[0] > DAY):
            passed[number] = (received, batch)
            expected.append((batch, position))
    assert 0 < len(expected) < len(rows)
    found = Q.stream_unique_deliveries(spark, mid_dir)
    records = stream_records(deliveries).drop("received_at")
    passing = spark.createDataFrame(expected, "batch_id long, position int")
    assert rows_of(found) == rows_of(records.join(passing, ["batch_id", "position"]).select(found.columns))


def remembered(spark, checkpoint) -> list[dict[tuple, tuple]]:
    """The memory by key after each of the micro-batches whose memory is still stored."""
    folders = sorted(name for name in os.listdir(f"{checkpoint}/memory") if name.startswith("batch="))
    rows = [spark.read.parquet(f"{checkpoint}/memory/{name}").where("memory is not null").drop("output").collect() for name in folders]
    return [{tuple(r)[:-1]: tuple(r.memory) for r in batch} for batch in rows]


def test_each_payload_is_parsed_once(deliveries):
    plan = streamed_events(deliveries)._jdf.queryExecution().optimizedPlan().toString()
    steps = [line for line in plan.splitlines() if "parseJson" in line]
    assert len(steps) == 1
    assert "schemaOfVariant(_v" not in plan  # naming the types of all fields takes longer than parsing them


def test_records_are_forgotten_after_a_day(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i, day in enumerate([0, 0.5, 3, 3.5]):
        row = made_up_delivery(i, day, "mongo", "Open", i)
        spark.createDataFrame([row], S.STREAM_BATCH_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        run_unique_deliveries(read_deliveries(spark, f"{scratch}/in", "*"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert [sorted(k for (k,) in batch) for batch in remembered(spark, f"{scratch}/checkpoint")][-1] == ["=mongoOpen2", "=mongoOpen3"]


def test_only_the_newest_memory_of_a_run_is_kept(spark, scratch):
    os.makedirs(f"{scratch}/in")
    for i in range(4):
        row = made_up_delivery(i, i, "mongo", "Open", i)
        spark.createDataFrame([row], S.STREAM_BATCH_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    stream = read_deliveries(spark, f"{scratch}/in", "*", 1)
    run_reminder_timers(Warehouse(spark, scratch), stream, spark.createDataFrame([], S.INTERVALS_SCHEMA), f"{scratch}/checkpoint")
    kept = remembered(spark, f"{scratch}/checkpoint")
    assert [len(batch) for batch in kept] == [1, 1]
    assert list(kept[-1]) == [("t", "C", "K", "e")]
