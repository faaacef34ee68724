"""Activity summaries against exact counts, and bursts for any split into micro-batches."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from docketflow.operators.activity import active_cases, daily_summaries, merge_summaries, next_times, reminder_responses
from docketflow.sources.tables import Tables
from docketflow.streaming.latest import read_event_stream
from docketflow.streaming.sessions import WHOLE_EVERY, add_events, read_bursts, run_activity_sessions
from tests.util import at, events, plan_of


def test_periods_from_daily_summaries_match_exact_counts(spark, mid_dir):
    history = Tables(spark, mid_dir).case_events.select("type", "case_id", "event_timestamp").cache()
    first, late = history.where("case_id < 'CASE-000000300'"), history.where("case_id >= 'CASE-000000300'")
    summaries = merge_summaries(daily_summaries(first).unionByName(daily_summaries(late)))
    rows = active_cases(summaries).collect()
    cases, count = defaultdict(set), defaultdict(int)
    for r in history.select("type", "case_id", F.to_date("event_timestamp").alias("day")).collect():
        cases[r.type, r.day].add(r.case_id)
        count[r.type, r.day] += 1
    assert {(r.type, r.event_date): r.events for r in rows} == count
    for r in rows:
        for days, got in ((1, r.cases_1d), (7, r.cases_7d), (30, r.cases_30d)):
            exact = len(set().union(*(cases.get((r.type, r.event_date - timedelta(n)), ()) for n in range(days))))
            assert got == exact if exact <= 4096 else abs(got - exact) <= 0.07 * exact


def bursts_of(df):
    return sorted((r.case_id, r.started_at, r.ended_at, r.events) for r in df.collect())


def test_a_late_event_joins_two_bursts(spark, scratch):
    day = lambda *times: events(spark, [{"event_timestamp": t} for t in times])
    add_events(day("2025-01-01 10:00:00", "2025-01-02 10:00:00", "2025-01-02 10:00:00"), scratch, 0)
    assert [b[3] for b in bursts_of(read_bursts(spark, scratch))] == [1, 2]
    for _ in range(2):  # a batch that is run again changes nothing
        add_events(day("2025-01-02 09:59:59"), scratch, 1)
        assert [b[3] for b in bursts_of(read_bursts(spark, scratch))] == [4]
    add_events(events(spark, [{"event_timestamp": "2025-01-05 00:00:00", "case_id": "CASE-2"}]), scratch, WHOLE_EVERY)
    assert [(b[0], b[3]) for b in bursts_of(read_bursts(spark, scratch))] == [("CASE-1", 4), ("CASE-2", 1)]


def test_bursts_do_not_depend_on_the_split(spark, odd_dir, scratch):
    history = Tables(spark, odd_dir).case_events.cache()
    history.repartition(5, "event_timestamp").write.parquet(f"{scratch}/events")
    stream = lambda pattern: read_event_stream(spark, f"{scratch}/events", pattern, max_files_per_trigger=2)
    split = lambda pattern: run_activity_sessions(stream(pattern), f"{scratch}/split", f"{scratch}/checkpoint")
    split("part-0000[01]*.parquet")
    add_events(history, f"{scratch}/whole", 0)
    assert bursts_of(split("part-*.parquet")) == bursts_of(read_bursts(spark, f"{scratch}/whole"))


def test_what_follows_a_reminder_comes_strictly_later(spark):
    key = ("intake", "CASE-1", "CLIENT-1", "a@example.com", at("2025-01-01 00:00:00"))
    attempts = spark.createDataFrame(
        [(*key, at("2025-01-01 10:00:00"), False), (*key, at("2025-01-01 10:05:00"), True), (*key, at("2025-01-01 11:00:00"), True)],
        "type string, case_id string, client_id string, attorney_email string, event_timestamp timestamp, attempted_at timestamp, ok boolean",
    )
    bought = spark.createDataFrame([("CLIENT-1", at("2025-01-01 10:05:00.000001")), ("CLIENT-1", None)], "client_id string, purchased_at timestamp")
    history = events(spark, [{"event_timestamp": t} for t in ("2025-01-01 10:05:00", "2025-01-03 08:00:00", "2025-01-04 08:00:00")])
    row = reminder_responses(attempts, history, bought).select(
        *(F.date_format(c, "dd HH:mm:ss.SSSSSS").alias(c) for c in ("sent_at", "next_event_at", "next_purchase_at"))
    )
    assert [tuple(r) for r in row.collect()] == [("01 10:05:00.000000", "03 08:00:00.000000", "01 10:05:00.000001")]


def test_next_times_match_a_search_through_all_points(spark):
    rng = random.Random(5)
    start = at("2025-01-01 00:00:00")
    some_time = lambda: rng.choice([None, start + timedelta(hours=rng.choice([1, 30, 400]) * rng.randrange(20))])
    some_key = lambda: (rng.choice(["CASE-1", "CASE-2", None]), rng.choice(["CLIENT-1", None]))
    asked = [(*some_key(), some_time(), n) for n in range(150)]
    points = [(*some_key(), some_time()) for _ in range(60)]
    keys = "case_id string, client_id string"
    questions = spark.createDataFrame(asked + asked[:20], f"{keys}, sent_at timestamp, n int")
    found = next_times(questions, spark.createDataFrame(points + points, f"{keys}, seen_at timestamp"), ["case_id", "client_id"], "sent_at", "seen_at", "next_at")
    assert found.columns == [*questions.columns, "next_at"]

    def answer(case, client, time, n):
        if None in (case, client, time):
            return n, None
        later = [p for c, k, p in points if (c, k) == (case, client) and p and p > time]
        return n, min(later).timestamp() if later else None

    got = [tuple(r) for r in found.select("n", F.unix_seconds("next_at")).collect()]
    assert sorted(got, key=str) == sorted((answer(*a) for a in asked + asked[:20]), key=str)


def test_next_times_need_no_join(spark):
    asked = spark.createDataFrame([("CLIENT-1", at("2025-01-01 10:00:00"))], "client_id string, sent_at timestamp")
    bought = spark.createDataFrame([("CLIENT-1", at("2025-01-02 10:00:00"))], "client_id string, purchased_at timestamp")
    plan = plan_of(next_times(asked, bought, ["client_id"], "sent_at", "purchased_at", "next_at"))
    assert "Join" not in plan
    # Distinct points, days, clients, and the moments of each day.
    assert plan.count("Exchange hashpartitioning") == 4
