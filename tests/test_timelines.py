"""Timelines against brute-force versions on small generated data."""

from __future__ import annotations

import random
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.history import assignment_periods, status_at_send
from docketflow.operators.timeline import case_activity_gaps, case_status_transitions, neighbour_times, reminder_replay
from tests.util import at, events, intervals, ledger, plan_of


def test_neighbour_times_match_a_sorted_scan_with_a_hot_key(spark):
    rng = random.Random(7)
    base = int(at("2025-01-01 00:00:00").timestamp())
    points = set()
    for _ in range(3000):
        points.add(("hot", base + rng.randrange(0, 10_000_000)))
    for k in range(200):
        for _ in range(rng.randrange(1, 6)):
            points.add((f"k{k}", base + rng.randrange(0, 10_000_000)))
    pdf = pd.DataFrame(sorted(points), columns=["key", "t"])
    df = spark.createDataFrame(pdf).select("key", F.timestamp_seconds("t").alias("ts"))
    got = (
        neighbour_times(df, ["key"], "ts", slice_seconds=86_400)
        .select("key", F.unix_seconds("ts").alias("t"), F.unix_seconds("prev_time").alias("p"),
                F.unix_seconds("next_time").alias("n"))
        .toPandas()
        .sort_values(["key", "t"])
        .reset_index(drop=True)
    )
    expected = pdf.sort_values(["key", "t"]).reset_index(drop=True)
    expected["p"] = expected.groupby("key")["t"].shift(1)
    expected["n"] = expected.groupby("key")["t"].shift(-1)
    assert len(got) == len(expected)
    for col in ["p", "n"]:
        assert (got[col].fillna(-1).astype("int64") == expected[col].fillna(-1).astype("int64")).all()


def test_case_gaps_group_by_case_only(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00"},
            {"event_timestamp": "2025-01-01 10:00:00", "attorney_email": "b@example.com"},
            {"event_timestamp": "2025-01-01 10:05:00", "type": "payment", "client_id": "CLIENT-9"},
            {"event_timestamp": "2025-01-01 09:00:00", "case_id": "CASE-2"},
        ],
    )
    rows = sorted((r.case_id, r.events, r.gap_seconds) for r in case_activity_gaps(ev).collect())
    assert rows == [("CASE-1", 1, 300), ("CASE-1", 2, None), ("CASE-2", 1, None)]


def _simulate(ev_rows, ledger_keys, delays, start, end, step):
    sent = []
    done = set(ledger_keys)
    t = start
    while t <= end:
        latest = {}
        for key, ts in ev_rows:
            if ts <= t and (key not in latest or ts > latest[key]):
                latest[key] = ts
        for key, ts in latest.items():
            delay = delays.get(key[0], 60)
            if (key, ts) not in done and (t - ts).total_seconds() >= delay * 60:
                done.add((key, ts))
                sent.append((key, ts, t))
        t += step
    return sorted(sent)


def test_replay_matches_running_every_tick(spark):
    rng = random.Random(11)
    start = at("2025-01-01 00:00:00")
    end = at("2025-01-01 12:00:00")
    keys = [(typ, f"CASE-{c}", "CLIENT-1", "a@example.com") for typ in ("intake", "payment", "other") for c in range(4)]
    ev_rows = []
    for key in keys:
        for _ in range(rng.randrange(1, 6)):
            ev_rows.append((key, start + timedelta(seconds=rng.randrange(-7200, 14 * 3600))))
    delays = {"intake": 30, "payment": 240}
    ledger_rows = [ev_rows[0], ev_rows[3]]
    expected = _simulate(ev_rows, ledger_rows, delays, start, end, timedelta(minutes=5))

    def fmt(ts):
        return ts.strftime("%Y-%m-%d %H:%M:%S")

    ev = events(spark, [dict(zip(S.BUSINESS_KEY, k), event_timestamp=fmt(ts)) for k, ts in ev_rows])
    led = ledger(spark, [dict(zip(S.BUSINESS_KEY, k), event_timestamp=fmt(ts)) for k, ts in ledger_rows])
    out = reminder_replay(ev, led, intervals(spark, list(delays.items())), start, end)
    got = sorted(
        (tuple(r[c] for c in S.BUSINESS_KEY), r.e, r.s)
        for r in out.select(*S.BUSINESS_KEY, F.unix_seconds("event_timestamp").alias("e"),
                            F.unix_seconds("sent_at").alias("s")).collect()
    )
    want = sorted((k, int(ts.timestamp()), int(t.timestamp())) for k, ts, t in expected)
    assert got == want
    assert len(want) > 5


def test_carried_values_match_a_sorted_scan_with_a_hot_key(spark):
    rng = random.Random(11)
    base = int(at("2025-01-01 00:00:00").timestamp())
    statuses = ["Open", "Closed", None, "Likely to Repeat"]
    points = {}
    for _ in range(2000):
        points[("hot", base + rng.randrange(0, 2_000_000))] = rng.choice(statuses)
    for k in range(100):
        for _ in range(rng.randrange(1, 5)):
            points[(f"k{k}", base + rng.randrange(0, 2_000_000))] = rng.choice(statuses)
    pdf = pd.DataFrame([(k, t, s) for (k, t), s in sorted(points.items())], columns=["key", "t", "status"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).select(
        "key", F.timestamp_seconds("t").alias("ts"), "status"
    )
    got = (
        neighbour_times(df, ["key"], "ts", slice_seconds=3_600, carry=["status"])
        .select("key", F.unix_seconds("ts").alias("t"), "prev_status", "next_status",
                F.unix_seconds("prev_time").alias("p"))
        .toPandas()
        .sort_values(["key", "t"])
        .reset_index(drop=True)
    )
    expected = pdf.sort_values(["key", "t"]).reset_index(drop=True)
    expected["prev_status"] = expected.groupby("key")["status"].shift(1)
    expected["next_status"] = expected.groupby("key")["status"].shift(-1)
    expected["p"] = expected.groupby("key")["t"].shift(1)
    assert len(got) == len(expected)
    assert list(got["prev_status"].fillna("-")) == list(expected["prev_status"].fillna("-"))
    assert list(got["next_status"].fillna("-")) == list(expected["next_status"].fillna("-"))
    assert (got["p"].fillna(-1).astype("int64") == expected["p"].fillna(-1).astype("int64")).all()


def test_status_transitions_skip_repeats_and_pick_the_winner_at_a_time(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00", "status": "Open", "version": 1},
            {"event_timestamp": "2025-01-01 11:00:00", "status": "Open", "version": 2},
            {"event_timestamp": "2025-01-01 12:00:00", "status": "Closed", "version": 1},
            {"event_timestamp": "2025-01-01 12:00:00", "status": "Reopened", "version": 5},
            {"event_timestamp": "2025-01-01 13:00:00", "status": None, "version": 6},
            {"event_timestamp": "2025-01-01 09:00:00", "case_id": "CASE-2", "status": "Open"},
        ],
    )
    rows = sorted(
        (r.case_id, r.changed_at.hour, r.from_status, r.to_status, r.previous_at.hour)
        for r in case_status_transitions(ev).collect()
    )
    assert rows == [("CASE-1", 12, "Open", "Reopened", 11), ("CASE-1", 13, "Reopened", None, 12)]


def test_dense_slices_match_a_sorted_scan(spark):
    rng = random.Random(5)
    base = int(at("2025-01-01 00:00:00").timestamp()) * 1_000_000
    points = {}
    # One key packs thousands of points into a few seconds of one hour,
    # with many points per second; others are sparse or only a little dense.
    for _ in range(4000):
        points[("dense", base + rng.randrange(0, 20_000_000))] = rng.choice(["Open", "Closed", None])
    for _ in range(300):
        points[("dense", base + rng.randrange(-50 * 3_600_000_000, 50 * 3_600_000_000))] = "Open"
    for k in range(60):
        for _ in range(rng.randrange(1, 40)):
            points[(f"k{k}", base + rng.randrange(0, 7_200_000_000))] = rng.choice(["Open", None])
    pdf = pd.DataFrame([(k, t, s) for (k, t), s in sorted(points.items())], columns=["key", "t", "status"])
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None)).select(
        "key", F.timestamp_micros("t").alias("ts"), "status"
    )
    got = (
        neighbour_times(df, ["key"], "ts", slice_seconds=3_600, carry=["status"])
        .select("key", F.unix_micros("ts").alias("t"), "prev_status", "next_status",
                F.unix_micros("prev_time").alias("p"), F.unix_micros("next_time").alias("n"))
        .toPandas()
        .sort_values(["key", "t"])
        .reset_index(drop=True)
    )
    expected = pdf.sort_values(["key", "t"]).reset_index(drop=True)
    by_key = expected.groupby("key")
    expected["prev_status"] = by_key["status"].shift(1)
    expected["next_status"] = by_key["status"].shift(-1)
    expected["p"] = by_key["t"].shift(1)
    expected["n"] = by_key["t"].shift(-1)
    assert len(got) == len(expected)
    assert list(got["t"]) == list(expected["t"])
    for col in ("p", "n"):
        assert (got[col].fillna(-1).astype("int64") == expected[col].fillna(-1).astype("int64")).all()
    for col in ("prev_status", "next_status"):
        assert list(got[col].fillna("-")) == list(expected[col].fillna("-"))


def test_a_busy_day_is_not_paired_with_its_attempts(spark):
    """20,000 events and as many attempts of one case within a day would make 200 million pairs."""
    start, count = 1_740_787_200, 20_000
    moments = spark.range(count).withColumn("event_timestamp", F.timestamp_seconds(F.lit(start) + F.col("id") * 4))
    plain = {c: F.lit("x") for c in ("case_id", "client_id", "source_system", "case_type", "case_last_action")}
    rows = moments.withColumns({**plain, "status": F.col("id").cast("string"), "confidence_score": F.lit(0.5), "version": F.lit(1)})
    later = F.timestamp_seconds(F.lit(start) + F.col("id") * 4 + F.col("id") % 4)
    attempts = spark.range(-1, count).select(
        F.col("id").alias("attempt_id"), F.lit("x").alias("case_id"), F.lit("x").alias("client_id"), later.alias("attempted_at"), F.lit(True).alias("ok")
    )
    found = status_at_send(attempts, rows)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    wrong = found.where(~F.col("status").eqNullSafe(F.when(F.col("attempt_id") >= 0, F.col("attempt_id").cast("string"))))
    assert (found.count(), wrong.count()) == (count + 1, 0)


def test_periods_match_a_sorted_scan(spark):
    rng = random.Random(11)
    start = at("2025-01-01 00:00:00")
    emails = ["a@example.com", " A@example.com ", "b@example.com", "c@example.com", None]
    rows = [
        {
            "case_id": rng.choice(["CASE-1", "CASE-2", "CASE-3", None]),
            "attorney_email": rng.choice(emails),
            "event_timestamp": start + timedelta(hours=rng.choice([3, 24, 200]) * rng.randrange(60)),
            "version": n,
        }
        for n in range(400)
    ]
    rows += rows[:50] + [{"case_id": "CASE-1", "event_timestamp": None}]
    expected = []
    for case in ("CASE-1", "CASE-2", "CASE-3"):
        before = None
        of_case = [r for r in rows if r["case_id"] == case and r["event_timestamp"]]
        for time in sorted({r["event_timestamp"] for r in of_case}):
            same = [r for r in of_case if r["event_timestamp"] == time]
            email = max(same, key=lambda r: r["version"])["attorney_email"]
            attorney = email and email.lower().strip(" ")
            # A moment without an address neither starts nor ends a period.
            if time == min(r["event_timestamp"] for r in of_case) or (attorney and before and attorney != before):
                if expected and expected[-1][0] == case:
                    expected[-1][3] = time.timestamp()
                expected.append([case, attorney, time.timestamp(), None, 0])
            expected[-1][4] += len(same)
            before = attorney
    got = assignment_periods(events(spark, rows)).select(
        "case_id", "attorney", F.unix_seconds("assigned_from"), F.unix_seconds("assigned_until"), "events"
    )
    assert sorted(map(list, got.collect()), key=lambda r: (r[0], r[2])) == expected


def test_periods_read_and_group_the_history_once(spark):
    plan = plan_of(assignment_periods(events(spark, [{"event_timestamp": "2025-01-01 10:00:00"}])))
    assert plan.count("Scan ExistingRDD") == 1
    # Event times, days, cases, and two for the neighbours of the periods.
    assert plan.count("Exchange hashpartitioning") == 5
