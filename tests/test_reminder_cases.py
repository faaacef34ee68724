"""Boundary cases of latest state and reminder selection."""

from __future__ import annotations

from docketflow import schema as S
from docketflow.functions.messages import minutes_text
from docketflow.operators import reminders as R
from docketflow.operators.audit import follow_up_audit
from docketflow.operators.state import dedup_versions, latest_state
from tests.util import at, events, intervals, ledger, plan_of, seconds


def test_time_and_attributes_come_from_different_rows(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 11:00:00", "status": "A", "version": 1},
            {"event_timestamp": "2025-01-01 10:00:00", "status": "B", "version": 2},
        ],
    )
    row = latest_state(ev).collect()[0]
    assert row.status == "B"
    assert seconds(latest_state(ev), "event_timestamp") == [int(at("2025-01-01 11:00:00").timestamp())]


def test_equal_versions_take_the_later_row(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00", "status": "early", "version": 5},
            {"event_timestamp": "2025-01-01 11:00:00", "status": "late", "version": 5},
        ],
    )
    assert latest_state(ev).collect()[0].status == "late"


def test_latest_state_ignores_order_and_repeats(spark):
    rows = [
        {"event_timestamp": "2025-01-01 10:00:00", "status": "x", "version": 3},
        {"event_timestamp": "2025-01-01 12:00:00", "status": "y", "version": 1, "source_system": "salesforce"},
        {"event_timestamp": "2025-01-01 09:00:00", "status": "z", "version": 3, "case_last_action": "zz"},
    ]
    once = sorted(map(tuple, latest_state(events(spark, rows)).collect()))
    twice = sorted(map(tuple, latest_state(events(spark, list(reversed(rows)) * 2)).collect()))
    assert once == twice


def test_dedup_versions_is_idempotent(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00", "version": 1},
            {"event_timestamp": "2025-01-01 11:00:00", "version": 2, "source_system": "salesforce"},
            {"event_timestamp": "2025-01-01 12:00:00", "version": 2},
        ],
    )
    first = dedup_versions(ev)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, dedup_versions(first).collect()))
    assert first.count() == 2


def _due(spark, ev_rows, ledger_rows, as_of, settings=()):
    return R.due_reminders(events(spark, ev_rows), ledger(spark, ledger_rows), intervals(spark, settings), at(as_of))


def test_due_boundary_is_inclusive(spark):
    ev = [{"event_timestamp": "2025-01-01 10:00:00"}]
    assert _due(spark, ev, [], "2025-01-01 10:59:59").count() == 0
    assert _due(spark, ev, [], "2025-01-01 11:00:00").count() == 1


def test_future_event_is_never_due(spark):
    ev = [{"event_timestamp": "2025-01-01 08:00:00"}, {"event_timestamp": "2025-01-01 13:00:00"}]
    assert _due(spark, ev, [], "2025-01-01 12:00:00").count() == 0


def test_new_activity_allows_another_reminder(spark):
    ev = [{"event_timestamp": "2025-01-01 10:00:00"}, {"event_timestamp": "2025-01-01 12:00:00"}]
    led = [{"event_timestamp": "2025-01-01 10:00:00"}]
    assert _due(spark, ev, led, "2025-01-01 13:00:00").count() == 1


def test_late_older_event_changes_nothing(spark):
    ev = [{"event_timestamp": "2025-01-01 10:00:00"}, {"event_timestamp": "2025-01-01 09:00:00"}]
    led = [{"event_timestamp": "2025-01-01 10:00:00"}]
    assert _due(spark, ev, led, "2025-01-01 13:00:00").count() == 0


def test_ledger_row_of_one_case_does_not_hide_another(spark):
    ev = [
        {"event_timestamp": "2025-01-01 10:00:00", "case_id": "CASE-1"},
        {"event_timestamp": "2025-01-01 10:00:00", "case_id": "CASE-2"},
    ]
    led = [{"event_timestamp": "2025-01-01 10:00:00", "case_id": "CASE-1"}]
    rows = _due(spark, ev, led, "2025-01-01 13:00:00").collect()
    assert [r.case_id for r in rows] == ["CASE-2"]


def test_reassigned_case_reminds_both_attorneys(spark):
    ev = [
        {"event_timestamp": "2025-01-01 10:00:00", "attorney_email": "first@example.com"},
        {"event_timestamp": "2025-01-01 10:30:00", "attorney_email": "second@example.com"},
    ]
    assert _due(spark, ev, [], "2025-01-01 13:00:00").count() == 2


def test_keys_compare_exactly(spark):
    # Made-up addresses differing only by case and a trailing space.
    ev = [
        {"event_timestamp": "2025-01-01 10:00:00", "attorney_email": "o'neil@example.com"},
        {"event_timestamp": "2025-01-01 10:00:00", "attorney_email": "O'Neil@example.com "},
    ]
    led = [{"event_timestamp": "2025-01-01 10:00:00", "attorney_email": "o'neil@example.com"}]
    rows = _due(spark, ev, led, "2025-01-01 13:00:00").collect()
    assert [r.recipient for r in rows] == ["O'Neil@example.com "]


def test_type_delay_and_default(spark):
    ev = [
        {"event_timestamp": "2025-01-01 10:00:00", "type": "intake"},
        {"event_timestamp": "2025-01-01 10:00:00", "type": "payment"},
    ]
    rows = _due(spark, ev, [], "2025-01-01 10:45:00", settings=[("intake", 30), ("payment", 10080)]).collect()
    assert [r.type for r in rows] == ["intake"]
    rows = _due(spark, ev, [], "2025-01-01 11:00:00", settings=[("intake", 30)]).collect()
    assert sorted(r.type for r in rows) == ["intake", "payment"]


def test_message_text_and_rounding(spark):
    ev = [{"event_timestamp": "2025-01-01 10:00:00", "case_id": "C-9", "client_id": "K-3"}]
    row = _due(spark, ev, [], "2025-01-01 11:00:15").collect()[0]
    assert row.body == "[REMINDER] Case: C-9 for client K-3 → Send to a@example.com (last update 60.3 mins ago)"
    assert (row.sender, row.subject, row.recipient) == ("noreply@example.com", "Follow-up Reminder", "a@example.com")
    df = spark.createDataFrame([(3615,), (3597,), (0,), (59,)], "age long")
    assert [r[0] for r in df.select(minutes_text(df.age)).collect()] == ["60.3", "60.0", "0.0", "1.0"]


def test_repeat_signal_needs_closure_and_winning_crm_status(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00", "status": "Service Closure", "type": "a"},
            {"event_timestamp": "2025-01-01 09:00:00", "source_system": "salesforce", "status": "Likely to Repeat",
             "version": 9, "type": "b"},
            {"event_timestamp": "2025-01-01 11:00:00", "source_system": "salesforce", "status": "Open", "version": 2,
             "type": "b"},
            {"event_timestamp": "2025-01-01 10:00:00", "status": "Service Closure", "case_id": "CASE-2"},
            {"event_timestamp": "2025-01-01 11:00:00", "source_system": "salesforce", "status": "Open", "version": 9,
             "case_id": "CASE-2"},
        ],
    )
    assert [r.case_id for r in R.repeat_signals(ev).collect()] == ["CASE-1"]


def test_recurring_reminder_counts_full_delays(spark):
    ev = [{"event_timestamp": "2025-01-01 10:00:00"}]
    led = [{"event_timestamp": "2025-01-01 10:00:00"}]
    rows = R.recurring_reminders(
        events(spark, ev), ledger(spark, led), intervals(spark), at("2025-01-01 12:30:00")
    ).collect()
    assert [r.occurrence for r in rows] == [2]
    none = R.recurring_reminders(events(spark, ev), ledger(spark, led), intervals(spark), at("2025-01-01 11:30:00"))
    assert none.count() == 0


def test_purchase_after_event_suppresses(spark):
    ev = events(
        spark,
        [
            {"event_timestamp": "2025-01-01 10:00:00", "type": "client call"},
            {"event_timestamp": "2025-01-01 12:00:00", "type": "payment", "case_id": "CASE-7"},
            {"event_timestamp": "2025-01-01 10:00:00", "type": "client call", "client_id": "CLIENT-2"},
        ],
    )
    rows = R.purchase_suppressions(ev).collect()
    assert [(r.type, r.client_id) for r in rows] == [("client call", "CLIENT-1")]


def audit(spark, history, attempts=(), recorded=()):
    """The audit at noon; ``attempts`` holds (case, event time, attempt time, whether it succeeded)."""
    sent = [(n, "attorney actions", case, "CLIENT-1", "a@example.com", at(time), "a@example.com", at(tried), ok, None)
            for n, (case, time, tried, ok) in enumerate(attempts)]
    sent = spark.createDataFrame(sent, S.SEND_ATTEMPTS_SCHEMA)
    return follow_up_audit(events(spark, history), intervals(spark), ledger(spark, list(recorded)), sent, at("2025-01-01 12:00:00"))


def test_audit_tells_what_became_of_each_expected_reminder(spark):
    time = "2025-01-01 08:00:00"
    history = [{"event_timestamp": time, "case_id": case} for case in ("early", "in time", "late", "failed", "recorded", None)]
    history += [{"event_timestamp": "2025-01-01 08:30:00", "case_id": "late"}, {"event_timestamp": "2025-01-01 11:30:00", "case_id": "not due"}]
    attempts = [
        ("early", time, "2025-01-01 08:59:59", True),
        ("in time", time, "2025-01-01 09:05:00", True),
        ("in time", time, "2025-01-01 09:06:00", True),
        ("late", "2025-01-01 08:30:00", "2025-01-01 09:35:01", True),
        ("failed", time, "2025-01-01 09:00:00", False),
        ("failed", time, "2025-01-01 12:00:01", True),
        ("no event", time, "2025-01-01 09:00:00", True),
        (None, time, "2025-01-01 09:00:00", True),
    ]
    recorded = [{"event_timestamp": time, "case_id": case} for case in ("recorded", "early", "no event", None)]
    rows = audit(spark, history + history, attempts + attempts, recorded + recorded).select("case_id", "outcome").collect()
    # A key with a null matches no send.
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("early", "early"), ("in time", "on_time"), ("late", "late"), ("failed", "missing"), ("recorded", "recorded"), (None, "missing")], key=str
    )


def test_audit_groups_events_and_sends_together(spark):
    plan = plan_of(audit(spark, [{"event_timestamp": "2025-01-01 08:00:00"}]))
    # Reminder keys with their sends, and two for the neighbouring times.
    assert plan.count("Exchange hashpartitioning") == 3
