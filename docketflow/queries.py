"""Ready-to-run queries over a folder of the system's tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that write (appends,
rebuilds, streams) write under the session's checkpoint folder and return
what they wrote, read back.  Times are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.times import micros_of
from docketflow.operators import activity as AC
from docketflow.operators import audit as AU
from docketflow.operators import calibration as CA
from docketflow.operators import history as HI
from docketflow.operators import marks as M
from docketflow.operators import normalize as N
from docketflow.operators import overview as OV
from docketflow.operators import people as PE
from docketflow.operators import records as REC
from docketflow.operators import reminders as R
from docketflow.operators import reports as RP
from docketflow.operators import state as ST
from docketflow.operators import timeline as TL
from docketflow.operators import wrap as W
from docketflow.session import configure_session, new_work_dir, written
from docketflow.sources.tables import Tables

# The moment the packaged reminder queries are evaluated at.
AS_OF = datetime(2025, 8, 24, tzinfo=timezone.utc)
# "Now" for the future-dated record check.
PRESENT = datetime(2025, 9, 1, tzinfo=timezone.utc)
# The period the packaged schedule replay covers.
REPLAY_START = datetime(2025, 8, 1, tzinfo=timezone.utc)
REPLAY_END = datetime(2025, 8, 24, tzinfo=timezone.utc)

# The last event whose purchases of the 30 days after it are all known.
OUTCOMES_UNTIL = datetime(2025, 8, 1, tzinfo=timezone.utc)

# The moment the audit of reminders looks back from.
AUDITED_UNTIL = datetime(2025, 9, 10, tzinfo=timezone.utc)
# Tables that the service stores itself, and those of the source systems.
STORED_TABLES = (
    "landing_events",
    "case_events",
    "reminder_ledger",
    "send_attempts",
    "failed_payloads",
    "client_purchases",
    "case_notes",
)
SOURCE_TABLES = ("case_documents", "crm_records")
# Source systems to admit, and the client who asked for erasure.
NEW_SOURCES = ("hubspot", "zendesk")
ERASED_CLIENT = "CLIENT-000000042"


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure_session(spark)
    return Tables(spark, folder)


# --- latest state and reminders -------------------------------------------


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per business key."""
    return ST.latest_state(_tables(spark, folder).case_events)


def unsent_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-state rows not yet reminded for their current event time."""
    t = _tables(spark, folder)
    return R.unsent_candidates(ST.latest_state(t.case_events), t.reminder_ledger)


def attach_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-state rows with the delay of their event type."""
    t = _tables(spark, folder)
    return R.attach_intervals(ST.latest_state(t.case_events), t.reminder_intervals)


def filter_due(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-state rows quiet for at least their delay at the reporting moment."""
    t = _tables(spark, folder)
    return R.filter_due(R.attach_intervals(ST.latest_state(t.case_events), t.reminder_intervals), AS_OF)


def build_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Reminder e-mails for every due business key, without the ledger check."""
    t = _tables(spark, folder)
    return R.build_messages(R.due_candidates(t.case_events, t.reminder_intervals, AS_OF))


def due_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Reminder e-mails for due business keys not yet reminded."""
    t = _tables(spark, folder)
    return R.due_reminders(t.case_events, t.reminder_ledger, t.reminder_intervals, AS_OF)


def repeat_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Cases where a closure meets a likely-to-repeat CRM status."""
    return R.repeat_signals(_tables(spark, folder).case_events)


def repeat_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Due reminders of cases that carry the repeat signal."""
    t = _tables(spark, folder)
    return R.repeat_reminders(t.case_events, t.reminder_ledger, t.reminder_intervals, AS_OF)


def superseded_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Sent reminders whose key has had newer activity since."""
    t = _tables(spark, folder)
    return R.superseded_reminders(t.reminder_ledger, t.case_events)


def version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Storage keys where only the tie-break decides the winning row."""
    return ST.version_ties(_tables(spark, folder).case_events)


# --- marks, extracts and landing ------------------------------------------


def landing_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest landed time per known source."""
    return M.landing_marks(_tables(spark, folder).landing_events)


def event_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest canonical time per known source."""
    return M.event_marks(_tables(spark, folder).case_events)


def _landing_mark(t: Tables, source: str) -> int:
    return M.collect_marks(M.landing_marks(t.landing_events, [source]))[source]


def extract_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents strictly newer than the document source's landing mark."""
    t = _tables(spark, folder)
    return M.extract_documents(t.case_documents, _landing_mark(t, S.MONGO))


def extract_crm(spark: SparkSession, folder: str) -> DataFrame:
    """CRM records strictly newer than the CRM landing mark."""
    t = _tables(spark, folder)
    return M.extract_crm(t.crm_records, _landing_mark(t, S.SALESFORCE))


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows at or after each source's canonical mark."""
    t = _tables(spark, folder)
    return M.scan_landing(t.landing_events, M.collect_marks(M.event_marks(t.case_events)))


def project_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Flat CRM payload fields with the score defaulted."""
    return W.project_crm(_tables(spark, folder).crm_records)


def wrap_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every pulled record of both sources as a raw landing row."""
    t = _tables(spark, folder)
    return W.union_sources(W.wrap_documents(t.case_documents), W.wrap_crm(t.crm_records))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Wrapped incremental extracts of both sources, duplicates kept."""
    t = _tables(spark, folder)
    docs = M.extract_documents(t.case_documents, _landing_mark(t, S.MONGO))
    crm = M.extract_crm(t.crm_records, _landing_mark(t, S.SALESFORCE))
    return W.union_sources(W.wrap_documents(docs), W.wrap_crm(crm))


# --- mapping ----------------------------------------------------------------


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows for every mappable landing row."""
    return N.normalize_events(_tables(spark, folder).landing_events)


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows for landed document-store payloads."""
    return N.normalize_documents(_tables(spark, folder).landing_events)


def normalize_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows for landed CRM payloads."""
    return N.normalize_crm(_tables(spark, folder).landing_events)


def route_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows that cannot be mapped, with their first reason."""
    return N.route_failures(_tables(spark, folder).landing_events)


# --- jobs that write ----------------------------------------------------------


def _warehouse(spark: SparkSession, folder: str, job: str, **base: str):
    """A fresh warehouse whose tables start from the folder's tables."""
    from docketflow.sinks.warehouse import Warehouse

    t = Tables(spark, folder)
    return Warehouse(spark, new_work_dir(spark, job), {table: [t.path(name)] for table, name in base.items()})


def _ingest_warehouse(spark: SparkSession, folder: str, job: str, **more: str):
    """A warehouse with the folder's landing table, history and quarantine."""
    base = {"source_event": "landing_events", "attorney_events": "case_events", "dead_letters": "failed_payloads"}
    return _warehouse(spark, folder, job, **base, **more)


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the warehouse's tables and its latest-state view if absent.

    The landing table, the history, the ledger and the quarantine start
    from the folder's tables, so they exist already; the outbox and the send
    results are created empty.  Returns one row per table and view with
    whether this run created it, its column count and its row count.
    """
    from docketflow.sinks.warehouse import LATEST_VIEW

    _tables(spark, folder)
    wh = _warehouse(
        spark,
        folder,
        "create-tables",
        source_event="landing_events",
        attorney_events="case_events",
        attorney_reminder="reminder_ledger",
        dead_letters="failed_payloads",
    )
    made = wh.create_missing()
    if wh.register_views():
        made.append(LATEST_VIEW)
    return wh.describe(made)


def append_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the new records of both sources; returns the whole landing table."""
    from docketflow.plans.ingest import land_extracts
    from docketflow.sinks.warehouse import LANDING, new_load_id

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "append-landing", source_event="landing_events")
    land_extracts(wh, t.case_documents, t.crm_records, new_load_id("landing"))
    return wh.read(LANDING)


def append_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append the mapped scan of new landing rows; returns the rows added."""
    from docketflow.sinks.warehouse import EVENTS, LANDING, new_load_id

    _tables(spark, folder)
    wh = _warehouse(spark, folder, "append-events", source_event="landing_events", attorney_events="case_events")
    load = new_load_id("events")
    wh.append(N.normalize_events(wh.read_since(LANDING, wh.marks(EVENTS))), EVENTS, load)
    return wh.read_load(EVENTS, load)


def append_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Record every confirmed send in the ledger; returns the rows added."""
    from docketflow.plans.reminder_job import append_ledger as run
    from docketflow.sinks.warehouse import LEDGER

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "append-ledger", attorney_reminder="reminder_ledger")
    return wh.read_load(LEDGER, run(wh, t.send_attempts))


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unmappable landing rows not quarantined yet; returns them."""
    from docketflow.plans.ingest import dead_letter_rows, new_letters
    from docketflow.sinks.warehouse import DEAD_LETTERS, new_load_id

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "dead-letters", dead_letters="failed_payloads")
    load = new_load_id("letters")
    failures = N.route_failures(t.landing_events)
    wh.append(dead_letter_rows(new_letters(failures, wh.read(DEAD_LETTERS))), DEAD_LETTERS, load)
    return wh.read_load(DEAD_LETTERS, load).select("payload", "reason")


def transform_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Move new landing rows into the history; returns the rows appended."""
    from docketflow.plans.ingest import transform_increment as run
    from docketflow.sinks.warehouse import EVENTS

    _tables(spark, folder)
    wh = _ingest_warehouse(spark, folder, "transform")
    return wh.read_load(EVENTS, run(wh).load_id)


def batch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Pull, land and transform once; returns the canonical rows appended."""
    from docketflow.plans.ingest import batch_ingest as run
    from docketflow.sinks.warehouse import EVENTS

    t = _tables(spark, folder)
    wh = _ingest_warehouse(spark, folder, "batch-ingest")
    return wh.read_load(EVENTS, run(wh, t.case_documents, t.crm_records).load_id)


def rebuild_events(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole landing table into a fresh canonical table."""
    from docketflow.plans.ingest import rebuild_events as run

    t = _tables(spark, folder)
    events, _ = run(t.landing_events, new_work_dir(spark, "rebuild"))
    return events


def retry_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the quarantine; returns the letters that now map."""
    from docketflow.plans.ingest import retry_dead_letters as run

    _tables(spark, folder)
    return run(_warehouse(spark, folder, "retry", dead_letters="failed_payloads"))


def reminder_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the reminder job at the reporting moment without a mail sender;
    returns the ledger rows it added."""
    from docketflow.plans.reminder_job import reminder_run as run
    from docketflow.sinks.warehouse import LEDGER

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "reminders", attorney_events="case_events", attorney_reminder="reminder_ledger")
    return wh.read_load(LEDGER, run(wh, t.reminder_intervals, AS_OF))


def dispatch_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Write the due reminders to an outbox and send them with no mail sender
    configured (the outbox write is the delivery); one result per key."""
    from docketflow.plans.reminder_job import dispatch_outbox as send
    from docketflow.plans.reminder_job import with_idempotency_key
    from docketflow.sinks.warehouse import OUTBOX, new_load_id

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "outbox")
    load = new_load_id("outbox")
    due = R.due_reminders(t.case_events, t.reminder_ledger, t.reminder_intervals, AS_OF)
    wh.append(with_idempotency_key(due), OUTBOX, load)
    return send(wh.read_load(OUTBOX, load).drop("occurrence"))


def dispatch_outbox_with_sender(spark: SparkSession, folder: str) -> DataFrame:
    """A delivery drill: the reminder job and its retry against a mail service
    with known failures; one row per call."""
    from docketflow.plans.reminder_job import delivery_drill

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "drill", attorney_events="case_events", attorney_reminder="reminder_ledger")
    return delivery_drill(wh, t.reminder_intervals, AS_OF)


def suppressing_reminder_run(spark: SparkSession, folder: str) -> DataFrame:
    """The reminder job without clients who purchased since the event; every
    due reminder with the purchase that held it back."""
    from docketflow.plans.reminder_job import suppressing_reminder_run as run

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "suppressing", attorney_events="case_events", attorney_reminder="reminder_ledger")
    return run(wh, t.reminder_intervals, t.client_purchases, AS_OF)


def recurring_reminder_run(spark: SparkSession, folder: str) -> DataFrame:
    """Three daily runs that remind again after each further full delay; one
    row per message."""
    from docketflow.plans.reminder_job import recurring_reminder_run as run
    from docketflow.sinks.warehouse import write_snapshot

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "recurring", attorney_events="case_events", attorney_reminder="reminder_ledger")
    latest = write_snapshot(ST.latest_state(t.case_events).select(*S.REMINDER_KEY), f"{wh.root}/latest")
    days = [AS_OF + timedelta(days=d) for d in (1, 2, 3)]
    sent = [
        run(wh, t.reminder_intervals, day, latest=latest).withColumn("run_at", F.timestamp_micros(F.lit(micros_of(day))))
        for day in days
    ]
    return sent[0].unionByName(sent[1]).unionByName(sent[2]).select("run_at", *sent[0].columns[:-1])


def compact_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rewritten with each reminder key once."""
    from docketflow.plans.reminder_job import compact_ledger as run

    _tables(spark, folder)
    return run(_warehouse(spark, folder, "ledger", attorney_reminder="reminder_ledger"))


def dedup_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of the winning row per storage key, written as its own table."""
    from docketflow.sinks.warehouse import write_snapshot

    t = _tables(spark, folder)
    return write_snapshot(ST.dedup_versions(t.case_events), new_work_dir(spark, "versions"), S.STORAGE_KEY)


def backfill_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Bring in source records that arrived behind the landing mark; returns
    the rows added to the history."""
    from docketflow.plans.repair import backfill_late_records as run

    t = _tables(spark, folder)
    return run(_ingest_warehouse(spark, folder, "backfill"), t.case_documents, t.crm_records)


def onboard_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Map the landed payloads of two new source systems; returns the rows added."""
    from docketflow.plans.repair import onboard_sources as run

    _tables(spark, folder)
    return run(_ingest_warehouse(spark, folder, "onboard"), NEW_SOURCES)


def follow_up_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest, stream ingest and reminder run in one; returns the reminders sent."""
    from docketflow.plans.service import follow_up_cycle as run

    t = _tables(spark, folder)
    wh = _ingest_warehouse(spark, folder, "cycle", attorney_reminder="reminder_ledger")
    return run(
        wh, t.case_documents, t.crm_records, folder, t.reminder_intervals, PRESENT, pattern="stream_batches.parquet*"
    )


# --- reports ------------------------------------------------------------------


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical activity per UTC day, source and type."""
    return RP.daily_event_counts(_tables(spark, folder).case_events)


def dead_letter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine per failure reason and day."""
    return RP.dead_letter_summary(_tables(spark, folder).failed_payloads)


def mark_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the canonical history trails the landing table, per source."""
    t = _tables(spark, folder)
    return RP.mark_lag(t.landing_events, t.case_events)


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per source, day and mapping outcome."""
    return RP.ingest_quality_report(_tables(spark, folder).landing_events)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields each source sends in its payloads, and how often."""
    return RP.payload_field_profile(_tables(spark, folder).landing_events)


def unlanded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents behind the landing mark that never landed."""
    t = _tables(spark, folder)
    return RP.unlanded_documents(t.case_documents, t.landing_events)


def future_dated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Source records dated after the present."""
    t = _tables(spark, folder)
    return RP.future_dated_records(t.case_documents, t.crm_records, PRESENT)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream records delivered in more than one batch."""
    return RP.duplicate_deliveries(REC.stream_records(_tables(spark, folder).stream_batches))


def failed_sends_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Reminder keys whose every send failed and that are not in the ledger."""
    t = _tables(spark, folder)
    return RP.failed_sends_pending(t.send_attempts, t.reminder_ledger)


def send_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivery report of the mail sender."""
    return RP.send_outcomes(_tables(spark, folder).send_attempts)


def reminder_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate minutes from event to first delivered reminder, per type."""
    return RP.reminder_latency_quantiles(_tables(spark, folder).send_attempts)


def weekly_active_cases_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active cases per attorney and week."""
    return RP.weekly_active_cases_approx(_tables(spark, folder).case_events)


def attorney_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Per attorney: open keys, cases, reminders due now, oldest quiet key."""
    t = _tables(spark, folder)
    return RP.attorney_workload(t.case_events, t.reminder_ledger, t.reminder_intervals, AS_OF)


def reassigned_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases handled under more than one attorney e-mail."""
    return RP.reassigned_cases(_tables(spark, folder).case_events)


def attorney_directory(spark: SparkSession, folder: str) -> DataFrame:
    """CRM attorney ids with current e-mail, record count and last activity."""
    return RP.attorney_directory(_tables(spark, folder).crm_records)


def case_activity_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's activity times with the quiet gap before each."""
    return TL.case_activity_gaps(_tables(spark, folder).case_events)


def case_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a case's status between consecutive event times."""
    return TL.case_status_transitions(_tables(spark, folder).case_events)


def reminder_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The five-minute reminder schedule replayed over August 2025."""
    t = _tables(spark, folder)
    return TL.reminder_replay(t.case_events, t.reminder_ledger, t.reminder_intervals, REPLAY_START, REPLAY_END)


def status_at_send(spark: SparkSession, folder: str) -> DataFrame:
    """Each send attempt with the status that its case had at that moment."""
    t = _tables(spark, folder)
    return HI.status_at_send(t.send_attempts, t.case_events)


def reminder_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered reminder with the case's next event and the client's next purchase."""
    t = _tables(spark, folder)
    return AC.reminder_responses(t.send_attempts, t.case_events, t.client_purchases)


def case_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per case with its state, activity, reminders, purchases and notes, written as a table."""
    t = _tables(spark, folder)
    overview = OV.case_overview(t.case_events, t.reminder_ledger, t.send_attempts, t.client_purchases, t.case_notes)
    return written(overview, "case-overview")


def repeat_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a client buys again within 30 days, per confidence score."""
    t = _tables(spark, folder)
    return CA.calibrated(CA.purchase_outcomes(t.case_events, t.client_purchases, OUTCOMES_UNTIL))


def attorney_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of an attorney's e-mail with the person it belongs to."""
    t = _tables(spark, folder)
    return PE.attorney_identities(t.crm_records, t.case_events)


def activity_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cases per type in the day, week and month up to each date, from stored daily summaries."""
    path = new_work_dir(spark, "activity-summaries")
    AC.daily_summaries(_tables(spark, folder).case_events).write.parquet(path)
    return AC.active_cases(spark.read.parquet(path))


def assignment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Who was in charge of each case, as consecutive periods."""
    return HI.assignment_periods(_tables(spark, folder).case_events)


def quiet_time_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a case key is still quiet after so many hours, per event type."""
    return HI.quiet_time_curves(_tables(spark, folder).case_events, AS_OF + timedelta(days=1))


def source_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a source delivered less than half of what is usual."""
    return HI.source_silence(_tables(spark, folder).landing_events, PRESENT)


def follow_up_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected reminder: when it fell due, and whether it went out in time."""
    t = _tables(spark, folder)
    return AU.follow_up_audit(t.case_events, t.reminder_intervals, t.reminder_ledger, t.send_attempts, AUDITED_UNTIL)


def personal_data_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with e-mail addresses or phone numbers, per text column."""
    t = _tables(spark, folder)
    return AU.personal_data_inventory({name: getattr(t, name) for name in STORED_TABLES + SOURCE_TABLES})


# --- stream records -------------------------------------------------------------


def stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered stream record."""
    return REC.stream_records(_tables(spark, folder).stream_batches).drop("received_at")


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payload or failure reason of every stream record."""
    return REC.decode_records(REC.stream_records(_tables(spark, folder).stream_batches))


def land_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Landing rows of decodable stream records with a valid time."""
    return REC.land_payloads(REC.stream_records(_tables(spark, folder).stream_batches))


def _run_stream(spark: SparkSession, folder: str, job: str):
    from docketflow.sinks.warehouse import Warehouse
    from docketflow.streaming.ingest import run_stream_ingest

    configure_session(spark)
    root = new_work_dir(spark, job)
    wh = Warehouse(spark, f"{root}/tables")
    run_stream_ingest(spark, folder, wh, f"{root}/checkpoint", pattern="stream_batches.parquet*")
    return wh


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries through landing and mapping; returns the
    canonical rows the stream wrote."""
    from docketflow.sinks.warehouse import EVENTS

    return _run_stream(spark, folder, "stream-ingest").read(EVENTS).select(*S.EVENT_COLUMNS)


def stream_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the deliveries; returns every failed record with its reason."""
    from docketflow.sinks.warehouse import DEAD_LETTERS

    letters = _run_stream(spark, folder, "stream-failures").read(DEAD_LETTERS)
    return letters.select("batch_id", "position", "payload", "reason")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    from docketflow.streaming.ingest import read_deliveries

    configure_session(spark)
    return read_deliveries(spark, folder, "stream_batches.parquet*")


def reminder_timers(spark: SparkSession, folder: str) -> DataFrame:
    """Reminders sent from the stream at the moment their delays end, with their times."""
    from docketflow.sinks.warehouse import SENT_TIMES
    from docketflow.streaming.timers import run_reminder_timers

    wh = _warehouse(spark, folder, "timers", attorney_reminder="reminder_ledger")
    run_reminder_timers(wh, _deliveries(spark, folder), _tables(spark, folder).reminder_intervals, f"{wh.root}/checkpoint")
    return wh.read(SENT_TIMES)


def stream_repeat_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Closures that met a likely-to-repeat status in the stream, and when."""
    from docketflow.sinks.warehouse import SIGNALS
    from docketflow.streaming.signals import run_repeat_signals

    wh = _warehouse(spark, folder, "signals")
    run_repeat_signals(wh, _deliveries(spark, folder), f"{wh.root}/checkpoint")
    return wh.read(SIGNALS)


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each case's bursts of activity, kept current from a stream of its events."""
    from docketflow.streaming.latest import read_event_stream
    from docketflow.streaming.sessions import run_activity_sessions

    configure_session(spark)
    root = new_work_dir(spark, "activity-sessions")
    return run_activity_sessions(read_event_stream(spark, folder, "case_events.parquet*"), f"{root}/bursts", f"{root}/checkpoint")


def stream_unique_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every pushed record once, unless it comes again after a day."""
    from docketflow.streaming.signals import run_unique_deliveries

    root = new_work_dir(spark, "unique-deliveries")
    return run_unique_deliveries(_deliveries(spark, folder), f"{root}/records", f"{root}/checkpoint")


def upsert_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the canonical history into a latest-state table; returns it."""
    from docketflow.streaming.latest import read_latest_state_table, run_latest_state_upsert

    configure_session(spark)
    root = new_work_dir(spark, "latest-state")
    run_latest_state_upsert(spark, folder, f"{root}/table", f"{root}/checkpoint", pattern="case_events.parquet*")
    return read_latest_state_table(spark, f"{root}/table")


# --- follow-up policies and privacy ---------------------------------------------------


def purchase_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys whose client purchased after the key's latest event;
    their reminders are suppressed."""
    return R.purchase_suppressions(_tables(spark, folder).case_events)


def recurring_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Reminders due again each time another full delay passes without activity."""
    t = _tables(spark, folder)
    return R.recurring_reminders(t.case_events, t.reminder_ledger, t.reminder_intervals, AS_OF)


def mask_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Landed and canonical events with e-mails pseudonymised and notes masked.

    The key comes from the setting ``spark.docketflow.maskingKey``.  Without
    it, each run takes a new random key, so pseudonyms agree within a run only.
    """
    from secrets import token_hex

    from docketflow.operators.privacy import masked_records

    t = _tables(spark, folder)
    key = spark.conf.get("spark.docketflow.maskingKey", None) or token_hex(32)
    return masked_records(t.landing_events, t.case_events, key)


def hybrid_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Feed the sources by batch pull and by stream into one history; returns
    the distinct canonical rows this run added."""
    from docketflow.plans.hybrid import hybrid_ingest as run
    from docketflow.sinks.warehouse import EVENTS, Warehouse

    t = _tables(spark, folder)
    wh = _warehouse(spark, folder, "hybrid", source_event="landing_events", attorney_events="case_events")
    staging = Warehouse(spark, f"{wh.root}/stream-staging")
    batch_load, stream_load = run(
        wh,
        staging,
        t.case_documents,
        t.crm_records,
        folder,
        f"{wh.root}/stream-checkpoint",
        pattern="stream_batches.parquet*",
    )
    return wh.read_load(EVENTS, batch_load).unionByName(wh.read_load(EVENTS, stream_load))
