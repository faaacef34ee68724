"""Operational reports over the system's tables.

All are aggregations that Spark runs partially on the map side before the
shuffle, so a hot case, attorney or day is pre-reduced.  Approximate
reports use mergeable sketches (HyperLogLog, quantile summaries) whose size
does not grow with the data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions import payload as P
from docketflow.functions.text import source_name
from docketflow.functions.times import micros_of, truncate_to_second, utc_date, week_start
from docketflow.operators import marks as M
from docketflow.operators import normalize as N
from docketflow.operators import reminders as R
from docketflow.operators.observe import observed
from docketflow.operators.state import latest_state


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows, distinct cases and distinct attorneys per UTC day, source and type."""
    return (
        events.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), "source_system", "type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("case_id").alias("cases"),
            F.countDistinct("attorney_email").alias("attorneys"),
        )
    )


def dead_letter_summary(letters: DataFrame) -> DataFrame:
    """Letters and distinct payloads per failure reason and UTC day."""
    return letters.groupBy("reason", utc_date(F.col("failed_at")).alias("failed_date")).agg(
        F.count(F.lit(1)).alias("letters"),
        F.countDistinct("payload").alias("distinct_payloads"),
    )


def mark_lag(landing: DataFrame, events: DataFrame) -> DataFrame:
    """Per source: landing mark, canonical mark and landed rows not yet moved."""
    canonical = M.collect_marks(M.event_marks(events))
    marks = landing.sparkSession.createDataFrame([*canonical.items()], "source_system string, micros long")
    moved = F.timestamp_micros("micros")
    landed = F.coalesce(F.max("event_time"), F.timestamp_micros(F.lit(M.FIRST_MARK_MICROS)))
    rows = landing.select(source_name(F.col("source_system")).alias("source_system"), "event_time")
    # One row per known source, so every landed row finds its mark during the scan.
    counted = rows.join(F.broadcast(marks), "source_system").unionByName(marks, allowMissingColumns=True)
    return counted.groupBy("source_system", moved.alias("canonical_mark")).agg(
        landed.alias("landing_mark"), F.count_if(F.col("event_time") >= moved).alias("pending")
    ).select("source_system", "landing_mark", "canonical_mark", "pending")


def ingest_quality_report(landing: DataFrame) -> DataFrame:
    """Landed rows per source, UTC day and outcome ('ok' or the failure reason)."""
    mapped = N.split_landing(landing)
    return mapped.groupBy(
        source_name(F.col("landed_source")).alias("source"),
        utc_date(F.col("event_time")).alias("event_date"),
        F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"),
    ).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def payload_field_profile(landing: DataFrame) -> DataFrame:
    """Which top-level and attribute fields each source sends, and how often."""
    parsed = observed(
        landing.select(source_name(F.col("source_system")).alias("source"), P.parse(F.col("event")).alias("v")),
        "payload-profile",
    )
    attribute_keys = F.transform(
        F.coalesce(P.object_keys(F.col("v"), "$.attributes"), F.array().cast("array<string>")),
        lambda k: F.concat(F.lit("attributes."), k),
    )
    # A null field stands for the payload itself, so that one pass also counts the payloads.
    payload = F.array(F.lit(None).cast("string"))
    fields = parsed.where(P.is_object(F.col("v"))).select(
        "source",
        F.explode(F.concat(payload, P.object_keys(F.col("v")), attribute_keys)).alias("field"),
    )
    counts = fields.groupBy("source", "field").agg(F.count(F.lit(1)).alias("rows"))
    total = F.max(F.when(F.col("field").isNull(), F.col("rows"))).over(Window.partitionBy("source"))
    return (
        counts.withColumn("share", F.col("rows") / total)
        .where(F.col("field").isNotNull())
        .select("source", "field", "rows", "share")
    )


def unlanded_documents(documents: DataFrame, landing: DataFrame) -> DataFrame:
    """Documents at or before the document landing mark that never landed."""
    mark = M.collect_marks(M.landing_marks(landing, [S.MONGO]))[S.MONGO]
    old = documents.where(
        F.col("event_timestamp").isNotNull()
        & (truncate_to_second(F.col("event_timestamp")) <= F.timestamp_micros(F.lit(mark)))
    )
    v = P.parse(F.col("event"))
    landed_ids = (
        observed(landing.select(v.alias("v")), "landed-ids")
        .where(P.is_object(F.col("v")) & P.is_string(F.col("v"), "$._id"))
        .select(P.text_at(F.col("v"), "$._id").alias("_id"))
    )
    return old.join(landed_ids, "_id", "left_anti").select("_id", "event_timestamp")


def future_dated_records(documents: DataFrame, crm_records: DataFrame, now: datetime) -> DataFrame:
    """Source records dated strictly after ``now``."""
    limit = F.timestamp_micros(F.lit(micros_of(now)))
    docs = documents.where(F.col("event_timestamp") > limit).select(
        F.lit(S.MONGO).alias("source"), F.col("_id").alias("record_id"), "event_timestamp"
    )
    crm = crm_records.where(F.col("event_timestamp") > limit).select(
        F.lit(S.SALESFORCE).alias("source"), "record_id", "event_timestamp"
    )
    return docs.unionByName(crm)


def failed_sends_pending(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reminder keys whose every attempt failed and that are not in the ledger."""
    per_key = attempts.groupBy(*S.REMINDER_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("_any_ok"),
        F.max("attempted_at").alias("last_attempt"),
        F.max(F.struct("attempted_at", "error")).alias("_last"),
    )
    pending = per_key.where(F.col("_any_ok") == 0).select(
        *S.REMINDER_KEY,
        F.col("attempts").cast("long").alias("attempts"),
        "last_attempt",
        F.col("_last.error").alias("last_error"),
    )
    return pending.join(ledger.select(*S.REMINDER_KEY), S.REMINDER_KEY, "left_anti")


def send_outcomes(attempts: DataFrame) -> DataFrame:
    """Attempts, successes, failures and distinct keys per UTC day of attempt."""
    key = F.struct(*[F.col(c) for c in S.REMINDER_KEY])
    ok = F.col("ok")
    return attempts.groupBy(utc_date(F.col("attempted_at")).alias("attempt_date")).agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count(F.when(ok, 1)).cast("long").alias("succeeded"),
        F.count(F.when(~ok, 1)).cast("long").alias("failed"),
        F.countDistinct(key).cast("long").alias("keys"),
        F.countDistinct(F.when(ok, key)).cast("long").alias("delivered_keys"),
    )


def reminder_latency_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per type: keys with a delivered reminder and approximate p50/p90/p99 of
    minutes from the event to its first successful send."""
    first_ok = attempts.where(F.col("ok")).groupBy(*S.REMINDER_KEY).agg(F.min("attempted_at").alias("_first"))
    latency = first_ok.select(
        "type",
        ((F.unix_micros("_first") - F.unix_micros("event_timestamp")) / F.lit(60_000_000.0)).alias("latency"),
    )
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return latency.groupBy("type").agg(F.count(F.lit(1)).cast("long").alias("keys"), q.alias("_q")).select(
        "type",
        "keys",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def weekly_active_cases_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct cases per attorney and ISO week (Monday start).

    Uses HyperLogLog sketches: small groups are counted exactly, large ones
    within about 1% (relative standard error 1.04 / sqrt(2^lg_config_k)).
    """
    week = week_start(utc_date(F.col("event_timestamp")))
    return events.groupBy("attorney_email", week.alias("week_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("case_id", lg_config_k)).cast("long").alias("cases")
    )


def attorney_workload(events: DataFrame, ledger: DataFrame, intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Per attorney: open business keys, distinct cases, reminders due now and
    the oldest latest event time among its keys."""
    latest = latest_state(events).select(*S.BUSINESS_KEY, "event_timestamp")
    sent = ledger.select(*S.REMINDER_KEY).distinct().withColumn("_sent", F.lit(True))
    keys = R.with_age(R.attach_intervals(latest, intervals), as_of).join(sent, S.REMINDER_KEY, "left")
    return keys.groupBy("attorney_email").agg(
        F.count(F.lit(1)).alias("keys"),
        F.countDistinct("case_id").alias("cases"),
        F.count_if(R.is_due() & F.col("_sent").isNull()).alias("due"),
        F.min("event_timestamp").alias("oldest_quiet"),
    )


def reassigned_cases(events: DataFrame) -> DataFrame:
    """(case, client) pairs seen under two or more e-mails, one row per e-mail."""
    per_email = events.groupBy("case_id", "client_id", "attorney_email").agg(
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.count(F.lit(1)).cast("long").alias("events"),
    )
    emails = F.count(F.lit(1)).over(Window.partitionBy("case_id", "client_id"))
    return per_email.withColumn("_emails", emails).where(F.col("_emails") >= 2).drop("_emails")


def attorney_directory(crm_records: DataFrame) -> DataFrame:
    """Each CRM attorney id with its current e-mail, record count and last activity."""
    latest_email = F.max(
        F.when(F.col("attorney_email").isNotNull(), F.struct("event_timestamp", "attorney_email"))
    )
    return crm_records.groupBy("attorney_id").agg(
        latest_email.alias("_e"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.max("event_timestamp").alias("last_seen"),
    ).select("attorney_id", F.col("_e.attorney_email").alias("attorney_email"), "records", "last_seen")



def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Sequence numbers delivered in two or more distinct batches.

    ``records`` are unpacked stream records with their batch's ``received_at``.
    """
    return (
        records.where(F.col("sequence_number").isNotNull())
        .groupBy("sequence_number")
        .agg(
            F.countDistinct("batch_id").cast("long").alias("deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") >= 2)
    )
