"""Column names, keys, table schemas and fixed values shared by every job."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import types as T

# Keys.  The business key identifies one reminder target; the storage key
# adds the source system; the reminder key adds the event time a reminder
# was sent for.
BUSINESS_KEY = ["type", "case_id", "client_id", "attorney_email"]
STORAGE_KEY = ["source_system", *BUSINESS_KEY]
REMINDER_KEY = [*BUSINESS_KEY, "event_timestamp"]

ATTRIBUTES = ["status", "confidence_score", "case_type", "case_last_action"]

# Order that decides which canonical row wins within a key: the highest
# version, then the later time, then the remaining columns, strings compared
# by code point.
WINNER_ORDER = [
    "version",
    "event_timestamp",
    "source_system",
    "status",
    "confidence_score",
    "case_type",
    "case_last_action",
]

EVENT_COLUMNS = [
    "source_system",
    "type",
    "case_id",
    "client_id",
    "attorney_email",
    "event_timestamp",
    "status",
    "confidence_score",
    "case_type",
    "case_last_action",
    "version",
]
LATEST_COLUMNS = [*BUSINESS_KEY, "event_timestamp", *ATTRIBUTES]
LANDING_COLUMNS = ["source_system", "event_time", "event"]
MESSAGE_COLUMNS = [*REMINDER_KEY, "sender", "recipient", "subject", "body"]

MONGO = "mongo"
SALESFORCE = "salesforce"
KNOWN_SOURCES = (MONGO, SALESFORCE)

# Mark used for a source that has never landed or produced anything.
FIRST_MARK = datetime(2000, 1, 1, tzinfo=timezone.utc)

# Type given to payloads that carry none (flat CRM records).
DEFAULT_TYPE = "attorney actions"
# Delay for event types without a configured interval.
DEFAULT_INTERVAL_MINUTES = 60

# Fixed parts of a reminder e-mail.
SENDER = "noreply@example.com"
SUBJECT = "Follow-up Reminder"

# Failure reasons, in the order the checks run.
BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
BAD_JSON = "bad_json"
NOT_OBJECT = "not_object"
BAD_TIMESTAMP = "bad_timestamp"
UNKNOWN_SOURCE = "unknown_source"
MISSING_KEY = "missing_key"

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("source_system", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("attorney_email", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("confidence_score", T.FloatType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("case_last_action", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_system", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("attorney_email", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
    ]
)

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        *LEDGER_SCHEMA.fields,
        T.StructField("sender", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("occurrence", T.LongType()),
        T.StructField("idempotency_key", T.StringType()),
    ]
)

SEND_RESULT_SCHEMA = T.StructType(
    [
        *LEDGER_SCHEMA.fields,
        T.StructField("occurrence", T.LongType()),
        T.StructField("idempotency_key", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("attorney_email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("case_last_action", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

CRM_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("case_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("attorney_id", T.StringType()),
        T.StructField("attorney_email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("case_type", T.StringType()),
        T.StructField("confidence_score", T.FloatType()),
        T.StructField("case_last_action", T.StringType()),
    ]
)

# Columns a CRM pull selects, in the order the pull returns them.
CRM_COLUMNS = [f.name for f in CRM_SCHEMA.fields]

STREAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("eventID", T.StringType()),
        T.StructField("eventSource", T.StringType()),
        T.StructField(
            "kinesis",
            T.StructType(
                [
                    T.StructField("partitionKey", T.StringType()),
                    T.StructField("sequenceNumber", T.StringType()),
                    T.StructField("data", T.StringType()),
                    T.StructField("approximateArrivalTimestamp", T.TimestampType()),
                ]
            ),
        ),
    ]
)

STREAM_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("records", T.ArrayType(STREAM_RECORD_SCHEMA)),
    ]
)

INTERVALS_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("interval_minutes", T.IntegerType()),
    ]
)

SEND_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        *LEDGER_SCHEMA.fields,
        T.StructField("recipient", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)

FAILED_PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
    ]
)
