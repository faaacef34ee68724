"""Protection of personal data in landed and canonical events.

E-mail addresses become stable pseudonyms (a keyed SHA-256 of the exact
text), so distinct addresses stay distinct and joins and groupings on them
still work, while the address itself is gone.  The attorney e-mail field is
replaced whole; inside free-text notes every e-mail address is replaced by
its pseudonym and phone-like numbers by ``[phone]``.

Landed payloads get the same treatment in place: only the value of the
``attorney_email`` field and the values of the note fields change, so the
payload still maps, and mapping a masked payload gives the masked canonical
row.  Case ids, times and other fields are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions import payload as P

# Text that looks like an e-mail address or a phone number (7+ digits,
# optionally grouped by spaces, dots, dashes or brackets, optional '+').
EMAIL_PATTERN = r"[A-Za-z0-9._%+'-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE_PATTERN = r"\+?\d[\d ().-]{5,}\d"

# A JSON string value (escapes allowed) and the payload fields that hold
# the attorney's address and free-text notes.  The string pattern repeats
# once per escape, not per character, so long values do not exhaust the
# regex engine's stack.
JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# A protected field whose value is cut off with the payload.
CUT_FIELD = r'(?s)"(attorney_email|case_last_action|Case_last_action)"\s*:\s*"[^"\\]*+(?:\\.[^"\\]*+)*+\\?\z'
EMAIL_FIELD = r'"attorney_email"\s*:\s*' + JSON_STRING
NOTE_FIELD = r'"(?:case_last_action|Case_last_action)"\s*:\s*' + JSON_STRING


def pseudonym(email: Column, key: str) -> Column:
    """Stable stand-in address for an e-mail; null stays null."""
    digest = F.sha2(F.concat(F.lit(key), F.lit("\u0001"), email), 256)
    return F.when(email.isNotNull(), F.concat(F.lit("person-"), F.substring(digest, 1, 20), F.lit("@masked.invalid")))


def mask_text(text: Column, key: str) -> Column:
    """Free text with each e-mail address replaced by its pseudonym and
    phone numbers by ``[phone]``.

    The text is taken apart at its addresses, so phone numbers are looked for
    between them only, and an address that ends in another one is replaced whole.
    """
    addresses = F.regexp_extract_all(text, F.lit(EMAIL_PATTERN), 0)
    between = F.transform(F.split(text, EMAIL_PATTERN, -1), lambda gap: F.regexp_replace(gap, PHONE_PATTERN, "[phone]"))
    masked = F.transform(addresses, lambda a: pseudonym(a, key))
    parts = F.zip_with(between, masked, lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    return F.array_join(parts, "")


def mask_events(events: DataFrame, key: str) -> DataFrame:
    """Canonical events with pseudonymous e-mails and masked notes."""
    return events.select(
        *[
            pseudonym(F.col(c), key).alias(c)
            if c == "attorney_email"
            else mask_text(F.col(c), key).alias(c)
            if c == "case_last_action"
            else F.col(c)
            for c in S.EVENT_COLUMNS
        ]
    )


def _json_text(raw: Column) -> Column:
    """The text a JSON string literal (without its quotes) stands for."""
    return F.get_json_object(F.concat(F.lit('{"v":"'), raw, F.lit('"}')), "$.v")


def _json_literal(text: Column) -> Column:
    """``text`` written as a JSON string literal, quotes included."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def _masked_field(field: Column, pattern: str, mask) -> Column:
    """A ``"name": "value"`` fragment with its value masked and re-encoded;
    a value that does not decode is masked as it stands."""
    name = F.regexp_extract(field, r'^"([^"]*)"', 1)
    raw = F.regexp_extract(field, pattern, 1)
    value = F.coalesce(_json_literal(mask(_json_text(raw))), F.concat(F.lit('"'), mask(raw), F.lit('"')))
    return F.concat(F.lit('"'), name, F.lit('": '), value)


def mask_payload(payload: Column, key: str) -> Column:
    """A landed JSON payload with the attorney address pseudonymised and
    the notes masked; everything else is unchanged.

    A payload that is not JSON is masked like free text, and a protected value
    that is cut off at its end is dropped, since part of an address would
    escape every pattern.
    """

    def masked(text: Column, pattern: str, mask) -> Column:
        fields = F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))
        return F.aggregate(fields, text, lambda acc, f: F.replace(acc, f, _masked_field(f, pattern, mask)))

    with_emails = masked(payload, EMAIL_FIELD, lambda v: pseudonym(v, key))
    fields = masked(with_emails, NOTE_FIELD, lambda v: mask_text(v, key))
    broken = mask_text(F.regexp_replace(fields, CUT_FIELD, '"$1": "[cut]'), key)
    return F.when(P.parse(payload).isNull(), broken).otherwise(fields)


def mask_landing(landing: DataFrame, key: str) -> DataFrame:
    """Landing rows with the personal data in each payload masked."""
    return landing.select("source_system", "event_time", mask_payload(F.col("event"), key).alias("event"))


def masked_records(landing: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Every landed and canonical event with personal data masked, as one
    table: the table it came from, its source, its time and the record as
    JSON text (the landed payload, or the canonical row)."""
    landed = mask_landing(landing, key).select(
        F.lit("landing").alias("table"),
        "source_system",
        F.col("event_time").alias("event_time"),
        F.col("event").alias("record"),
    )
    canonical = mask_events(events, key).select(
        F.lit("canonical").alias("table"),
        "source_system",
        F.col("event_timestamp").alias("event_time"),
        F.to_json(F.struct(*S.EVENT_COLUMNS), {"ignoreNullFields": "false"}).alias("record"),
    )
    return landed.unionByName(canonical)
