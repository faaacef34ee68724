"""Batch pull and stream feeding one canonical history.

Event-time marks lose data when two paths feed one table: a stream that
lands newer events would move the batch pull's mark past records the pull
has not read yet.  So each path keeps its own marks: the stream lands into
its own staging tables, and the batch path computes its landing and
canonical marks from its own loads only.  Both paths then hand their
canonical rows to one merge, which adds each distinct row once and skips
rows the history already holds, so an event that arrives both ways is
stored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators import normalize as N
from docketflow.plans.ingest import dead_letter_rows, land_extracts, new_letters
from docketflow.session import new_work_dir
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, Warehouse, new_load_id, write_snapshot
from docketflow.streaming.ingest import run_stream_ingest

STREAM_PREFIX = "stream-"
BATCH_PREFIX = "batch-"


def _flat(rows: str) -> Column:
    """Whether a canonical row may come from a flat CRM record, which carries
    no type and no version: it has the defaults of both."""
    return (
        (F.col(f"{rows}.source_system") == S.SALESFORCE)
        & (F.col(f"{rows}.type") == S.DEFAULT_TYPE)
        & (F.unix_seconds(F.col(f"{rows}.event_timestamp")) == F.floor(F.col(f"{rows}.version") / 1_000_000))
    )


def merge_new_events(warehouse: Warehouse, candidates: DataFrame, load_id: str) -> bool:
    """Append each distinct candidate row that the history does not hold yet.

    Rows are the same if all columns agree.  Where one of the two is a flat
    CRM record, type and version are left out of the comparison.  Only history
    rows at or after the oldest candidate time of their source can match, so the
    comparison reads that slice of the history.
    """
    spark = candidates.sparkSession
    rows = write_snapshot(candidates.select(*S.EVENT_COLUMNS).distinct(), new_work_dir(spark, "merge"))
    oldest = rows.groupBy("source_system").agg(F.min(F.unix_micros("event_timestamp")).alias("m")).collect()
    if not oldest:
        return False
    history = warehouse.read_since(EVENTS, {r["source_system"]: r["m"] for r in oldest}, without_load=load_id)
    shared = [c for c in S.EVENT_COLUMNS if c not in ("type", "version")]
    same = (F.col("c.type") == F.col("h.type")) & (F.col("c.version") == F.col("h.version"))
    known = same | _flat("c") | _flat("h")
    for column in shared:
        known = known & (F.col(f"c.{column}") == F.col(f"h.{column}"))
    return warehouse.append(rows.alias("c").join(history.alias("h"), known, "left_anti"), EVENTS, load_id)


def hybrid_ingest(
    warehouse: Warehouse,
    staging: Warehouse,
    documents: DataFrame,
    crm_records: DataFrame,
    deliveries_folder: str,
    checkpoint: str,
    pattern: str = "*",
    load_id: str | None = None,
) -> list[str]:
    """Run the stream and the batch pull once, then merge both into the
    history: batch rows first, then stream rows not already stored.
    Landed rows that cannot be mapped are quarantined; the stream quarantines
    its own.
    Returns the load ids of the merged rows."""
    spark = documents.sparkSession
    load_id = load_id or new_load_id("hybrid")
    run_stream_ingest(spark, deliveries_folder, staging, checkpoint, pattern)

    batch_load = f"{BATCH_PREFIX}{load_id}"
    stream_load = f"{STREAM_PREFIX}{load_id}"
    land_extracts(warehouse, documents, crm_records, batch_load)
    mark_by_source = warehouse.marks(EVENTS, without_load=batch_load, skip_loads=STREAM_PREFIX)
    scan = warehouse.read_since(LANDING, mark_by_source)
    letters = new_letters(N.route_failures(scan), warehouse.read(DEAD_LETTERS, without_load=batch_load))
    warehouse.append(dead_letter_rows(letters), DEAD_LETTERS, batch_load)
    merge_new_events(warehouse, N.normalize_events(scan), batch_load)
    merge_new_events(warehouse, staging.read(EVENTS), stream_load)
    return [batch_load, stream_load]
