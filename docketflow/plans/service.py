"""The whole follow-up service in one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from docketflow import schema as S
from docketflow.plans.ingest import batch_ingest
from docketflow.plans.reminder_job import Sender, reminder_run
from docketflow.sinks.warehouse import OUTBOX, Warehouse
from docketflow.streaming.ingest import run_stream_ingest


def follow_up_cycle(
    warehouse: Warehouse,
    documents: DataFrame,
    crm_records: DataFrame,
    deliveries_folder: str,
    intervals: DataFrame,
    as_of: datetime,
    pattern: str = "*",
    sender: Sender | None = None,
) -> DataFrame:
    """Pull new source records, take in the stream, then send what is due;
    returns the messages written to the outbox.

    The stream's checkpoint lies beside the warehouse's tables, so each cycle
    takes in new deliveries only.  Streamed events can move the landing marks
    past records not pulled yet; ``repair.backfill_late_records`` fetches those.
    """
    batch_ingest(warehouse, documents, crm_records)
    checkpoint = f"{warehouse.root.rstrip('/')}/stream-checkpoint"
    run_stream_ingest(warehouse.spark, deliveries_folder, warehouse, checkpoint, pattern)
    load = reminder_run(warehouse, intervals, as_of, sender)
    return warehouse.read_load(OUTBOX, load).select(*S.MESSAGE_COLUMNS)
