"""Stream ingestion: deliveries -> landing, canonical history, dead letters.

Each micro-batch is persisted once and written three times: landable
payloads to the landing table, mapped rows to the canonical history and
every failure, with its reason, to the dead-letter table.  The three writes
are not one transaction, so each goes to a load named after the stream's
identity and the batch id and *replaces* that load: when Spark replays a
batch after a failure, the batch rewrites its own loads instead of adding
rows twice.  A failed write raises and fails the micro-batch; the query then
stops and restarts from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.records import record_outcomes, stream_records
from docketflow.session import path_exists
from docketflow.sinks.warehouse import DEAD_LETTERS, EVENTS, LANDING, Warehouse


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """A name for the stream that lives as long as its checkpoint.

    Batch ids restart with a new checkpoint, so load names combine this
    identity with the batch id.
    """
    marker = f"{checkpoint.rstrip('/')}/_identity"
    if path_exists(spark, marker):
        return spark.read.text(marker).first()[0]
    identity = uuid.uuid4().hex[:16]
    spark.createDataFrame([(identity,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    return identity


def read_deliveries(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None):
    """Stream of delivery batches from Parquet files arriving in ``folder``.

    ``pattern`` picks files, or folders of part files, and needs a wildcard:
    Spark's file stream takes a plain path for a folder.
    """
    reader = spark.readStream.schema(S.STREAM_BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def write_delivery_batch(batch: DataFrame, warehouse: Warehouse, load_id: str) -> None:
    """Land, map and quarantine the records of one micro-batch."""
    outcomes = record_outcomes(stream_records(batch)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landing = outcomes.where(F.col("landed")).select(
            F.col("landed_source").alias("source_system"),
            F.col("landed_time").alias("event_time"),
            F.col("payload").alias("event"),
        )
        events = outcomes.where(F.col("reason").isNull()).select(*S.EVENT_COLUMNS)
        letters = outcomes.where(F.col("reason").isNotNull()).select(
            F.concat_ws("-", F.col("batch_id").cast("string"), F.col("position").cast("string")).alias("message_id"),
            F.col("letter_payload").alias("payload"),
            "reason",
            F.current_timestamp().alias("failed_at"),
            "batch_id",
            "position",
        )
        warehouse.append(landing, LANDING, load_id)
        warehouse.append(events, EVENTS, load_id)
        warehouse.append(letters, DEAD_LETTERS, load_id)
    finally:
        outcomes.unpersist()


def start_stream_ingest(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the ingestion query; returns the ``StreamingQuery``.

    With ``available_now`` the query processes what has arrived and stops.
    """
    spark = deliveries.sparkSession
    identity = stream_identity(spark, checkpoint)
    warehouse.create([LANDING, EVENTS, DEAD_LETTERS])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_delivery_batch(batch, warehouse, f"stream-{identity}-{batch_id}")

    writer = deliveries.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream_ingest(
    spark: SparkSession,
    folder: str,
    warehouse: Warehouse,
    checkpoint: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every delivery present in ``folder`` and stop."""
    query = start_stream_ingest(
        read_deliveries(spark, folder, pattern, max_files_per_trigger), warehouse, checkpoint, available_now=True
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
