"""A latest-state table kept current by a streaming upsert.

Each micro-batch of canonical events is reduced to one partial state per
business key (newest time, winning row in winner order) and merged into
the table.  The merge is a maximum, so it gives the same table whatever
the split of the stream into batches, their order or repeated rows, and
replaying a batch after a failure changes nothing.

A micro-batch costs what the batch holds, not what the table holds: it
writes its partial state as a *delta* and leaves the stored snapshot
alone.  Every ``compact_every`` deltas, the snapshot and the deltas are
merged into the snapshot of the next generation.  Layout under the table
folder:

``snapshots/gen=<g>``
    the merged state of generation ``g``; complete once its ``_SUCCESS``
    marker exists.  The current generation is the greatest complete one
    (none yet: generation 0, no snapshot).
``deltas/gen=<g>/stream=<s>/batch=<id>``
    one micro-batch's partial state, written while ``g`` was current.
    ``s`` identifies the streaming query by its checkpoint, so a replayed
    batch rewrites its own folder.

Readers merge the current snapshot with its generation's deltas.  Nothing
is rewritten in place, so a reader never sees a half-written table.  The
table takes one writing query at a time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.operators.state import winner
from docketflow.session import child_dirs, path_exists

# Deltas merged into a new snapshot at once.
DEFAULT_COMPACT_EVERY = 16

STATE_DDL = (
    "type string, case_id string, client_id string, attorney_email string, event_timestamp timestamp, "
    "_w struct<version: bigint, event_timestamp: timestamp, source_system: string, status: string, "
    "confidence_score: float, case_type: string, case_last_action: string>"
)


def partial_state(events: DataFrame) -> DataFrame:
    """Per business key: newest time and the winning row (mergeable)."""
    return events.groupBy(*S.BUSINESS_KEY).agg(
        F.max("event_timestamp").alias("event_timestamp"),
        F.max(winner()).alias("_w"),
    )


def merge_states(parts: list[DataFrame]) -> DataFrame:
    """Merge partial states: the greatest time and winner per business key."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.groupBy(*S.BUSINESS_KEY)
        .agg(F.max("event_timestamp").alias("event_timestamp"), F.max("_w").alias("_w"))
    )


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def _snapshot(path: str, generation: int) -> str:
    return f"{path.rstrip('/')}/snapshots/gen={generation}"


def current_generation(spark: SparkSession, path: str) -> int:
    """The greatest generation whose snapshot is complete (0 if none)."""
    done = [
        int(name.removeprefix("gen="))
        for name in child_dirs(spark, f"{path.rstrip('/')}/snapshots")
        if name.startswith("gen=") and _complete(spark, _snapshot(path, int(name.removeprefix("gen="))))
    ]
    return max(done, default=0)


def delta_folders(spark: SparkSession, path: str, generation: int) -> list[str]:
    """The complete deltas written while ``generation`` was current."""
    root = f"{path.rstrip('/')}/deltas/gen={generation}"
    out = []
    for stream in child_dirs(spark, root):
        for batch in child_dirs(spark, f"{root}/{stream}"):
            folder = f"{root}/{stream}/{batch}"
            if _complete(spark, folder):
                out.append(folder)
    return out


def _read_generation(spark: SparkSession, path: str, generation: int) -> DataFrame:
    deltas = delta_folders(spark, path, generation)
    parts = [spark.read.schema(STATE_DDL).parquet(*deltas)] if deltas else []
    if generation > 0:
        snapshot = spark.read.schema(STATE_DDL).parquet(_snapshot(path, generation))
        if not parts:
            return snapshot
        parts.insert(0, snapshot)
    if not parts:
        return spark.createDataFrame([], STATE_DDL)
    return merge_states(parts)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The stored state with its winner struct (empty before the first batch)."""
    return _read_generation(spark, path, current_generation(spark, path))


def compact(spark: SparkSession, path: str) -> int:
    """Merge the current snapshot and its deltas into the next generation's
    snapshot; returns the new generation."""
    generation = current_generation(spark, path)
    merged = _read_generation(spark, path, generation)
    target = _snapshot(path, generation + 1)
    merged.sortWithinPartitions(*S.BUSINESS_KEY).write.mode("overwrite").parquet(target)
    return generation + 1


def read_latest_state_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest-state table: one row per business key, as ``latest_state``."""
    return read_state(spark, path).select(
        *S.BUSINESS_KEY,
        "event_timestamp",
        *[F.col(f"_w.{c}").alias(c) for c in S.ATTRIBUTES],
    )


def stream_id(checkpoint: str) -> str:
    """A stable name for the streaming query that owns ``checkpoint``."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def upsert_batch(
    batch: DataFrame,
    path: str,
    batch_id: int,
    stream: str = "default",
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Merge one micro-batch of canonical events into the table at ``path``:
    write its partial state as a delta, and compact when enough deltas of
    the current generation have gathered."""
    spark = batch.sparkSession
    generation = current_generation(spark, path)
    delta = f"{path.rstrip('/')}/deltas/gen={generation}/stream={stream}/batch={batch_id}"
    partial_state(batch).sortWithinPartitions(*S.BUSINESS_KEY).write.mode("overwrite").parquet(delta)
    if len(delta_folders(spark, path, generation)) >= compact_every:
        compact(spark, path)


def start_latest_state_upsert(
    events: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = DEFAULT_COMPACT_EVERY,
):
    """Start the upsert query over a stream of canonical events."""
    stream = stream_id(checkpoint)
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: upsert_batch(batch, path, batch_id, stream, compact_every)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_event_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files_per_trigger: int | None = None):
    """Stream of canonical events from the Parquet files, or folders of part
    files, in ``folder`` that match ``pattern``, which needs a wildcard."""
    reader = spark.readStream.schema(S.EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def run_latest_state_upsert(
    spark: SparkSession,
    folder: str,
    path: str,
    checkpoint: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Merge every event file present in ``folder`` into the table and stop."""
    query = start_latest_state_upsert(
        read_event_stream(spark, folder, pattern, max_files_per_trigger),
        path,
        checkpoint,
        compact_every=compact_every,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
