"""Streams of deliveries with memory per key.

The clock of these streams is ``received_at``, the time at which a delivery
came in, and deliveries are taken in its order.  Each micro-batch joins the stored
memory of all keys to its own rows, goes through them key by key, and stores the new
memory in a folder of its own below the checkpoint.  A micro-batch that is run again starts from
the folder before and replaces its own.  Times inside the memory are whole microseconds.

A function of such a stream sees the rows of one key at a time, in order, and
is woken up once the clock has reached the time it asked for.  What it returns
depends on the order of the rows only, not on how they are split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from docketflow import schema as S
from docketflow.operators.records import record_outcomes, stream_records
from docketflow.session import remove_dir

DAY = 86_400 * 1_000_000
#: How late a delivery may come, against the newest one of earlier micro-batches; later ones are dropped.
LATENESS = 3_600 * 1_000_000
#: Rows that are handed back to Spark at once.
ROWS_TOGETHER = 10_000

#: From a row's values and the key's memory (None at first) to the memory after it and the rows to put out.
Step = Callable[[tuple | None, tuple], tuple[tuple | None, list[tuple]]]
#: From the key's memory to the moment (in microseconds) when it wants to be woken up, or None.
Alarm = Callable[[tuple], int | None]


def micros(time: str) -> Column:
    return F.unix_micros(time)


def streamed_events(deliveries: DataFrame) -> DataFrame:
    """The canonical events of a stream of deliveries, each with the ``received_at`` of its delivery."""
    outcomes = record_outcomes(stream_records(deliveries))
    return outcomes.where(F.col("reason").isNull()).select(*S.EVENT_COLUMNS, "received_at")


@dataclass(frozen=True)
class Moment:
    """Where a stream stands in one micro-batch: the clock before and after it, and where memory is stored."""

    folder: str
    number: int
    before: int | None
    clock: int

    def path(self, number: int) -> str:
        return f"{self.folder}/batch={number}"


def _tuples(column: pa.StructArray) -> Iterator[tuple | None]:
    rows = zip(*(field.to_pylist() for field in column.flatten()))
    return (row if valid else None for valid, row in zip(column.is_valid().to_pylist(), rows))


def remember(
    rows: DataFrame,
    moment: Moment,
    keys: Sequence[str],
    values: Sequence[str],
    memory: str,
    output: str,
    step: Step,
    alarm: Alarm,
    wake: Callable[[tuple], tuple[tuple | None, list[tuple]]],
) -> DataFrame:
    """Run ``step`` over each key's rows in the order of ``values``, the first
    of which is the clock in microseconds.

    ``rows`` are those of one micro-batch, with a ``received_at`` column.  ``memory`` and ``output``
    are the schemas of a key's memory and of the rows put out after the key.  When
    the clock has reached the time that ``alarm`` names, ``wake`` gets the memory.
    A memory of None is forgotten.
    """
    own = [rows.schema[k] for k in keys]
    kept_type, out_type = StructType.fromDDL(memory), StructType.fromDDL(output)
    stored = StructType([*own, StructField("memory", kept_type), StructField("output", out_type)])
    spark, clock = rows.sparkSession, moment.clock
    if moment.before is not None:
        rows = rows.where(micros("received_at") > moment.before - LATENESS)
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    todo = rows.select(*keys, none(kept_type, "memory"), none(out_type, "output"), F.struct(*values).alias("row"))
    if moment.number:
        known = spark.read.schema(stored).parquet(moment.path(moment.number - 1)).where("memory is not null")
        todo = todo.unionByName(known.select(*keys, "memory", none(out_type, "output")), allowMissingColumns=True)

    def follow(entries: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(entries, itemgetter(0)):
            kept = None
            for _, memory, row in group:
                if row is None:
                    kept = memory
                    continue
                kept, out = step(kept, row)
                yield from ((*key, None, x) for x in out)
            due = None if kept is None else alarm(kept)
            if due is not None and due <= clock:
                kept, out = wake(kept)
                yield from ((*key, None, x) for x in out)
            if kept is not None:
                yield (*key, kept, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(name) for name in stored.names])

        def entries() -> Iterator[tuple]:
            batch = first
            while batch is not None:
                named = zip(*(batch.column(k).to_pylist() for k in keys))
                yield from zip(named, _tuples(batch.column("memory")), _tuples(batch.column("row")))
                batch = next(batches, None)

        def packed(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        found: list[tuple] = []
        for entry in follow(entries()):
            found.append(entry)
            if len(found) == ROWS_TOGETHER:
                yield packed(found)
                found = []
        if found:
            yield packed(found)

    # The memory of a key comes before its rows, as it has no ``row``.
    by_key = todo.repartition(*keys).sortWithinPartitions(*keys, "row")
    by_key.mapInArrow(run, stored).write.mode("overwrite").parquet(moment.path(moment.number))
    done = spark.read.schema(stored).parquet(moment.path(moment.number))
    return done.where("output is not null").select(*keys, "output.*")


def remember_each(deliveries: DataFrame, write: Callable[[DataFrame, Moment], None], checkpoint: str) -> None:
    """Hand each micro-batch of deliveries to ``write``, with the moment that ``remember`` needs, and stop after the last."""
    folder, made = f"{checkpoint.rstrip('/')}/memory", set()

    def run(batch: DataFrame, number: int) -> None:
        spark, clocks = batch.sparkSession, f"{folder}/clock"
        before = spark.read.parquet(f"{clocks}/batch={number - 1}").first()[0] if number else None
        newest = batch.agg(F.max(micros("received_at"))).first()[0]
        clock = max(t for t in (before, newest, 0) if t is not None)
        moment = Moment(folder, number, before, clock)
        write(batch, moment)
        spark.createDataFrame([(clock,)], "clock long").coalesce(1).write.mode("overwrite").parquet(f"{clocks}/batch={number}")
        made.add(number)
        if number - 2 in made:  # a repeated micro-batch needs the one before it, and none earlier
            remove_dir(spark, moment.path(number - 2))

    write_each(deliveries, run, checkpoint)


def write_each(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process what has arrived, hand each micro-batch's rows to ``write`` and stop."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
