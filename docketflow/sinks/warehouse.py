"""The system's tables as folders of Parquet files.

Jobs append to tables; only compaction and repair rewrite one.  Each write goes to its own ``load_id=<id>``
sub-folder and replaces only that folder, so a retried load rewrites itself
instead of doubling rows, and a run can read back exactly what it wrote.
Within a load, rows are sorted by the table's sort key, which keeps Parquet
min/max statistics tight for time-bounded scans.

Landing table and history also keep each load's *spans*: its least and greatest
time per source, in a small table beside the loads.  Marks come from the spans,
and a read from some time on opens only the loads that reach it, so an hourly
job costs the same however long the history is.

A table may also have read-only *base* segments: Parquet files or folders
written elsewhere (an archive, an export) that count as part of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from docketflow import schema as S
from docketflow.functions.text import source_name
from docketflow.functions.times import micros_of
from docketflow.session import child_dirs, ensure_dir, path_exists, remove_dir

LANDING = "source_event"
EVENTS = "attorney_events"
LEDGER = "attorney_reminder"
DEAD_LETTERS = "dead_letters"
OUTBOX = "outbox"
SEND_RESULTS = "send_results"
OCCURRENCES = "sent_occurrences"
SENT_TIMES = "sent_times"
SIGNALS = "repeat_signals"
LATEST_VIEW = "vw_reminder_ready"

SCHEMAS: dict[str, StructType] = {
    LANDING: S.LANDING_SCHEMA,
    EVENTS: S.EVENTS_SCHEMA,
    LEDGER: S.LEDGER_SCHEMA,
    DEAD_LETTERS: S.DEAD_LETTER_SCHEMA,
    OUTBOX: S.OUTBOX_SCHEMA,
    SEND_RESULTS: S.SEND_RESULT_SCHEMA,
}
#: Tables that are set up in every warehouse; the others appear with their first load.
CORE_TABLES = tuple(SCHEMAS)
SCHEMAS[OCCURRENCES] = StructType([*S.LEDGER_SCHEMA.fields, StructField("occurrence", LongType())])
SCHEMAS[SENT_TIMES] = StructType([*S.LEDGER_SCHEMA.fields, StructField("sent_at", TimestampType())])
SCHEMAS[SIGNALS] = StructType(
    [
        *(StructField(c, StringType()) for c in ("case_id", "client_id", "attorney_email")),
        *(StructField(c, TimestampType()) for c in ("closed_at", "signalled_at")),
    ]
)

SORT_KEYS: dict[str, list[str]] = {
    LANDING: ["source_system", "event_time"],
    EVENTS: ["source_system", "event_timestamp", *S.BUSINESS_KEY],
    LEDGER: [*S.BUSINESS_KEY, "event_timestamp"],
    DEAD_LETTERS: ["reason"],
    OUTBOX: [*S.BUSINESS_KEY, "event_timestamp"],
    SEND_RESULTS: [*S.BUSINESS_KEY, "event_timestamp"],
    OCCURRENCES: [*S.BUSINESS_KEY, "event_timestamp"],
    SENT_TIMES: ["sent_at"],
    SIGNALS: ["signalled_at"],
}

#: Tables whose loads have spans: their time column, and how marks name a source.
SPANNED = {LANDING: ("event_time", source_name), EVENTS: ("event_timestamp", lambda source: source)}
SPAN_DDL = "source string, least timestamp, greatest timestamp"
#: The name under which the spans of the base segments are kept.
BASE_LOAD = "base-segments"


def new_load_id(job: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job}-{stamp}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast, nulls for absent ones."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


@dataclass
class Warehouse:
    """Tables under one root folder, plus optional read-only base segments."""

    spark: SparkSession
    root: str
    base: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """The folder of the table's loads; a rewritten table has a new one."""
        done = self.rewrites(table)
        return self._rewrite_path(table, done) if done else self._first_path(table)

    def _first_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _rewrite_path(self, table: str, number: int) -> str:
        return f"{self._first_path(table)}-rewrite-{number}"

    def rewrites(self, table: str) -> int:
        """How often the table was rewritten; unfinished attempts don't count."""
        done = 0
        while path_exists(self.spark, f"{self._rewrite_path(table, done + 1)}/_complete"):
            done += 1
        return done

    def _base(self, table: str) -> Sequence[str]:
        """Base segments, which a rewritten table no longer has."""
        return () if self.rewrites(table) else self.base.get(table, ())

    def rewrite(self, df: DataFrame, table: str) -> None:
        """Replace all rows of a table, base segments included, by ``df``.

        ``df`` may read the table itself.  Readers see the old rows until the new
        ones are complete.  The old files stay where they are.  No other job may
        write the table meanwhile.
        """
        path = self._rewrite_path(table, self.rewrites(table) + 1)
        rows = conform(df, SCHEMAS[table]).sortWithinPartitions(*SORT_KEYS[table])
        rows.write.mode("overwrite").parquet(f"{path}/load_id={new_load_id('rewrite')}")
        ensure_dir(self.spark, f"{path}/_complete")

    def load_path(self, table: str, load_id: str) -> str:
        return f"{self.path(table)}/load_id={load_id}"

    def exists(self, table: str) -> bool:
        """Whether the table has a base segment or a folder of loads."""
        return bool(self._base(table)) or path_exists(self.spark, self.path(table))

    def create_missing(self, tables: Sequence[str] = CORE_TABLES) -> list[str]:
        """Create the folders of the tables that do not exist yet; returns
        the names of the tables this call created."""
        made = [t for t in tables if not self.exists(t)]
        for t in made:
            ensure_dir(self.spark, self.path(t))
        return made

    def create(self, tables: Sequence[str] = CORE_TABLES) -> Warehouse:
        """Create the table folders that do not exist yet."""
        self.create_missing(tables)
        return self

    def read(self, table: str, skip_loads: str | None = None, without_load: str | None = None) -> DataFrame:
        """All rows of a table: base segments and every load, except loads
        whose id starts with ``skip_loads`` and the load ``without_load``
        (both pruned by folder, not scanned).

        A job leaves out its own load, so that a retry sees the table as its
        first attempt did and rebuilds the whole load.
        """
        schema = SCHEMAS[table]
        parts = [conform(self.spark.read.parquet(p), schema) for p in self._base(table)]
        if path_exists(self.spark, self.path(table)):
            with_load = StructType([*schema.fields, StructField("load_id", StringType())])
            loads = self.spark.read.schema(with_load).parquet(self.path(table))
            if skip_loads:
                loads = loads.where(~F.col("load_id").startswith(skip_loads))
            if without_load:
                loads = loads.where(F.col("load_id") != without_load)
            parts.append(conform(loads, schema))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_load(self, table: str, load_id: str) -> DataFrame:
        """Rows one load wrote (empty when it wrote nothing)."""
        schema = SCHEMAS[table]
        path = self.load_path(table, load_id)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return conform(self.spark.read.schema(schema).parquet(path), schema)

    def append(self, df: DataFrame, table: str, load_id: str) -> bool:
        """Write ``df`` as one load of ``table``.

        An empty batch leaves no folder and returns False.  Rewriting the same
        load replaces it.  A failed write raises and fails the job.  The rows
        are computed exactly once: computing them may have side effects.
        """
        path = self.load_path(table, load_id)
        is_new = not path_exists(self.spark, path)
        rows = conform(df, SCHEMAS[table]).sortWithinPartitions(*SORT_KEYS[table])
        rows.write.mode("overwrite").parquet(path)
        if table in SPANNED:
            self._write_spans(table, load_id, self.read_load(table, load_id))
            filled = not self.spark.read.schema(SPAN_DDL).parquet(self._span_path(table, load_id)).isEmpty()
        else:
            filled = not self.read_load(table, load_id).isEmpty()
        if filled:
            return True
        if is_new:
            remove_dir(self.spark, path)
            if table in SPANNED:
                remove_dir(self.spark, self._span_path(table, load_id))
        return False

    def _span_path(self, table: str, load_id: str = "") -> str:
        return f"{self.path(table)}-spans" + (f"/load_id={load_id}" if load_id else "")

    def _write_spans(self, table: str, load_id: str, rows: DataFrame) -> None:
        time, named = SPANNED[table]
        spans = rows.groupBy(named(F.col("source_system")).alias("source")).agg(F.min(time).alias("least"), F.max(time).alias("greatest"))
        spans.coalesce(1).write.mode("overwrite").parquet(self._span_path(table, load_id))

    def spans(self, table: str, without_load: str | None = None, skip_loads: str | None = None) -> DataFrame:
        """``load_id``, ``source`` and the ``least`` and ``greatest`` time of each load's rows.

        Base segments, and a load whose job ended before it wrote its spans, are
        scanned once, by the first call that misses them.  For the other arguments see ``read``.
        """
        known = set(child_dirs(self.spark, self._span_path(table)))
        for name in child_dirs(self.spark, self.path(table)):
            if name.startswith("load_id=") and name not in known:
                load = name.removeprefix("load_id=")
                self._write_spans(table, load, self.read_load(table, load))
        if self._base(table) and f"load_id={BASE_LOAD}" not in known:
            parts = self.spark.read.parquet(*self._base(table))
            self._write_spans(table, BASE_LOAD, conform(parts, SCHEMAS[table]))
        schema = StructType.fromDDL(f"{SPAN_DDL}, load_id string")
        if not path_exists(self.spark, self._span_path(table)):
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).parquet(self._span_path(table))
        if without_load:
            found = found.where(F.col("load_id") != without_load)
        if skip_loads:
            found = found.where(~F.col("load_id").startswith(skip_loads))
        return found

    def marks(
        self, table: str, sources: Sequence[str] = S.KNOWN_SOURCES, without_load: str | None = None, skip_loads: str | None = None
    ) -> dict[str, int]:
        """The greatest time per source in epoch microseconds, from the spans;
        a source without any starts from ``S.FIRST_MARK``."""
        found = self.spans(table, without_load, skip_loads).where(F.col("source").isin(list(sources)))
        rows = found.groupBy("source").agg(F.unix_micros(F.max("greatest")).alias("mark")).where("mark is not null").collect()
        return dict.fromkeys(sources, micros_of(S.FIRST_MARK)) | {r["source"]: r["mark"] for r in rows}

    def read_since(self, table: str, marks: Mapping[str, int], without_load: str | None = None) -> DataFrame:
        """The rows of each source at or after its mark (epoch microseconds).
        Loads in which no source reaches its mark are not opened."""
        time, named = SPANNED[table]

        def reached(source: Column, moment: str) -> Column:
            each = [(source == s) & (F.col(moment) >= F.timestamp_micros(F.lit(m))) for s, m in marks.items()]
            return reduce(or_, each, F.lit(False))

        found = self.spans(table, without_load).where(reached(F.col("source"), "greatest"))
        loads = [r["load_id"] for r in found.select("load_id").distinct().collect()]
        paths = [self.load_path(table, load) for load in loads if load != BASE_LOAD]
        schema = SCHEMAS[table]
        rows = self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
        if BASE_LOAD in loads:
            rows = rows.unionByName(conform(self.spark.read.parquet(*self._base(table)), schema))
        oldest = F.timestamp_micros(F.lit(min(marks.values(), default=0)))
        return rows.where((F.col(time) >= oldest) & reached(named(F.col("source_system")), time))

    def register_views(self) -> bool:
        """Expose the tables, and the latest-state view, as temporary views.

        The warehouse remembers that the view was created; returns whether
        this call did so.  Each session binds its own temporary views.
        """
        from docketflow.operators.state import latest_state

        for table in CORE_TABLES:
            self.read(table).createOrReplaceTempView(table)
        latest_state(self.read(EVENTS)).createOrReplaceTempView(LATEST_VIEW)
        created = not path_exists(self.spark, self.path(LATEST_VIEW))
        ensure_dir(self.spark, self.path(LATEST_VIEW))
        return created

    def describe(self, created: Sequence[str] = ()) -> DataFrame:
        """One row per table and for the latest-state view, read through the
        registered views: its kind, whether ``created`` names it, its
        column count and its row count.

        Every count is a map-side partial aggregate; the view's count groups
        by business key like any latest-state query.
        """
        spark = self.spark
        parts = []
        for name, kind in [*[(t, "table") for t in CORE_TABLES], (LATEST_VIEW, "view")]:
            view = spark.table(name)
            parts.append(
                view.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"),
                    F.lit(kind).alias("kind"),
                    F.lit(name in created).alias("created"),
                    F.lit(len(view.columns)).alias("column_count"),
                    "row_count",
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def write_snapshot(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a standalone table at ``path`` and read it back."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
