"""Incremental cursors ("marks") and the reads they bound.

A mark is the greatest time already moved for a source: the landing mark
bounds the next pull from a source system, the canonical mark bounds the
next transform of landed rows.  A source with nothing yet starts from
2000-01-01.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S
from docketflow.functions.text import source_name
from docketflow.functions.times import micros_of, truncate_to_second

FIRST_MARK_MICROS = micros_of(S.FIRST_MARK)


def marks(
    df: DataFrame,
    time_col: str,
    sources: Sequence[str] = S.KNOWN_SOURCES,
    normalize_source: bool = True,
    source_col: str = "source_system",
) -> DataFrame:
    """One row per known source: ``source_system``, ``mark``."""
    src = source_name(F.col(source_col)) if normalize_source else F.col(source_col)
    found = (
        df.where(src.isin(list(sources)))
        .groupBy(src.alias("source_system"))
        .agg(F.max(time_col).alias("found"))
    )
    spark = df.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sources], "source_system string")
    # ``found`` holds at most one row per known source.
    return wanted.join(F.broadcast(found), "source_system", "left").select(
        "source_system",
        F.coalesce(F.col("found"), F.timestamp_micros(F.lit(FIRST_MARK_MICROS))).alias("mark"),
    )


def landing_marks(landing: DataFrame, sources: Sequence[str] = S.KNOWN_SOURCES) -> DataFrame:
    """Greatest landed event time per source (source names trimmed, lower-cased)."""
    return marks(landing, "event_time", sources, normalize_source=True)


def event_marks(events: DataFrame, sources: Sequence[str] = S.KNOWN_SOURCES) -> DataFrame:
    """Greatest canonical event time per source (exact source names)."""
    return marks(events, "event_timestamp", sources, normalize_source=False)


def collect_marks(mark_rows: DataFrame) -> dict[str, int]:
    """Marks as epoch microseconds, keyed by source (a handful of rows)."""
    rows = mark_rows.select("source_system", F.unix_micros("mark").alias("m")).collect()
    return {r["source_system"]: int(r["m"]) for r in rows}


def _ts(micros: int):
    return F.timestamp_micros(F.lit(micros))


def strictly_after(df: DataFrame, time_col: str, mark_micros: int) -> DataFrame:
    """Rows whose time, cut to the second, is strictly after the mark.

    The raw ``time > mark`` test is implied and lets the scan skip data.
    """
    t = F.col(time_col)
    return df.where(t.isNotNull() & (t > _ts(mark_micros)) & (truncate_to_second(t) > _ts(mark_micros)))


def extract_documents(documents: DataFrame, mark_micros: int) -> DataFrame:
    """Documents strictly newer than the document source's landing mark."""
    return strictly_after(documents, "event_timestamp", mark_micros)


def extract_crm(records: DataFrame, mark_micros: int, columns: Sequence[str] = S.CRM_COLUMNS) -> DataFrame:
    """CRM records strictly newer than the CRM landing mark, fixed columns."""
    return strictly_after(records, "event_timestamp", mark_micros).select(*columns)


def scan_landing(landing: DataFrame, mark_by_source: Mapping[str, int]) -> DataFrame:
    """Landing rows of each known source at or after that source's mark."""
    src = source_name(F.col("source_system"))
    t = F.col("event_time")
    wanted = None
    for source, micros in mark_by_source.items():
        cond = (src == source) & (t >= _ts(micros))
        wanted = cond if wanted is None else wanted | cond
    lowest = min(mark_by_source.values())
    return landing.where((t >= _ts(lowest)) & wanted)
