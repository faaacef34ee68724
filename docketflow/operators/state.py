"""Latest state per business key, and the version snapshot per storage key.

Both are plain aggregations: Spark combines partial results on the map side,
so a key holding a large share of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow import schema as S


def winner(prefix: str = "") -> Column:
    """Struct in winner order; its maximum is the winning row of a group."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in S.WINNER_ORDER])


def latest_state(events: DataFrame) -> DataFrame:
    """One row per business key: its newest event time, and the status,
    score, case type and last action of its winning (highest-version) row.
    The time and the attributes may come from different rows."""
    agg = events.groupBy(*S.BUSINESS_KEY).agg(
        F.max("event_timestamp").alias("event_timestamp"),
        F.max(winner()).alias("_w"),
    )
    return agg.select(
        *S.BUSINESS_KEY,
        "event_timestamp",
        *[F.col(f"_w.{c}").alias(c) for c in S.ATTRIBUTES],
    )


def dedup_versions(events: DataFrame) -> DataFrame:
    """The whole winning row per storage key (source system + business key)."""
    rest = [c for c in S.EVENT_COLUMNS if c not in S.STORAGE_KEY]
    agg = events.groupBy(*S.STORAGE_KEY).agg(F.max(winner()).alias("_w"))
    return agg.select(*S.STORAGE_KEY, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*S.EVENT_COLUMNS)


def version_ties(events: DataFrame) -> DataFrame:
    """Storage keys whose highest version is held by two or more distinct rows."""
    per_version = events.distinct().groupBy(*S.STORAGE_KEY, "version").agg(F.count(F.lit(1)).alias("rows"))
    top = per_version.groupBy(*S.STORAGE_KEY).agg(F.max(F.struct("version", "rows")).alias("_t"))
    return top.where(F.col("_t.rows") >= 2).select(
        *S.STORAGE_KEY,
        F.col("_t.version").alias("version"),
        F.col("_t.rows").alias("rows"),
    )
