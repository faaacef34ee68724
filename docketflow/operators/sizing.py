"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Larger inputs are
    returned unchanged, so the join falls back to a shuffle (and adaptive
    execution may still broadcast them if their runtime size is small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
