"""Small text helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names: ASCII white space, next line, no-break
# space and the other Unicode space and line separators.
WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　"


def strip(value: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(value, F.lit(WHITESPACE))


def source_name(value: Column) -> Column:
    """Source system name as compared by the jobs: trimmed and lower-cased."""
    return F.lower(strip(value))
