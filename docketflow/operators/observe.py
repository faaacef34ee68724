"""Named row metrics at fixed points of a plan.

``observed`` publishes metrics of a DataFrame under a unique name (readable
by query listeners).  It also pins where derived columns are computed:
Catalyst does not push filters through an observation point, so a later
filter on, say, a failure reason reads the computed column instead of
re-evaluating the JSON parsing behind it inside the pushed-down predicate.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def observed(df: DataFrame, label: str, *metrics: Column) -> DataFrame:
    name = f"{label}-{uuid.uuid4().hex[:8]}"
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *metrics)
