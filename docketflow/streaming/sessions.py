"""A table of each case's bursts of activity, kept current by a stream.

A micro-batch joins its events to the bursts of the cases that it touches and
stores the new bursts of these cases in a folder of its own, ``batch=<number>``.
What a case has in its newest folder counts.  Every so many batches the folder
holds all cases, and readers need none before it.  A batch that is run again
replaces its own folder and reads only earlier ones, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketflow.operators.activity import CASE, day_bursts, join_bursts
from docketflow.session import child_dirs, path_exists
from docketflow.streaming.keyed import write_each

BURSTS = "case_id string, client_id string, started_at timestamp, ended_at timestamp, events long"
#: Batches from one folder with all cases to the next.
WHOLE_EVERY = 16


def read_bursts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The bursts of all cases, or as they were ``before`` a batch."""
    numbers = [int(name.removeprefix("batch=")) for name in child_dirs(spark, path) if name.startswith("batch=")]
    done = [n for n in numbers if (before is None or n < before) and path_exists(spark, f"{path}/batch={n}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], BURSTS)
    whole = max(n for n in done if n % WHOLE_EVERY == 0)
    folders = [f"{path}/batch={n}" for n in done if n >= whole]
    stored = spark.read.schema(f"{BURSTS}, batch int").option("basePath", path).parquet(*folders)
    newest = F.max("batch").over(Window.partitionBy(*CASE))
    return stored.withColumn("_newest", newest).where("batch = _newest").drop("batch", "_newest")


def add_events(events: DataFrame, path: str, number: int) -> None:
    """Store the bursts that follow from the events of one micro-batch."""
    known = read_bursts(events.sparkSession, path, before=number)
    fresh = day_bursts(events)
    if number % WHOLE_EVERY:
        known = known.join(fresh.select(*CASE).distinct(), CASE, "left_semi")
    join_bursts(known.unionByName(fresh)).write.mode("overwrite").parquet(f"{path}/batch={number}")


def run_activity_sessions(events: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Take in all events that a stream has ready, stop, and return the bursts.

    The table at ``path`` belongs to the stream of ``checkpoint``; a later run
    with both goes on where this one stopped.
    """
    write_each(events, lambda batch, number: add_events(batch, path, number), checkpoint)
    return read_bursts(events.sparkSession, path)
