"""Read the system's tables from a folder of Parquet files.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reading with the declared schema keeps column types stable
whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docketflow import schema as S

TABLE_SCHEMAS: dict[str, StructType] = {
    "case_documents": S.DOCUMENTS_SCHEMA,
    "crm_records": S.CRM_SCHEMA,
    "landing_events": S.LANDING_SCHEMA,
    "stream_batches": S.STREAM_BATCH_SCHEMA,
    "case_events": S.EVENTS_SCHEMA,
    "reminder_ledger": S.LEDGER_SCHEMA,
    "reminder_intervals": S.INTERVALS_SCHEMA,
    "send_attempts": S.SEND_ATTEMPTS_SCHEMA,
    "failed_payloads": S.FAILED_PAYLOADS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).case_events``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
