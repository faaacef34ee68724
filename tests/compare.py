"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = [
    "case_documents",
    "crm_records",
    "landing_events",
    "stream_batches",
    "case_events",
    "reminder_ledger",
    "reminder_intervals",
    "send_attempts",
    "failed_payloads",
    "client_purchases",
    "case_notes",
]


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(value.timestamp()) * 1_000_000 + value.microsecond)
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 5)
    return value


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = Counter()
    timestamp_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    names = df.columns
    for row in df.select(*cols).collect():
        out[
            tuple(
                ("ts", row[i]) if names[i] in timestamp_cols and row[i] is not None else _norm(row[i])
                for i in range(len(names))
            )
        ] += 1
    return out


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], Counter]:
    con = duck_connection(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())
    return names, out


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    names, expected = duck_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
