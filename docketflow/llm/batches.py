"""Columns computed in Arrow batches, bounded samples and written results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text bytes that one call of a batch function gets at most, beside a single longer text.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts (or lists of ids) of each piece hold at
    most ``most`` bytes; a longer one stands alone."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes):
        if total + size > most and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, after which the Python process gives unused memory back: it stays alive for later tasks."""

    def then(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return then


def add_columns(
    df: DataFrame,
    text: str,
    build: Callable[[], Callable[[pa.RecordBatch], Sequence]],
    fields: T.StructType,
) -> DataFrame:
    """``df`` with columns computed from whole rows, in one pass and no shuffle.

    ``build`` runs once per task and returns a function from a record batch
    to one sequence per field.  A column of ``df`` that has the name of a new
    field, in either case, is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for piece in slices(batch, text):
                made = [
                    x.cast(arrow_type(f.dataType)) if isinstance(x, pa.Array) else pa.array(x, arrow_type(f.dataType))
                    for x, f in zip(compute(piece), fields, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(piece.column(n) for n in names), *made], names=[*names, *(f.name for f in fields)]
                )

    return df.mapInArrow(frugal(run), T.StructType([*kept, *fields]))


def arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return {
        T.StringType: pa.string(),
        T.BinaryType: pa.binary(),
        T.BooleanType: pa.bool_(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
    }[type(kind)]


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key as text, modulo ``divisor``; a null key counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))), F.lit(divisor))


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of their keys: the same rows
    on every run and in every partitioning."""
    return df.orderBy(F.xxhash64(*keys), *keys).limit(size)


def word_starts(lengths: Sequence[int]) -> np.ndarray:
    """Start offsets of consecutive runs with these lengths, and the end."""
    return np.concatenate(([0], np.cumsum(np.asarray(lengths, dtype=np.int64))))


def byte_trigrams(data: bytes, buckets: int) -> np.ndarray:
    """Hash bucket of each byte trigram; ``buckets`` is a power of two."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
    return codes >> np.uint32(33 - buckets.bit_length())
