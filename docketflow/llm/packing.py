"""Harmonic packing of tokenised documents into fixed-length sequences.

Documents are sorted into classes of reciprocal capacity: class ``k`` holds
those of which ``k`` fit into a sequence, but not ``k + 1``.  Whenever a class
holds ``k`` documents, they fill a sequence as they are, and the next
document is cut to close what room is left.  Every task does this by itself,
with no exchange.  What remains at its end closes as full sequences and
shorter ones whose length is a power of two, so nothing is padded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketflow.llm.batches import slices
from docketflow.llm.wordtable import shared_word_table

CAPACITY = 4096
#: The class of the shortest documents.  Further ones follow where room is left,
#: so that empty documents do not make up whole sequences.
MOST_DOCUMENTS = 64
END_ID = 2
PIECE_BATCH = 2_000
#: Text bytes whose words are looked up together.
TEXT_BYTES = 8 << 20


class Piece(NamedTuple):
    """A part of a document: where it starts, its ids and the ids of the whole document."""

    key: object
    start: int
    ids: np.ndarray
    total: int

    def divide(self, length: int) -> tuple[Piece, Piece | None]:
        """The first ``length`` ids, and the rest if there is any."""
        if len(self.ids) <= length:
            return self, None
        rest = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), rest


def fill(pieces: Iterable[Piece], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Full sequences of pieces, and at the end the rest in sequences of ``tail_sizes``."""
    waiting: dict[int, list[Piece]] = defaultdict(list)
    sequence: list[Piece] = []
    room = 0
    for piece in pieces:
        while piece:
            if room:
                head, piece = piece.divide(room)
                sequence.append(head)
                room -= len(head.ids)
            elif len(piece.ids) >= capacity:
                head, piece = piece.divide(capacity)
                sequence = [head]
            else:
                count = min(capacity // len(piece.ids), MOST_DOCUMENTS)
                waiting[count].append(piece)
                piece = None
                if len(waiting[count]) < count:
                    continue
                sequence = waiting.pop(count)
                room = capacity - sum(len(p.ids) for p in sequence)
            if not room:
                yield sequence
                sequence = []
    rest = sorted([*sequence, *(p for group in waiting.values() for p in group)], key=lambda p: -len(p.ids))
    for size in tail_sizes(sum(len(p.ids) for p in rest), capacity):
        sequence = []
        while size:
            head, left = rest.pop(0).divide(size)
            sequence.append(head)
            size -= len(head.ids)
            if left:
                rest.insert(0, left)
        yield sequence


def tail_sizes(total: int, capacity: int = CAPACITY) -> list[int]:
    """Sequence lengths that add up to ``total``: rising powers of two, then full ones.

    The shortest come first: they get the start of a long document, not the end of one.
    """
    return [1 << i for i in range(capacity.bit_length() - 1) if total >> i & 1] + [capacity] * (total // capacity)


def pack(docs: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: the key, ``start`` and ``length`` in its document,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.

    Each document ends in ``END_ID``; a null text is that id alone.  The
    tokenizer must drop white space and never join words across it.  Rows
    are packed one by one, so repeated rows and null keys need no care, and
    other columns are ignored.
    """
    schema = T.StructType(
        [
            T.StructField(key, docs.schema[key].dataType),
            *(T.StructField(n, T.LongType()) for n in ("start", "length")),
            T.StructField("ids", T.BinaryType()),
            *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset")),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_word_table(tokenizer_json)
        kind = None

        def documents() -> Iterator[Piece]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("_key").type
                for part in slices(batch, "_text", TEXT_BYTES):
                    ids, bounds = table.encode(part.column("_text"))
                    for name, start, end in zip(part.column("_key").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                        yield Piece(name, 0, np.append(ids[start:end], np.int32(END_ID)), end - start + 1)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

        rows: list[tuple] = []
        first = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(fill(documents()), first):
            offset = 0
            for p in sequence:
                rows.append((p.key, p.start, len(p.ids), p.ids.astype("<i4").tobytes(), p.total, number, offset))
                offset += len(p.ids)
            if len(rows) >= PIECE_BATCH:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)
