"""Pack tokenised texts into training sequences of several context sizes.

Each task streams its texts. Whole windows of the largest size are cut off
long texts at once. Every remainder is routed to the smallest context size
that holds it, and windows are packed from the longest remainder down: a gap
left in a long window is filled with the longest remainders of the shorter
sizes that fit, and closed exactly by cutting one of them. So every sequence
is full, but for the last one of a task. Finished sequences of all sizes are
dealt to step groups that hold the same number of tokens each.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlink.llm.tokens import Encoder, read_ranks

CONTEXT_SIZES = (256, 512, 1024)
STEP_WINDOWS = 64
END_OF_TEXT = 0
# Remainders a task holds back, so that gaps find one that fits.
POOL = 4096
BATCH_PIECES = 512
ID_BYTES = 4


class Piece(NamedTuple):
    """Some consecutive ids of one text."""

    length: int
    number: int  # tells apart pieces of one length
    key: object
    start: int
    text_tokens: int
    ids: bytes

    def cut(self, length: int, number: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        at = length * ID_BYTES
        return (self._replace(length=length, ids=self.ids[:at]),
                Piece(self.length - length, number, self.key, self.start + length,
                      self.text_tokens, self.ids[at:]))


class Packer:
    """Packs the pieces of one task; ``put`` and ``finish`` yield output rows."""

    def __init__(self, sizes: tuple[int, ...], task: int):
        self.sizes, self.pool, self.pieces = sorted(sizes), [], 0
        self.sequence = self.step = task << 33
        self.step_tokens = STEP_WINDOWS * self.sizes[-1]
        self.open_steps: dict[int, int] = {}

    def _number(self) -> int:
        self.pieces += 1
        return self.pieces

    def _rows(self, pieces: list[Piece], size: int) -> Iterator[tuple]:
        step = next((s for s, room in self.open_steps.items() if room >= size), None)
        if step is None:
            step, self.step = self.step, self.step + 1
            self.open_steps[step] = self.step_tokens
        self.open_steps[step] -= size
        if not self.open_steps[step]:
            del self.open_steps[step]
        offset = 0
        for p in pieces:
            yield (p.key, p.start, p.length, p.ids, p.text_tokens, self.sequence, offset, size, step)
            offset += p.length
        self.sequence += 1

    def put(self, key: object, ids: bytes) -> Iterator[tuple]:
        """Take one text's ids; whole largest windows leave at once."""
        total, largest = len(ids) // ID_BYTES, self.sizes[-1]
        whole = total - total % largest
        for start in range(0, whole, largest):
            part = ids[start * ID_BYTES:(start + largest) * ID_BYTES]
            yield from self._rows([Piece(largest, 0, key, start, total, part)], largest)
        if whole < total:
            insort(self.pool, Piece(total - whole, self._number(), key, whole, total,
                                    ids[whole * ID_BYTES:]))
        if len(self.pool) >= POOL:
            yield from self._pack(POOL // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _pack(self, keep: int) -> Iterator[tuple]:
        """Fill windows until only ``keep`` pieces are left in the pool."""
        while len(self.pool) > keep:
            window = [self.pool.pop()]
            size = next(s for s in self.sizes if s >= window[0].length)
            gap = size - window[0].length
            while gap and self.pool:
                fits = bisect_right(self.pool, (gap + 1,)) - 1
                if fits >= 0:
                    piece = self.pool.pop(fits)
                else:
                    piece, rest = self.pool.pop(0).cut(gap, self._number())
                    insort(self.pool, rest)
                window.append(piece)
                gap -= piece.length
            yield from self._rows(window, size)


def pack(texts: DataFrame, key: str, text: str = "text", tokenizer_file: str | None = None,
         sizes: tuple[int, ...] = CONTEXT_SIZES, end_id: int = END_OF_TEXT) -> DataFrame:
    """Every text's ids, followed by ``end_id``, packed into sequences.

    Returns one row per piece: the key column, ``start`` (ids of the text
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``text_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``context_size`` and ``step_group``. Each id is in exactly one piece. A
    null text counts as empty and is its end id alone. Keys may be null or
    repeat; every row is packed. Other columns are ignored.
    """
    if any(s < 1 or s & (s - 1) for s in sizes):
        raise ValueError("context sizes must be powers of two")
    key_type, ranks = texts.schema[key].dataType, read_ranks(tokenizer_file)
    schema = T.StructType([
        T.StructField(key, key_type), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("text_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("context_size", T.LongType()),
        T.StructField("step_group", T.LongType())])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(ranks), Packer(sizes, TaskContext.get().partitionId())
        end = end_id.to_bytes(ID_BYTES, "little")
        kind, rows = pa.null(), []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 5]
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            kind = batch.column(0).type
            for name, value in zip(batch.column(0), batch.column(1), strict=True):
                rows.extend(packer.put(name.as_py(), encoder.ids(value.as_py() or "") + end))
                if len(rows) >= BATCH_PIECES:
                    yield batch_of(rows)
                    rows = []
        for row in packer.finish():
            rows.append(row)
            if len(rows) >= BATCH_PIECES:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    return texts.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")) \
        .mapInArrow(run, schema)
