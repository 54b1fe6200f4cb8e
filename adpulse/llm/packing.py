"""Pack documents into fixed-length training sequences with bounded memory.

Each task keeps a fixed number of open windows.  A document's full-length runs
become sequences of their own; its remainder goes to the open window it fits best.
When it fits none, its head tops up the fullest window, which is then emitted full,
and the rest takes the free place.  The few windows still open at the end of each
task are merged in a second, small step, whose own last rest is cut into powers
of two, lengths that need no padding.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.byte_bpe import ByteEncoder
from adpulse.session import new_work_dir

ID_BYTES = 4
MERGED_TASKS = 64         # tasks whose leftovers are merged together
BATCH_BYTES = 16_000_000  # ids per Arrow batch sent back to Spark
_FIRST_MERGED = 1 << 62   # sequence ids of merged leftovers start here


class OpenWindows:
    """At most ``count`` windows of ``length`` ids being filled; full ones go to ``emit``."""

    def __init__(self, length: int, count: int, emit):
        self.length, self.count, self.emit = length, count, emit
        self.gaps: list[tuple[int, int]] = []  # (free ids, window), smallest gap first
        self.pieces: dict[int, list] = {}
        self.opened = 0

    def add(self, doc, start: int, ids: bytes, doc_tokens: int) -> None:
        """Place ``ids``, the document's ids from ``start`` on."""
        full = self.length * ID_BYTES
        while len(ids) >= full:
            self.emit([(doc, start, ids[:full], doc_tokens)])
            start, ids = start + self.length, ids[full:]
        while ids:
            size = len(ids) // ID_BYTES
            at = bisect_left(self.gaps, (size, -1))
            if at < len(self.gaps):                  # the smallest gap that takes it whole
                gap, window = self.gaps.pop(at)
            elif len(self.gaps) < self.count:
                gap, window = self.length, self.opened
                self.opened += 1
            else:                                    # top up the fullest
                gap, window = self.gaps.pop(0)
            part = ids[:gap * ID_BYTES]
            self.pieces.setdefault(window, []).append((doc, start, part, doc_tokens))
            taken = len(part) // ID_BYTES
            if taken == gap:
                self.emit(self.pieces.pop(window))
            else:
                insort(self.gaps, (gap - taken, window))
            start, ids = start + taken, ids[len(part):]

    def rest(self) -> list:
        """The pieces of the windows still open, fullest window first."""
        return [piece for _, window in self.gaps for piece in self.pieces[window]]


class _Rows:
    """Collects pieces and hands them back as Arrow batches of bounded size."""

    def __init__(self, first_sequence: int, id_type: pa.DataType):
        self.sequence, self.id_type = first_sequence, id_type
        self.clear()

    def clear(self) -> None:
        self.columns: list[list] = [[], [], [], [], [], [], []]
        self.size = 0

    def put(self, pieces: list, sequence: int | None) -> None:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            taken = len(ids) // ID_BYTES
            for column, value in zip(self.columns, (doc, start, taken, doc_tokens, sequence, offset, ids)):
                column.append(value)
            offset += taken
            self.size += len(ids) + 64

    def window(self, pieces: list) -> None:
        self.put(pieces, self.sequence)
        self.sequence += 1

    def flush(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if self.size >= least:
            types = [self.id_type] + [pa.int64()] * 5 + [pa.binary()]
            names = ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(self.columns, types)], names=names)
            self.clear()


def _cut_rest(pieces: list, length: int, emit) -> None:
    """Join the last pieces into full windows, then into windows whose length is a power of two."""
    left = sum(len(p[2]) for p in pieces) // ID_BYTES
    window, free = [], 0
    for doc, start, ids, doc_tokens in pieces:
        while ids:
            if not free:
                free = length if left >= length else 1 << (left.bit_length() - 1)
                left -= free
            part = ids[:free * ID_BYTES]
            taken = len(part) // ID_BYTES
            window.append((doc, start, part, doc_tokens))
            start, ids, free = start + taken, ids[len(part):], free - taken
            if not free:
                emit(window)
                window = []


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, open_windows: int = 64, end_id: int = 0) -> DataFrame:
    """Sequences of at most ``length`` token ids, one row per piece of a document.

    Columns: ``id_col``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``ids``
    (binary, little-endian unsigned 32-bit).  Every document ends with ``end_id``; a
    NULL or empty text is that id alone.  Sequences are full or have a power of two
    as length.  Repeated rows are packed once each, rows without an id too; an empty
    table gives no rows; other columns are ignored.

    The pieces are written once to the shared work folder, so that a lost executor
    cannot change which ids went into which sequence.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("doc", id_type)]
                          + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
                          + [T.StructField("ids", T.BinaryType()), T.StructField("task", T.LongType())])
    end = np.array([end_id], "<u4").tobytes()

    def with_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for b in batches:
            yield b.append_column("task", pa.array(np.full(b.num_rows, task, "int64")))

    def encode_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, windows = None, None, None
        for batch in batches:
            if rows is None:
                encoder = ByteEncoder(tokenizer_file)
                rows = _Rows(TaskContext.get().partitionId() << 32, batch.column(0).type)
                windows = OpenWindows(length, open_windows, rows.window)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                windows.add(doc, 0, ids, len(ids) // ID_BYTES)
                yield from rows.flush(BATCH_BYTES)
        if rows is not None:
            rows.put(windows.rest(), None)
            yield from rows.flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, windows = None, None
        for batch in batches:
            if rows is None:
                rows = _Rows(_FIRST_MERGED + (TaskContext.get().partitionId() << 32), batch.column(0).type)
                windows = OpenWindows(length, open_windows, rows.window)
            for doc, start, doc_tokens, ids in zip(*(batch.column(n).to_pylist() for n in ("doc", "start", "doc_tokens", "ids"))):
                windows.add(doc, start, ids, doc_tokens)
                yield from rows.flush(BATCH_BYTES)
        if rows is not None:
            _cut_rest(windows.rest(), length, rows.window)
            yield from rows.flush()

    path = new_work_dir(spark, "packing")
    (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
     .mapInArrow(lambda b: with_task(encode_and_pack(b)), schema).write.parquet(path))
    pieces = spark.read.schema(schema).parquet(path)
    left = (pieces.where(F.col("sequence_id").isNull())
            .withColumn("task", F.floor(F.col("task") / MERGED_TASKS))
            .repartition("task").sortWithinPartitions("task", "doc", "start", "ids"))
    merged = left.mapInArrow(merge, T.StructType(schema.fields[:-1]))
    packed = pieces.where(F.col("sequence_id").isNotNull()).drop("task").unionByName(merged)
    return packed.withColumnRenamed("doc", id_col)


def with_checksums(packed: DataFrame) -> DataFrame:
    """Replace the ``ids`` of each piece with their CRC-32, for comparing packings without their ids."""
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
