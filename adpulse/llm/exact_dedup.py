"""Exact deduplication by Grace hashing: equal documents meet in one bucket and are compared in full.

Two texts are equal when they are identical without white space.  Every task first
collapses the copies inside its own input, so a text that fills a third of the
corpus crosses the network once per task.  Rows are then dealt by content hash.
Within a task, records beyond the memory budget are partitioned by further hash
bits into spill files, again and again until a bucket fits; a bucket's
open-addressing table compares complete contents, never hashes alone.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = b" \t\n\v\f\r"
BUCKET_BYTES = 48_000_000   # records held in memory before they are spilled
FANOUT_BITS = 4             # each level deals its records to 16 spill files


def contents(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8 without white space; NULL counts as empty."""
    return [(t or b"").translate(None, WHITE_SPACE) for t in texts.cast(pa.binary()).to_pylist()]


def first_copies(keys: list[bytes], hashes: np.ndarray) -> np.ndarray:
    """For each record the index of the first one with the same content.

    An open-addressing table with linear probing holds record numbers; a slot
    matches only when the complete contents are equal.
    """
    mask = (1 << max(4, (2 * len(keys)).bit_length())) - 1
    slots = [-1] * (mask + 1)
    first = np.empty(len(keys), "int64")
    for i, (key, at) in enumerate(zip(keys, (hashes & np.uint64(mask)).tolist())):
        while (other := slots[at]) >= 0 and keys[other] != key:
            at = (at + 1) & mask
        if other < 0:
            slots[at] = other = i
        first[i] = other
    return first


def collapse(records: pa.Table) -> pa.Table:
    """One record per content: longest original text, then smallest id; ``copies`` add up."""
    records = records.combine_chunks()
    if records.num_rows < 2:
        return records
    texts = records["text"].chunk(0)
    hashes = records["bucket"].to_numpy().view("uint64")
    first = first_copies(contents(texts), hashes)
    if len(np.unique(first)) == len(first):
        return records
    chars, ids = records["chars"].to_pylist(), records["id"].to_pylist()
    best: dict[int, int] = {}
    totals: dict[int, int] = {}
    for i, (group, copies) in enumerate(zip(first.tolist(), records["copies"].to_pylist())):
        totals[group] = totals.get(group, 0) + copies
        j = best.setdefault(group, i)
        if i != j and _rank(chars, ids, i) < _rank(chars, ids, j):
            best[group] = i
    kept = records.take(pa.array(list(best.values()), pa.int64()))
    at = kept.schema.get_field_index("copies")
    return kept.set_column(at, "copies", pa.array([totals[g] for g in best], pa.int64()))


def _rank(chars: list, ids: list, i: int) -> tuple:
    return -chars[i], ids[i] is None, ids[i] if ids[i] is not None else 0


def grace(records: Iterator[pa.Table], level: int = 0, budget: int = BUCKET_BYTES) -> Iterator[pa.Table]:
    """Collapse a stream of records of any size in bounded memory."""
    held: list[pa.Table] = []
    size, files, writers = 0, [], []

    def spill(table: pa.Table) -> None:
        if not files:
            files.extend(tempfile.TemporaryFile() for _ in range(1 << FANOUT_BITS))
            writers.extend(pa.ipc.new_stream(f, table.schema) for f in files)
        bits = table["bucket"].to_numpy().view("uint64") >> np.uint64(60 - FANOUT_BITS * level)
        for part, writer in enumerate(writers):
            rows = np.flatnonzero(bits % np.uint64(1 << FANOUT_BITS) == part)
            if len(rows):
                writer.write_table(table.take(pa.array(rows)))

    for table in records:
        held.append(collapse(table))
        size += held[-1].nbytes
        if size > budget:
            held = [collapse(pa.concat_tables(held))]
            size = held[0].nbytes
            if size > budget // 2 and level < 64 // FANOUT_BITS - 1:
                spill(held[0])
                held, size = [], 0
    if held and not files:
        yield collapse(pa.concat_tables(held))
        return
    for table in held:
        spill(table)
    for file, writer in zip(files, writers):
        writer.close()
        file.seek(0)
        with pa.ipc.open_stream(file) as reader:
            yield from grace((pa.Table.from_batches([b]) for b in reader), level + 1, budget)
        file.close()


def _distinct(docs: DataFrame, id_col: str, text_col: str, row_wanted: bool) -> DataFrame:
    """One record per content: ``id``, ``copies``, ``text_sha256`` and, if wanted, the whole ``row``."""
    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] if row_wanted and len(docs.columns) > 1 else []
    records = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *others,
                          F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("chars"),
                          F.lit(1).cast("long").alias("copies"))
    id_field, text_field, *row_field = records.schema.fields[:2 + len(others)]
    longs = [T.StructField(n, T.LongType()) for n in ("chars", "copies", "bucket")]
    dealt = T.StructType([id_field, text_field, *row_field, *longs])
    result = T.StructType([id_field, *([text_field] if row_wanted else []), *row_field, longs[1], T.StructField("text_sha256", T.StringType())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed():
            for b in batches:
                h = np.array([xxhash.xxh64_intdigest(c) for c in contents(b.column("text"))], "uint64")
                yield pa.Table.from_batches([b]).append_column("bucket", pa.array(h.view("int64")))
        for table in grace(hashed()):
            yield from table.to_batches(max_chunksize=5000)

    def across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grace(pa.Table.from_batches([b]) for b in batches):
            for b in table.to_batches(max_chunksize=5000):
                digests = pa.array([hashlib.sha256(c).hexdigest() for c in contents(b.column("text"))], pa.string())
                b = b.append_column("text_sha256", digests)
                yield b.select([f.name for f in result.fields])

    return records.mapInArrow(within_task, dealt).repartition("bucket").mapInArrow(across_tasks, result)


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns: of equal texts the longest original, then the smallest id.

    A NULL text equals an empty one.  Of rows repeated in full, one stays.  A NULL id
    ranks last.  An empty table stays empty.
    """
    kept = _distinct(docs, id_col, text_col, row_wanted=True)
    return kept.select([F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which document stands for it.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of
    the text without white space).  Rows are matched to their group by that digest;
    a group of any size is split over tasks by Spark's skew-join handling.
    """
    groups = _distinct(docs, id_col, text_col, row_wanted=False).select(
        F.col("id").alias("keep_id"), F.col("copies").alias("group_size"), "text_sha256")
    members = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([members.schema.fields[0], T.StructField("text_sha256", T.StringType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            digest = pa.array([hashlib.sha256(c).hexdigest() for c in contents(b.column("text"))], pa.string())
            yield pa.RecordBatch.from_arrays([b.column("id"), digest], names=["id", "text_sha256"])

    return members.mapInArrow(digests, schema).join(groups, "text_sha256").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
