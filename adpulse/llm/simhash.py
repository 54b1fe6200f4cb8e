"""SimHash near-deduplication with bit-sliced comparison.

A document's fingerprint has a bit set where over half of its shingle hashes have it.
Documents whose fingerprints differ in few bits are linked, and every document gets
the smallest document id it reaches over links.

Candidates meet by exact parts: the 64 bits are cut into ``radius + 2`` blocks, and two
fingerprints within the radius agree on at least two whole blocks, so each distinct
fingerprint is dealt once per pair of blocks.  A task stores the fingerprints it
compares as vertical bit planes: one machine word holds the same bit of 64
fingerprints, and a carry-save counter adds up 64 distances at once.  Words in which
all 64 distances exceed the radius are abandoned early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.components import smallest_reachable
from adpulse.session import checkpointed

HASH_SEED = 42
BLOCK_ROWS = 4096     # larger buckets are cut into blocks that are compared pair by pair
TILE_ROWS = 512       # small buckets are compared together up to this many rows
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_SLICE = 50_000       # shingle hashes counted at once


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of UTF-8 text; A-Z count as a-z, words end at ASCII white space, no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(words, lambda end, w: end + 1 + len(w), initial=-1))[1:]
    starts = [0] + [e + 1 for e in ends[:-1]]
    digest = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], "<u8")
    counts = np.zeros(64, "int64")
    for i in range(0, len(hashes), _SLICE):
        bits = np.unpackbits(hashes[i:i + _SLICE].view("uint8").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype="uint32")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed long) of every row; NULL text counts as empty."""
    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([columns.schema.fields[0], T.StructField("print", T.LongType())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([simhash(t.as_py() or b"", shingle_words) for t in b.column("text")], "uint64")
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(prints.view("int64"))], names=["id", "print"])

    return columns.mapInArrow(per_batch, schema)


def neighbours(prints: np.ndarray, radius: int) -> dict[int, int]:
    """For each fingerprint with others within ``radius`` bits: a bit set of their positions, its own included."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.unpackbits(prints.astype("<u8").view("uint8").reshape(n, 8), axis=1, bitorder="little").T
    padded = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, width * 64 - n))))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view("<u8")
    own = bits.astype("uint64") * _ALL
    row, word = (x.ravel() for x in np.indices((n, width)))
    # The counters start so high that they overflow on exceeding the radius.
    size = max(1, radius.bit_length())
    offset = (1 << size) - 1 - radius
    counters = [np.full(n * width, _ALL if offset >> k & 1 else 0, "uint64") for k in range(size)]
    over = np.zeros(n * width, "uint64")
    for plane in range(64):
        carry = planes[plane][word] ^ own[plane][row]
        for counter in counters:
            high = counter & carry
            counter ^= carry
            carry = high
        over |= carry
        if plane % 8 == 7 and plane > 8:
            open_words = np.flatnonzero(over != _ALL)
            if 2 * len(open_words) < len(over):
                row, word, over = row[open_words], word[open_words], over[open_words]
                counters = [c[open_words] for c in counters]
    near = ~over
    if n % 64:
        near[word == width - 1] &= np.uint64((1 << n % 64) - 1)
    found: dict[int, int] = {}
    some = np.flatnonzero(near)
    for i, w, mask in zip(row[some].tolist(), word[some].tolist(), near[some].tolist()):
        found[i] = found.get(i, 0) | mask << 64 * w
    return {i: mask for i, mask in found.items() if mask != 1 << i}


def groups(near: dict[int, int]) -> Iterator[list[int]]:
    """Connected groups of positions."""
    left = sum(1 << i for i in near)
    while left:
        todo, members = left & -left, []
        while todo:
            bit = todo & -todo
            i = bit.bit_length() - 1
            members.append(i)
            left &= ~bit
            todo = (todo | near[i]) & left
        yield members


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list]]:
    """Fingerprints and ids of whole buckets, small ones together; rows alone in their bucket are left out."""
    held: list[pa.Table] = []

    def cut(table: pa.Table, last: bool) -> tuple[list, pa.Table]:
        keys = [table[c].to_numpy() for c in ("key", "block", "against")]
        change = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        starts = np.concatenate([[0], change])
        end = table.num_rows if last else int(starts[-1])
        sizes = np.diff(np.append(starts, table.num_rows))
        prints, ids = table["print"].to_numpy().view("uint64"), table["id"]
        tiles, rows, count = [], [], 0
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            if start >= end:
                break
            rows.append(np.arange(start, start + size))
            count += size
            if count >= TILE_ROWS:
                tiles.append(np.concatenate(rows))
                rows, count = [], 0
        if rows:
            tiles.append(np.concatenate(rows))
        return [(prints[t], ids.take(pa.array(t)).to_pylist()) for t in tiles], table.slice(end)

    for b in batches:
        held.append(pa.Table.from_batches([b]))
        tiles, rest = cut(pa.concat_tables(held).combine_chunks(), last=False)
        held = [rest] if rest.num_rows else []
        yield from tiles
    if held:
        yield from cut(pa.concat_tables(held).combine_chunks(), last=True)[0]


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """``a``, ``b``: links that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per fingerprint: ``print`` and the ``id`` standing for it.
    A task emits one link per fingerprint to the smallest id of its group, never all pairs.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << bit for k in pair for bit in range(edges[k], edges[k + 1])) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("id", "print", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK_ROWS).select(
        "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print", F.lit(7)), F.col("blocks")).cast("int")
    dealt = (keyed.join(large, "key", "left")
             .withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0)))))
             .select("key", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("against"), "print", "id")
             .repartition("key", "block", "against").sortWithinPartitions("key", "block", "against"))
    id_field = distinct.schema["id"]
    schema = T.StructType([T.StructField("a", id_field.dataType), T.StructField("b", id_field.dataType)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, ids in _tiles(batches):
            pairs = set()
            for members in groups(neighbours(prints, radius)):
                lowest = min(ids[i] for i in members)
                pairs.update((ids[i], lowest) for i in members if ids[i] != lowest)
            if pairs:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in pairs])

    return dealt.mapInArrow(compare, schema)


def near_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at
    most ``radius`` bits, the document's own included.  Equal fingerprints are compared
    once, whatever their number.  NULL and empty texts have the fingerprint zero and
    link like any other.  Rows without an id join the group of their fingerprint but
    make no links; their ``component_id`` is NULL if no document with an id shares it.
    Rows that repeat an id count as one document.
    """
    marked = checkpointed(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = marked.groupBy("print").agg(F.min("id").alias("id")).where(F.col("id").isNotNull())
    reached = smallest_reachable(links(distinct, radius))
    by_print = distinct.join(reached, distinct["id"] == reached["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return marked.join(by_print, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one of each group of near copies, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id are judged each by
    itself.  A row without an id stays only if all of its group have none.  Of rows equal in
    id and text one stays.
    """
    content = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.md5(F.concat_ws(":", F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("-")), content))
    tagged = docs.select(F.struct(key.alias("key"), F.col(f"`{id_col}`").alias("id")).alias("row"), F.col(f"`{text_col}`").alias("text"))
    marked = checkpointed(fingerprints(tagged, shingle_words, "row", "text"))
    distinct = marked.select("print", F.col("print").alias("id")).distinct()
    reached = smallest_reachable(links(distinct, radius))
    group = F.coalesce("component", "print").alias("group")
    kept = marked.join(reached, marked["print"] == reached["node"], "left").groupBy(group).agg(
        F.min_by("id.key", F.struct(F.col("id.id").isNull(), "id.id", "id.key")).alias("kept"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(kept, rows["key"] == kept["kept"], "left_semi").withColumn("copy", first).where("copy = 1").select("row.*")
