"""Substring deduplication by seed and extend: passages that occur more than once are removed.

A passage counts from ``window`` words on.  Seeds are winnowed anchors: of the short
word sequences inside a window the one with the smallest hash, so equal windows have
the same anchor at the same place.  Neighbouring windows with one anchor form a run,
the anchor extended both ways as far as it is the smallest.

Anchors are counted over the corpus first.  Most occur once and drop out.  If all runs of
an anchor are equal in full, the whole run repeats.  Only where runs of one anchor
differ, as at the edges of a passage, their windows are compared one by one.
Overlapping repeated windows join into the longest repeats.  All counts are
pre-aggregated sums, so a passage in a third of all documents gathers nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpointed

ANCHOR_WORDS = 10
SLICE_BYTES = 4_000_000     # text processed at once
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_PLACE_BITS = 24


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Words:
    """Words of several texts in one row, with hashes of any word sequence."""

    def __init__(self, texts: list[bytes]):
        split = [t.split() for t in texts]
        self.sizes = np.fromiter(map(len, split), "int64", len(split))
        self.ends = np.cumsum(self.sizes)
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(w) for words in split for w in words), "uint64", int(self.sizes.sum()))
        n = len(hashes)
        powers, inverses = np.full(n + 1, _BASE, "uint64"), np.full(n + 1, pow(_BASE, -1, 1 << 64), "uint64")
        powers[0] = inverses[0] = 1
        self.inverses = np.multiply.accumulate(inverses)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * np.multiply.accumulate(powers)[:n]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """All runs as text number, first window (word in its text), number of windows, anchor hash, hash of the whole run."""
    n = int(words.ends[-1]) if len(words.ends) else 0
    if n < window:
        return tuple(np.empty(0, t) for t in ("int64", "int64", "int64", "uint64", "uint64"))
    grams = np.arange(n - ANCHOR_WORDS + 1)
    bits = np.uint64(max(_PLACE_BITS, n.bit_length()))
    # The hash decides, then the place: one minimum finds both, and of equal hashes the leftmost.
    least = words.hashes(grams, grams + ANCHOR_WORDS) >> bits << bits | grams.astype("uint64")
    span, width = window - ANCHOR_WORDS + 1, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(words.sizes)), words.sizes)[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + window <= words.ends[text])
    if not len(starts):
        return runs(Words([]), window)
    text, anchor = text[starts], (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype("int64")
    first = np.append(0, np.flatnonzero((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])) + 1)
    counts = np.diff(np.append(first, len(starts)))
    low, anchor, text = starts[first], anchor[first], text[first]
    whole = words.hashes(low, low + counts + window - 1) + mixed((counts * 64 + anchor - low).astype("uint64"))
    return text, low - (words.ends - words.sizes)[text], counts, words.hashes(anchor, anchor + ANCHOR_WORDS), whole


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut to about ``SLICE_BYTES`` of text, with their texts."""
    for b in batches:
        start, size, texts = 0, 0, []
        for i, text in enumerate(b.column("text")):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= SLICE_BYTES or i == b.num_rows - 1:
                yield b.slice(start, i + 1 - start), texts
                start, size, texts = i + 1, 0, []


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without its repeated passages.

    Columns: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the words that stay,
    joined by one space.  A word goes if a window of ``window`` words around it occurs
    anywhere else, in the same document too.  Words end at ASCII white space and are
    compared as they are.  NULL and empty texts have no words.  Rows repeated in full
    are copies of each other and lose their words alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).cast("binary").alias("text"))
    id_field, print_field, _ = texts.schema.fields
    longs = [T.StructField(n, T.LongType()) for n in ("start", "windows", "anchor", "whole")]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, slice_texts in _sliced(batches):
            text, start, count, anchor, whole = runs(Words(slice_texts), window)
            at = pa.array(text)
            columns = [b.column("id").take(at), b.column("print").take(at), pa.array(start), pa.array(count),
                       pa.array(anchor.view("int64")), pa.array(whole.view("int64"))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "print", "start", "windows", "anchor", "whole"])

    seeds = texts.mapInArrow(find_runs, T.StructType([id_field, print_field, *longs]))
    shared = (seeds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
              .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("equal")))
    found = checkpointed(seeds.drop("whole").join(shared, "anchor").select(
        "id", "print", F.col("start").cast("int"), F.col("windows").cast("int"), "equal"))

    def with_places(places: DataFrame, how: str) -> DataFrame:
        """Texts joined with ``places``, the starts and numbers of windows found in each."""
        by_text = places.groupBy(F.col("id").alias("of_id"), F.col("print").alias("of_print")).agg(
            F.collect_list(F.struct("start", "windows")).alias("places"))
        same = texts["id"].eqNullSafe(by_text["of_id"]) & texts["print"].eqNullSafe(by_text["of_print"])
        return texts.join(by_text, same, how).select("id", "print", "text", "places")

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, slice_texts in _sliced(batches):
            words = Words(slice_texts)
            places = [sorted({(p["start"], p["windows"]) for p in row}) for row in b.column("places").to_pylist()]
            text = np.repeat(np.arange(len(places)), [sum(n for _, n in row) for row in places])
            start = np.concatenate([np.arange(s, s + n) for row in places for s, n in row])
            at = start + (words.ends - words.sizes)[text]
            half = window // 2  # two hashes: 128 bits tell any number of windows apart
            columns = [b.column("id").take(pa.array(text)), b.column("print").take(pa.array(text)), pa.array(start, pa.int32()),
                       pa.array(words.hashes(at, at + half).view("int64")), pa.array(words.hashes(at + half, at + window).view("int64"))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "print", "start", "head", "tail"])

    windows = with_places(found.where("not equal"), "inner").mapInArrow(single_windows, T.StructType(
        [id_field, print_field, T.StructField("start", T.IntegerType()), T.StructField("head", T.LongType()), T.StructField("tail", T.LongType())]))
    repeated = windows.groupBy("head", "tail").count().where("count > 1").select("head", "tail")
    single = windows.join(repeated, ["head", "tail"]).select("id", "print", "start", F.lit(1).alias("windows"))
    result = T.StructType([id_field, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, slice_texts in _sliced(batches):
            sizes, removed, kept = [], [], []
            for text, places in zip(slice_texts, b.column("places")):
                words = text.split()
                sizes.append(len(words))
                gone = np.zeros(len(words), bool)
                for p in places.as_py() or []:
                    gone[p["start"]:p["start"] + p["windows"] + window - 1] = True
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            columns = [b.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in result.fields])

    every = found.where("equal").drop("equal").unionByName(single)
    return with_places(every, "left").mapInArrow(cut, result).withColumnRenamed("id", id_col)
