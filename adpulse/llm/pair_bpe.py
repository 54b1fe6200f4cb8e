"""BPE encoding and decoding with an index from each symbol pair to all its places.

A task takes the distinct words of an Arrow batch as one long row of symbols and notes
where every mergeable pair occurs.  Pairs are then merged in ascending rank: one merge
handles all places of its pair together and adds the pairs it creates to the index.
A pair can only arise from earlier merges, so its rank is higher than theirs and each
rank is applied once.  Documents are put together from the ids of their words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)


SLICE_CHARS = 8_000_000  # text encoded at once; more would share more words but take more memory


def token_texts(path: str) -> list[str]:
    """The text of every id of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE_CHARS``, as start and end."""
    start, size = 0, 0
    for i, length in enumerate(pc.binary_length(texts).to_pylist()):
        size += length
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + size``, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class WordBpe:
    """Vocabulary with word ends from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)  # for its normalizer and its split into words
        model = spec["model"]
        self.ids, self.word_end = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pairs = [p.split(" ") if isinstance(p, str) else p for p in model["merges"]]
        self.left = np.array([self.ids[a] for a, _ in pairs])
        self.right = np.array([self.ids[b] for _, b in pairs])
        self.merged = np.array([self.ids[a + b] for a, b in pairs])
        keys = self.left << 32 | self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def words(self, chunk: str) -> list[str]:
        """A chunk without spaces as words in the vocabulary's characters; special tokens stay whole."""
        if "<|" in chunk and self.special_pattern.search(chunk):
            parts = self.special_pattern.split(chunk)
            return [w for p in parts for w in ([p] if p in self.special else self.words(p))]
        if chunk.isascii() and chunk.isprintable():
            return _ASCII_WORDS.findall(chunk.lower())
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it doesn't merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.by_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in order, and each word's number of ids."""
        symbols = [[self.special[w]] if w in self.special else
                   [self.ids[c] for c in w[:-1]] + [self.ids[w[-1] + self.word_end]] for w in words]
        sizes = np.fromiter(map(len, symbols), "int64", len(symbols))
        symbol = np.fromiter(chain.from_iterable(symbols), "int64", int(sizes.sum()))
        n = len(symbol)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1] = before[ends - sizes] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(starts: np.ndarray) -> None:
            """Add the pairs that begin at ``starts`` to the index."""
            rank = self.ranks(symbol[starts], symbol[after[starts]])
            starts, rank = starts[rank >= 0], rank[rank >= 0]
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                starts, rank = starts[order], rank[order]
                cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
                groups = zip(rank[np.append(0, cuts)].tolist(), np.split(starts, cuts)) if len(cuts) else [(int(rank[0]), starts)]
            else:
                groups = [(int(r), starts) for r in rank]
            for r, group in groups:
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(group)

        note(np.flatnonzero(after >= 0))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            a, b = self.left[rank], self.right[rank]
            at = at[(symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping places the leftmost merge first
                taken, free = [], -1
                for p, q in zip(at.tolist(), after[at].tolist()):
                    if p != free:
                        taken.append(p)
                        free = q
                at = np.array(taken)
            if not len(at):
                continue
            second = after[at]
            following = after[second]
            symbol[at], symbol[second] = self.merged[rank], -1
            after[at] = following
            inner = following >= 0
            before[following[inner]] = at[inner]
            previous = before[at]
            note(np.concatenate([previous[previous >= 0], at[inner]]))
        alive = symbol >= 0
        return symbol[alive], np.add.reduceat(alive, ends - sizes, dtype="int64") if n else sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's number of ids."""
        chunk_numbers: dict[str, int] = {}
        counts, numbers = [], []
        for text in texts:
            chunks = text.replace("\n", " ").split(" ")
            counts.append(len(chunks))
            numbers.append(np.fromiter((chunk_numbers.setdefault(c, len(chunk_numbers)) for c in chunks), "int64", len(chunks)))
        word_numbers: dict[str, int] = {}
        chunk_words = [[word_numbers.setdefault(w, len(word_numbers)) for w in self.words(c)] for c in chunk_numbers]
        ids, word_sizes = self.encode_words(list(word_numbers))
        word_starts = np.cumsum(word_sizes) - word_sizes
        in_chunk = np.fromiter(map(len, chunk_words), "int64", len(chunk_words))
        words = np.fromiter(chain.from_iterable(chunk_words), "int64", int(in_chunk.sum()))
        ids = ids[spans(word_starts[words], word_sizes[words])]
        sizes = np.append(0, np.cumsum(word_sizes[words]))
        ends = np.cumsum(in_chunk)
        chunk_starts, chunk_sizes = sizes[ends - in_chunk], sizes[ends] - sizes[ends - in_chunk]
        used = np.concatenate(numbers)
        totals = np.append(0, np.cumsum(chunk_sizes[used]))[np.append(0, np.cumsum(counts))]
        return ids[spans(chunk_starts[used], chunk_sizes[used])], np.diff(totals)


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids``, the token ids of the whole text.

    NULL and empty texts have no ids.  Special tokens inside a text become their ids.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([picked.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = None
        for b in batches:
            for start, end in slices(b.column("text")):
                bpe = bpe or WordBpe(tokenizer_file)
                ids, sizes = bpe.encode(b.column("text")[start:end].to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([b.column("id")[start:end], lists], names=["id", "ids"])

    return picked.mapInArrow(per_batch, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds column ``to``, the text of the token ids: tokens with their word ends, joined by a space."""
    schema = T.StructType([f for f in encoded.schema.fields if f.name != to] + [T.StructField(to, T.StringType())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = None
        for b in batches:
            tokens = tokens or pa.array(token_texts(tokenizer_file), pa.string())
            ids = b.column(ids_col)
            texts = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values))
            b = b.drop_columns([to]) if to in b.schema.names else b
            yield b.append_column(to, pc.binary_join(texts, " "))

    return encoded.mapInArrow(per_batch, schema)


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, for comparing encodings."""
    return encoded.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
