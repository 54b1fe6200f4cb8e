"""Byte-level BPE by a finite-state transducer, and streaming decoding of its ids.

The merges are compiled into a transducer that reads a pre-token byte by byte and writes
token ids.  Several tokenisations of the bytes read so far may still turn out right; a
state holds all of them.  As soon as they agree on their next token, that token is
written, so the transducer looks ahead by no more bytes than it takes to tell them apart,
and holds only those.  States are worked out when a text first reaches them and kept.

Decoding runs the other way: the bytes of the ids move a UTF-8 state machine, whose state
is the unfinished character, and it writes the characters that became complete.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.byte_bpe import SPLIT_PATTERN
from adpulse.llm.pair_bpe import slices

# Kept per task process; later ones are worked out again each time.  Frequent ones come early.
MAX_STATES = 300_000
MAX_WORDS = 500_000     # pre-tokens whose ids are remembered, of at most _SHORT characters
_SHORT = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class _State:
    __slots__ = ("before", "pending", "open", "steps", "rest")

    def __init__(self, before, pending, open_, rest):
        self.before = before      # what still matters of the token written last: see ``context``
        self.pending = pending    # bytes read but not yet written as tokens
        self.open = open_         # tokenisations in progress: tokens so far, and where the unfinished one starts
        self.rest = rest          # ids to write if the input ends here
        self.steps = {}           # next byte -> (ids to write, next state)


class ByteTransducer:
    """Encodes pre-tokens with the merges that ``ranks`` imply: lowest rank first, leftmost of equal ones."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.start = _State((), b"", [((), 0)], ())
        self.states = {((), b""): self.start}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merging joins last to make ``token``; None if merging its bytes doesn't give it."""
        if token not in self._halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while token in self.ranks and len(parts) > 2:
                ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if parts[at] + parts[at + 1] not in self.ranks:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (parts[0], parts[-1]) if token in self.ranks and len(parts) < 3 else None
        return self._halves[token]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The tokens that end (``side`` 1) or begin (0) ``token`` while it is put together, each with the rank that ends it."""
        if (token, side) not in self._edges:
            found, part, until = [], token, len(self.ranks)
            while True:
                found.append((part, until))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.halves(part)[side]
            self._edges[token, side] = found
        return self._edges[token, side]

    def context(self, edge: list[tuple[bytes, int]], pending: bytes) -> tuple[tuple[bytes, int], ...]:
        """Those parts of a token's end that could still merge with what begins with ``pending``.

        Mostly there are none: states after different tokens are then one and the same.
        """
        return tuple([(part, until) for part, until in edge if part + pending in self.beginnings
                      or any(part + pending[:k] in self.ranks for k in range(1, len(pending) + 1))])

    def are_neighbours(self, left: list[tuple[bytes, int]], right: bytes) -> bool:
        """Whether ``right`` may follow a token with the end ``left``: at no time does a merge reach over their border."""
        get = self.ranks.get
        for a, a_until in left:
            for b, b_until in self.edge(right, 0):
                rank = get(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _step(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        """The transition of ``state`` on ``byte``: ids to write and the next state."""
        pending = state.pending + bytes((byte,))
        going, complete = [], None
        for tokens, begin in state.open:
            part = pending[begin:]
            if complete is None and part in self.ranks and self.halves(part) and self.are_neighbours(
                    self.edge(tokens[-1], 1) if tokens else state.before, part):
                complete = (*tokens, part)
            if part in self.beginnings:
                going.append((tokens, begin))
        agreed = 0
        if going:
            for tokens in zip(complete, *[tokens for tokens, _ in going]):
                if tokens.count(tokens[0]) < len(tokens):
                    break
                agreed += 1
        else:
            agreed = len(complete)
        going.append((complete, len(pending)))
        written = complete[:agreed]
        cut = sum(map(len, written))
        key = (self.context(self.edge(written[-1], 1) if written else state.before, pending[cut:]), pending[cut:])
        following = self.states.get(key) or _State(*key, [(tokens[agreed:], begin - cut) for tokens, begin in going],
                                                   tuple([self.ranks[t] for t in complete[agreed:]]))
        step = (tuple([self.ranks[t] for t in written]), following)
        if key in self.states or len(self.states) < MAX_STATES:
            self.states[key] = following
            state.steps[byte] = step
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one pre-token; a pre-token that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, state = [], self.start
        for byte in piece:
            written, state = state.steps.get(byte) or self._step(state, byte)
            if written:
                ids += written
        ids += state.rest
        return ids


def _matched(pattern: str, text: str) -> set[str]:
    """The characters of ``text`` that the encoding library matches with ``pattern``."""
    single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    return set(bytes(single.encode_ordinary(text)).decode())


class Splitter:
    """Cuts texts into pre-tokens as the encoding library does.

    The library and Python's ``regex`` know different versions of Unicode: letters and
    digits that only ``regex`` knows are cut as the other characters that they are to the library.
    """

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self.pattern = regex.compile(pattern)
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        newer = set().union(*(set(regex.findall(kind, every)) - _matched(kind, every) for kind in (r"\p{L}", r"\p{N}")))
        self.newer = newer
        self.stand_ins = dict.fromkeys(map(ord, newer), "\u00a7")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self.newer.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[m.start():m.end()] for m in self.pattern.finditer(text.translate(self.stand_ins))]


class TextEncoder:
    """Text -> ids: pre-tokens through the transducer, frequent ones remembered."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.transducer = ByteTransducer(read_ranks(rank_file))
        self.split = Splitter(pattern)
        self.known: dict[str, list[int]] = {}

    def ids(self, text: str) -> list[int]:
        known, out = self.known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.transducer.encode(piece.encode())
                if len(piece) <= _SHORT and len(known) < MAX_WORDS:
                    known[piece] = ids
            out += ids
        return out


class Utf8Stream:
    """Token ids -> text through an incremental UTF-8 state machine, which holds the unfinished character (up to three bytes).

    Bytes that are no UTF-8 become U+FFFD, one for each longest beginning of a character.
    """

    RUN = 4096  # ids whose bytes are fed to the machine at once

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens

    def decode(self, ids: list[int]) -> str:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        runs = [machine.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + self.RUN]))) for i in range(0, len(ids), self.RUN)]
        return "".join(runs) + machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(rank_file)


@lru_cache(maxsize=1)
def _decoder(rank_file: str) -> Utf8Stream:
    return Utf8Stream({i: token for token, i in read_ranks(rank_file).items()})


@contextmanager
def _no_garbage_search() -> Iterator[None]:
    """The states made meanwhile stay: Python need not look through them for garbage, now or later."""
    gc.disable()
    try:
        yield
    finally:
        gc.freeze()
        gc.enable()


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: str | None = None) -> DataFrame:
    """``id_col`` and ``ids``, the token ids of the whole text, one row per row of ``docs``.

    NULL and empty texts have no ids.  Strings that look like special tokens are ordinary text.
    With ``decoded``, a column of that name has what the ids decode to: the same as
    :func:`decode` adds, without a second Python process for each task.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([picked.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
                          + ([T.StructField("decoded", T.StringType())] if decoded else []))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, end in slices(b.column("text")):
                encoder = _encoder(rank_file)
                with _no_garbage_search():
                    ids = [np.array(encoder.ids(text.as_py()), "int32") for text in b.column("text")[start:end]]
                offsets = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
                texts = [pa.array([_decoder(rank_file).decode(i.tolist()) for i in ids], pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([b.column("id")[start:end], lists, *texts], names=schema.names)

    coded = picked.mapInArrow(per_batch, schema)
    return coded.select(F.col("id").alias(id_col), "ids", *([F.col("decoded").alias(decoded)] if decoded else []))


def decode(encoded: DataFrame, rank_file: str, ids_col: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds column ``to`` (replacing one of that name): the text of the token ids.  NULL ids give NULL."""
    schema = T.StructType([f for f in encoded.schema.fields if f.name != to] + [T.StructField(to, T.StringType())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            stream = _decoder(rank_file)
            texts = [None if ids.as_py() is None else stream.decode(ids.values.to_pylist()) for ids in b.column(ids_col)]
            b = b.drop_columns([to]) if to in b.schema.names else b
            yield b.append_column(to, pa.array(texts, pa.string()))

    return encoded.mapInArrow(per_batch, schema)


def digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of ids and digests of the ids (joined by commas) and of the decoded text."""
    return encoded.select(id_col, F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
