"""Chat formatting as prefix trees: conversations that begin alike share those turns' tokens.

Conversations are sorted by their turns, which is the depth-first order of their tree,
and cut into sequences of bounded length.  Within a sequence each shared turn is
written once.  A turn's tokens attend to each other and to the intervals of their
ancestors, and their position ids continue where the parent turn ends, so every
conversation reads as if it stood alone.  The sort, not a group per first turn, deals
out the work: an opening that a third of all conversations share spans many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.byte_bpe import ByteEncoder, load_encoding

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
MAX_CONVERSATIONS = 1000   # conversations listed in one sequence
_TURN = re.compile(re.escape(START) + "(.*?)\n(.*)" + re.escape(END) + "\n", re.DOTALL)
_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct([(n, pa.int32()) for n in ("parent", "start", "text_start", "text_end", "end", "position")]
                  + [("learned", pa.bool_()), ("attends", pa.list_(_INTERVAL))])


def escape(text: str) -> str:
    """Text without ``<|``: a backslash is put inside, and one more where backslashes stand already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role additionally stays on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Sequence:
    """One tree being written: token ids, nodes (turns) and the conversations that end at them."""

    def __init__(self):
        self.ids: list[int] = []
        self.positions: list[np.ndarray] = []
        self.nodes: list[dict] = []
        self.conversations: list[tuple] = []

    def add_turn(self, parent: int, role: str, parts: tuple[list[int], list[int], list[int]]) -> int:
        head, text, tail = parts
        start = len(self.ids)
        position, attends = 0, []
        if parent >= 0:
            above = self.nodes[parent]
            position = above["position"] + above["end"] - above["start"]
            attends = list(above["attends"])
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            else:
                attends.append({"start": above["start"], "end": above["end"]})
        self.ids += head + text + tail
        end = len(self.ids)
        self.positions.append(np.arange(position, position + end - start, dtype="int32"))
        self.nodes.append({"parent": parent, "start": start, "text_start": start + len(head), "text_end": end - len(tail), "end": end,
                           "position": position, "learned": role == LEARNED_ROLE, "attends": attends})
        return len(self.nodes) - 1


def sequences(conversations: DataFrame, tokenizer_file: str, max_tokens: int = 8192, id_col: str = "conv_id",
              turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Token sequences of conversations, from one row per turn.

    Columns: ``sequence_id``; ``input_ids`` and ``position_ids``; ``nodes``, one per
    written turn in depth-first order with its ``parent`` (-1 for none), token places,
    ``learned`` (assistant text, from ``text_start`` to ``text_end``, is what the loss
    counts) and ``attends`` (the ancestors' intervals); and ``conversations``, each
    ``id`` with the ``node`` it ends at.

    Turns are ordered by number, then role, then text, NULL first; repeated rows stay
    repeated turns.  NULL roles and texts count as empty, rows without an id form one
    conversation.  A conversation is never cut: one longer than ``max_tokens`` has a
    sequence of its own.  A shared turn is written again only where a new sequence
    begins.  Control strings inside texts are escaped reversibly.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = (conversations.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
               .repartitionByRange("path", "id").sortWithinPartitions("path", "id").select("id", "turns"))
    id_type = ordered.schema["id"].dataType
    longs, interval = T.LongType(), T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    node = T.StructType([T.StructField(n, T.IntegerType()) for n in ("parent", "start", "text_start", "text_end", "end", "position")]
                        + [T.StructField("learned", T.BooleanType()), T.StructField("attends", T.ArrayType(interval))])
    member = T.StructType([T.StructField("id", id_type), T.StructField("node", T.IntegerType())])
    schema = T.StructType([T.StructField("sequence_id", longs), T.StructField("input_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("position_ids", T.ArrayType(T.IntegerType())), T.StructField("nodes", T.ArrayType(node)),
                           T.StructField("conversations", T.ArrayType(member))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file, literal_specials=True)
        number = TaskContext.get().partitionId() << 32
        tree, path, member_type = Sequence(), [], None  # path: (role, text, encoded parts, node) of the last conversation

        def finished() -> pa.RecordBatch:
            members = [{"id": i, "node": n} for i, n in tree.conversations]
            columns = [pa.array([number], pa.int64()), pa.array([tree.ids], pa.list_(pa.int32())),
                       pa.array([np.concatenate(tree.positions)], pa.list_(pa.int32())), pa.array([tree.nodes], pa.list_(_NODE)),
                       pa.array([members], pa.list_(member_type))]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for b in batches:
            member_type = pa.struct([("id", b.column("id").type), ("node", pa.int32())])
            for conversation, turns in zip(b.column("id").to_pylist(), b.column("turns")):
                turns = [(t["role"], t["text"]) for t in turns.as_py()]
                shared = sum(1 for _ in takewhile(lambda p: p[0][:2] == p[1], zip(path, turns)))
                path = path[:shared]
                for role, text in turns[shared:]:
                    parts = (encoder.ids(f"{START}{escape_role(role)}\n"), encoder.ids(escape(text)), encoder.ids(f"{END}\n"))
                    path.append((role, text, parts, None))
                size = len(tree.ids) + sum(len(p) for turn in path[shared:] for p in turn[2])
                if tree.conversations and (size > max_tokens or len(tree.conversations) >= MAX_CONVERSATIONS):
                    yield finished()
                    number += 1
                    tree, shared = Sequence(), 0
                for i in range(shared, len(path)):
                    role, text, parts, _ = path[i]
                    path[i] = (role, text, parts, tree.add_turn(path[i - 1][3] if i else -1, role, parts))
                tree.conversations.append((conversation, path[-1][3]))
        if tree.conversations:
            yield finished()

    return ordered.mapInArrow(write, schema)


def read_back(written: DataFrame, tokenizer_file: str, id_col: str = "conv_id") -> DataFrame:
    """Each conversation as its tokens tell it: ``formatted`` text, ``turns`` (role, text) and ``learned`` text."""
    id_type = written.schema["conversations"].dataType.elementType["id"].dataType
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([T.StructField("id", id_type), T.StructField("formatted", T.StringType()),
                           T.StructField("turns", T.ArrayType(turn)), T.StructField("learned", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        for b in batches:
            for row in range(b.num_rows):
                ids, nodes, members = (b.column(n)[row].as_py() for n in ("input_ids", "nodes", "conversations"))
                turns = []
                for n in nodes:
                    text = encoding.decode(ids[n["start"]:n["end"]], errors="strict")
                    role, said = _TURN.fullmatch(text).groups()
                    learned = unescape(encoding.decode(ids[n["text_start"]:n["text_end"]], errors="strict")) if n["learned"] else ""
                    turns.append((text, {"role": unescape_role(role), "text": unescape(said)}, learned))
                columns: list[list] = [[], [], [], []]
                for m in members:
                    path, at = [], m["node"]
                    while at >= 0:
                        path.append(turns[at])
                        at = nodes[at]["parent"]
                    path.reverse()
                    values = (m["id"], "".join(p[0] for p in path), [p[1] for p in path], "".join(p[2] for p in path))
                    for column, value in zip(columns, values):
                        column.append(value)
                types = [b.schema.field("conversations").type.value_type.field("id").type, pa.string(),
                         pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return written.select("input_ids", "nodes", "conversations").mapInArrow(read, schema).withColumnRenamed("id", id_col)


def digests(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of conversations that were read back."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return conversations.select(
        id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
