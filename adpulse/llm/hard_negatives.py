"""Hard negatives: for an anchor and each of its positives, close rows of another label that are not too close.

Vectors are compared by integer inner products.  To score only a few of them, every vector
is rotated at random and reduced to one bit per component, the signs.  Stored beside the
code is its alignment: the inner product of the rotated vector with the unit vector of its
signs.  For an anchor, popcounts over its own bit planes give the inner product with that
unit vector.  What the code leaves out is at right angles to it, so by the Cauchy-Schwarz
inequality the true score lies in an interval that can be worked out.  Rows whose interval
can't reach the result are left out; the rest are scored in integers.  The result is exact.

Anchors meet all rows in blocks.  A task holds one block of each at a time, however many
there are, and hands on only the best few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import copy
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.session import checkpointed

SCALE = 256              # components become floor(SCALE * x)
LARGEST = 1 << 27        # and are kept within this range, where products are exact
BLOCK_ROWS = 4096        # rows and anchors that meet at once
ANCHOR_ROWS = 16384
ROW_BLOCKS = 256         # with more rows than these blocks hold, blocks grow, up to
MOST_ROWS = 32768        # so many rows: every block of rows costs a copy of the anchors
TILE = 64                # anchors compared with a block at once
PLANES = 6               # bits per component of a rotated anchor

CODED = "id long, label int, anchor boolean, vector binary, code binary, norm double, alignment double"
FOUND = "anchor_id long, positive_id long, id long, score long"


def rotation(size: int, seed: int = 17) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, filled up with zeros."""
    wide = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    wide[..., :bits.shape[-1]] = bits
    return np.packbits(wide, axis=-1, bitorder="little").view("<u8")


def coded(rows: DataFrame, size: int) -> DataFrame:
    """The integer vector, code, norm and alignment of each row of ``id``, ``label``, ``anchor`` and ``embedding``."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for b in batches:
            if not b.num_rows:
                continue
            values = np.zeros((b.num_rows, size))
            lists = b.column("embedding")
            lengths = np.diff(lists.offsets.to_numpy())
            values[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
            turned = whole @ turn
            code = _packed(turned > 0)
            yield pa.RecordBatch.from_arrays([
                b.column("id"), b.column("label"), b.column("anchor"),
                pa.array([v.tobytes() for v in whole.astype("<i4")], pa.binary()), pa.array([c.tobytes() for c in code], pa.binary()),
                pa.array(np.linalg.norm(whole, axis=1)), pa.array(np.abs(turned).sum(axis=1) / np.sqrt(size))],
                names=["id", "label", "anchor", "vector", "code", "norm", "alignment"])

    return rows.mapInArrow(per_batch, CODED)


class Block:
    """The columns of coded rows as arrays."""

    def __init__(self, rows: pa.StructArray, size: int):
        def matrix(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(rows.field(name).to_pylist()), kind).reshape(len(rows), -1)

        self.id, self.label = (rows.field(c).to_numpy() for c in ("id", "label"))
        self.norm, self.alignment = (rows.field(c).to_numpy() for c in ("norm", "alignment"))
        self.vector, self.code, self.size = matrix("vector", "<i4").astype("float64"), matrix("code", "<u8"), size
        self.ones = np.bitwise_count(self.code).sum(axis=1, dtype="int64")
        self.residual = np.sqrt(np.maximum(self.norm ** 2 - self.alignment ** 2, 0))

    def labelled(self, labels: np.ndarray) -> Block:
        """The rows with one of ``labels``."""
        kept = np.isin(self.label, labels)
        if kept.all():
            return self
        part = copy(self)
        for name in ("id", "label", "norm", "alignment", "vector", "code", "ones", "residual"):
            setattr(part, name, getattr(self, name)[kept])
        return part


def intervals(anchors: np.ndarray, rows: Block, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds below and above the inner product of each anchor (integer vectors) with each row."""
    turned = anchors @ turn
    low = turned.min(axis=1, keepdims=True)
    width = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / ((1 << PLANES) - 1)
    levels = np.rint((turned - low) / width).astype("int64")
    rounded = low + width * levels
    # Sum of the anchor's components where the row's bit is set: one popcount for each bit plane of the levels.
    weighted = np.zeros((len(anchors), len(rows.id)), "int32")
    for plane in range(PLANES):
        bits = _packed(levels >> plane & 1 == 1)
        for word in range(bits.shape[1]):
            weighted += np.bitwise_count(bits[:, word, None] & rows.code[None, :, word]).astype("int32") << plane
    root = np.sqrt(rows.size)
    along = (2 * (low * rows.ones + width * weighted) - rounded.sum(axis=1, keepdims=True)) / root
    error = np.abs(turned - rounded).sum(axis=1, keepdims=True) / root
    norm = np.linalg.norm(anchors, axis=1)[:, None]
    across = np.sqrt(np.maximum(norm ** 2 - np.maximum(np.abs(along) - error, 0) ** 2, 0))
    reach = rows.alignment * error + rows.residual * across + 1e-6 + 1e-9 * norm * rows.norm  # the last two for rounding
    return rows.alignment * along - reach, rows.alignment * along + reach


def _scores(anchors: Block, rows: np.ndarray, longest: float) -> np.ndarray:
    """Integer inner products of each anchor with each of ``rows``, none of which is longer than ``longest``.

    Floating point adds whole numbers exactly up to 2 ** 53, and no part of a sum exceeds the product of both lengths.
    """
    kind = "float64" if anchors.norm.max() * longest < 1 << 52 else "int64"
    return (anchors.vector.astype(kind, copy=False) @ rows.astype(kind, copy=False).T).astype("int64", copy=False)


def _within_reach(possible: np.ndarray, below: np.ndarray, above: np.ndarray, count: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which of the ``possible`` pairs can be among an anchor's ``count`` best in a range, if scores lie from ``below`` to ``above``."""
    possible = possible & (above >= least.min(axis=1, keepdims=True)) & (below <= most.max(axis=1, keepdims=True))
    if possible.shape[1] > count:
        # Rows surely in every range: others must be able to reach the last of the best among them.
        sure = possible & (below >= least.max(axis=1, keepdims=True)) & (above <= most.min(axis=1, keepdims=True))
        for a in np.flatnonzero(np.count_nonzero(sure, axis=1) >= count):
            possible[a] &= above[a] >= np.partition(below[a, sure[a]], -count)[-count]
    return possible


def candidates(anchors: Block, rows: Block, bounds: tuple[np.ndarray, np.ndarray], allowed: np.ndarray, count: int,
               least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs that can be among an anchor's ``count`` best in one of its ranges: anchor, row and score.

    ``least`` and ``most`` hold the ranges of scores, a column each.  Rows that the bounds leave to any
    of the anchors are scored with all of them at once; the scores then leave out most of the other pairs.
    """
    possible = _within_reach(allowed, *bounds, count, least, most)
    left = np.flatnonzero(possible.any(axis=0))
    scores = _scores(anchors, rows.vector[left], rows.norm.max(initial=0))
    a, r = np.nonzero(_within_reach(possible[:, left], scores, scores, count, least, most))
    return a, left[r], scores[a, r]


def best(rows: Block, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], count: int, least: np.ndarray, most: np.ndarray) -> tuple:
    """Each anchor's ``count`` highest of the scored pairs from ``least`` to ``most``."""
    a, r, score = pairs
    fits = (score >= least[a]) & (score <= most[a])
    a, r, score = a[fits], r[fits], score[fits]
    order = np.lexsort((rows.id[r], -score, a))
    a, r, score = a[order], r[order], score[order]
    first = np.arange(len(a)) - np.searchsorted(a, a) < count
    return a[first], r[first], score[first]


def _search(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, size: int, pick: Callable, one_label: bool = False) -> DataFrame:
    """``pick`` applied to every block of ``rows`` with each tile of every block of ``anchors``.

    With ``one_label`` anchors look for rows of their own label only, and a tile gets no rows of labels that it lacks.
    """
    block_rows = min(max(BLOCK_ROWS, -(-n_rows // ROW_BLOCKS)), max(BLOCK_ROWS, MOST_ROWS))
    blocks = {"_rows": max(1, -(-n_rows // block_rows)), "_anchors": max(1, -(-n_anchors // ANCHOR_ROWS))}

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        renamed = frame.select(*[F.col(c).alias(c) for c in frame.columns])  # both sides come from one frame
        return renamed.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))).groupBy(F.col("_rows"), F.col("_anchors"))

    return dealt(rows, "_rows", "_anchors").cogroup(dealt(anchors, "_anchors", "_rows")).applyInArrow(
        partial(_meet, size=size, pick=pick, one_label=one_label), FOUND)


def _meet(rows: pa.Table, anchors: pa.Table, size: int, pick: Callable, one_label: bool = False) -> pa.Table:
    """What ``pick`` finds in one block of rows for one block of anchors."""
    found = [np.zeros((4, 0), "int64")]
    if rows.num_rows and anchors.num_rows:
        turn, block = rotation(size), Block(_structs(rows), size)
        if one_label:
            anchors = anchors.sort_by("label")  # few labels to a tile
        for start in range(0, anchors.num_rows, TILE):
            tile = _structs(anchors.slice(start, TILE))
            own = Block(tile, size)
            others = block.labelled(own.label) if one_label else block
            found.append(np.array(pick(tile, own, others, intervals(own.vector, others, turn)), "int64"))
    return pa.table(dict(zip(["anchor_id", "positive_id", "id", "score"], np.concatenate(found, axis=1))))


def _structs(rows: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays([c.combine_chunks() for c in rows.columns], names=rows.column_names)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best of all blocks; Spark drops the others before it sends them anywhere."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of the rows where ``anchor`` holds.

    An anchor's positives are the ``positives`` other rows of its label that score highest
    with it.  For each of them come the ``negatives`` highest rows of other labels that score
    from ``least`` to ``most`` percent of the positive's score, fewer if there are fewer.  Equal
    scores are ordered by id.  Rows without an id, label or vector, or with a component that is
    NULL or not finite, take no part; shorter vectors count as filled up with zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                         F.coalesce(anchor, F.lit(False)).alias("anchor"), vector.alias("embedding")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    size, n_rows, n_anchors = usable.agg(F.max(F.size("embedding")), F.count(F.lit(1)), F.count_if("anchor")).first()
    size = max(1, size or 0)
    codes = checkpointed(coded(usable, size))
    data, anchors = codes.drop("anchor"), codes.where("anchor").drop("anchor")

    def same_label(tile, block, others, bounds):
        allowed = (block.label[:, None] == others.label) & (block.id[:, None] != others.id)
        everything = np.full(len(block.id), np.inf)
        pairs = candidates(block, others, bounds, allowed, positives, -everything[:, None], everything[:, None])
        a, r, score = best(others, pairs, positives, -everything, everything)
        return block.id[a], others.id[r], others.id[r], score

    near = checkpointed(_first(_search(data, anchors, n_rows, n_anchors, size, same_label, one_label=True), ["anchor_id"], positives))
    # At most ``positives`` for each anchor.
    targets = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("id").alias("id"), "score")).alias("positives"))

    def other_label(tile, block, others, bounds):
        allowed = block.label[:, None] != others.label
        wanted = tile.field("positives").to_pylist()
        width = max(map(len, wanted))
        # An anchor with fewer positives repeats its first, whose finds are then left out.
        ids, scores = (np.array([[w[k if k < len(w) else 0][c] for k in range(width)] for w in wanted], "int64") for c in ("id", "score"))
        low, high = -(-least * scores // 100), most * scores // 100  # whole scores between the percentages
        pairs = candidates(block, others, bounds, allowed, negatives, low, high)
        out = []
        for k in range(width):
            a, r, score = best(others, pairs, negatives, low[:, k], high[:, k])
            real = np.array([len(w) > k for w in wanted])[a]
            out.append((block.id[a][real], ids[a, k][real], others.id[r][real], score[real]))
        return [np.concatenate(c) for c in zip(*out)]

    hard = _first(_search(data, anchors.join(targets, "id"), n_rows, n_anchors, size, other_label), ["anchor_id", "positive_id"], negatives)
    scored = near.select("anchor_id", "positive_id", F.col("score").alias("positive_score"))
    return hard.join(scored, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
