"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Rows made up for the test: groups of near and equal vectors over mixed labels, and odd ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 70))
    rows = [(i, (centres[i % 6] + rng.choice([0, 0.3, 0.8]) * rng.standard_normal(70)).tolist(), int(rng.integers(3)), "x", 1) for i in range(900)]
    rows += [(1000 + i, rows[5][1], i % 3, None, None) for i in range(40)]
    rows += [(2000, None, 1, None, None), (2001, [1.0] * 70, None, None, None), (2002, [float("nan")] * 70, 1, None, None),
             (2003, [None] * 70, 1, None, None), (2010, [0.0] * 70, 1, None, None), (2020, [-3.0] * 70, 2, None, None),
             (2030, [2.0, -1.0], 1, None, None), (2040, [], 1, None, None), (2050, [float("inf")] + [1.0] * 69, 0, None, None),
             (2060, [0.5] * 70, 77, None, None), (None, [0.5] * 70, 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_intervals_hold_and_leave_rows_out(vectors):
    rows = [r for r in vectors.collect() if r.vec_id is not None and r.vec_id < 900]
    coded = hard_negatives.coded(vectors.where("vec_id < 900").select(F.col("vec_id").alias("id"), "label", F.lit(True).alias("anchor"), F.col(
        "embedding").cast("array<double>").alias("embedding")), 70).toArrow().to_struct_array().combine_chunks()
    block = hard_negatives.Block(coded, 70)
    below, above = hard_negatives.intervals(block.vector[:50], block, hard_negatives.rotation(70))
    scores = block.vector[:50] @ block.vector.T
    assert len(rows) == 900 and (below <= scores).all() and (scores <= above).all()
    top = np.sort(scores, axis=1)[:, -5, None]
    assert (above < top).mean() > 0.3


def test_no_anchors_and_empty_table(spark, vectors):
    assert hard_negatives.mine(vectors, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_tasks_hold_one_block_at_a_time_and_no_pair_is_missed(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 40)
    rows = hard_negatives.coded(vectors.where("vec_id < 900").select(F.col("vec_id").alias("id"), "label", (F.col("vec_id") % 9 == 0).alias(
        "anchor"), F.col("embedding").cast("array<double>").alias("embedding")), 70)

    def sizes(tile, block, others, bounds):
        same = [len(others.id)] * len(block.id)
        return block.id, same, same, same

    met = hard_negatives._search(rows.drop("anchor"), rows.where("anchor").drop("anchor"), 900, 100, 70, sizes).collect()
    assert max(r.score for r in met) < 200
    assert sum(r.score for r in met) == 900 * 100


def test_rows_that_come_twice(vectors):
    rows = vectors.where("vec_id < 300").unionByName(vectors.where("vec_id < 100"))
    found = [tuple(r) for r in hard_negatives.mine(rows, F.col("vec_id") % 50 == 7).collect()]
    scores = {r.vec_id: np.floor(256 * np.array(r.embedding, "float64")).astype("int64") for r in rows.collect()}
    assert found and all(int(scores[a] @ scores[p]) == high and int(scores[a] @ scores[n]) == low for a, p, _, n, high, low in found)


def test_only_pairs_that_can_be_among_the_best_are_ranked(vectors):
    rows = vectors.where("vec_id < 900").select(F.col("vec_id").alias("id"), "label", F.lit(True).alias("anchor"),
                                                F.col("embedding").cast("array<double>").alias("embedding"))
    coded = hard_negatives.coded(rows, 70).toArrow().to_struct_array().combine_chunks()
    anchors, block = hard_negatives.Block(coded[:50], 70), hard_negatives.Block(coded, 70)
    bounds = hard_negatives.intervals(anchors.vector, block, hard_negatives.rotation(70))
    scores = anchors.vector @ block.vector.T
    most = np.sort(scores, axis=1)[:, [-40, -45]]
    a, r, score = hard_negatives.candidates(anchors, block, bounds, np.full(scores.shape, True), 5, np.full(most.shape, -np.inf), most)
    assert (score == scores[a, r]).all()
    last = np.array([np.sort(row[row <= end])[-5] for row, end in zip(scores, most.min(axis=1))])[:, None]
    assert set(zip(a, r)) == set(zip(*np.nonzero((scores >= last) & (scores <= most.max(axis=1, keepdims=True)))))


def test_anchors_meet_only_rows_of_labels_near_them(vectors):
    rows = hard_negatives.coded(vectors.where("vec_id < 900").select(F.col("vec_id").alias("id"), F.col("vec_id").cast("int").alias("label"), (F.col(
        "vec_id") % 9 == 0).alias("anchor"), F.col("embedding").cast("array<double>").alias("embedding")), 70)

    def sizes(tile, block, others, bounds):
        assert bounds[0].shape == (len(block.id), len(others.id))
        same = [len(others.id)] * len(block.id)
        return block.id, same, same, same

    met = hard_negatives._search(rows.drop("anchor"), rows.where("anchor").drop("anchor"), 900, 100, 70, sizes, one_label=True).collect()
    assert len(met) == 100 and max(r.score for r in met) <= hard_negatives.TILE
