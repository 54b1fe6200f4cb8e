"""Exact and near deduplication against plain definitions."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash

from adpulse.llm import exact_dedup, simhash
from adpulse.llm.components import smallest_reachable


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_records_beyond_memory_are_spilled_and_still_compared():
    texts_ = [f"text {i % 700}" * 20 for i in range(3000)] + ["hot"] * 2000
    hashes = np.array([xxhash.xxh64_intdigest(c) for c in exact_dedup.contents(pa.array(texts_))], "uint64").view("int64")
    table = pa.table({"id": range(len(texts_)), "text": texts_, "chars": [len(t) for t in texts_], "copies": [1] * len(texts_), "bucket": hashes})
    parts = (table.slice(i, 100) for i in range(0, len(texts_), 100))
    got = pa.concat_tables(exact_dedup.grace(parts, budget=20_000)).to_pylist()
    assert {(r["text"], r["id"]) for r in got} == {(t, texts_.index(t)) for t in set(texts_)}
    assert sum(r["copies"] for r in got) == len(texts_)


def test_equal_hashes_of_different_contents_stay_apart():
    table = pa.table({"id": [2, 1, 0], "text": ["a", "b", "a"], "chars": [1, 1, 1], "copies": [1, 1, 1], "bucket": [5, 5, 5]})
    assert {(r["id"], r["copies"]) for r in exact_dedup.collapse(table).to_pylist()} == {(0, 2), (1, 1)}


def plain_simhash(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """prints: list of (id, fingerprint). Smallest id reachable over links."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            low = min(label[j] for j, b in prints if (a ^ b).bit_count() <= radius)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_bit_sliced_neighbours_match_pairwise_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 30, dtype="uint64")
    prints = np.concatenate([centres ^ sum((np.uint64(1) << rng.integers(0, 64, 30, dtype="uint64")) for _ in range(k)) for k in range(7)] + [centres[:3]])
    for radius in (0, 1, 4, 7):
        near = simhash.neighbours(prints, radius)
        want = {i: sum(1 << j for j, b in enumerate(prints.tolist()) if (a ^ b).bit_count() <= radius) for i, a in enumerate(prints.tolist())}
        assert near == {i: m for i, m in want.items() if m != 1 << i}


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(2)
    prints = [int(x) for x in {int(sum(1 << int(b) for b in rng.integers(0, 24, 3))) for _ in range(150)}]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "id long, print long")
    found = smallest_reachable(simhash.links(table, 2)).collect()
    want = plain_components(list(enumerate(prints)), 2)
    assert {r.node: r.component for r in found} == {i: c for i, c in want.items() if i != c}


def test_components_of_chains_stars_and_repeated_links(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (101, 100)] + [(60, 50), (60, 55)]
    got = smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {60: 50, 55: 50}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_near_copies_are_judged_row_by_row(spark):
    """Texts made up for the test: near copies under repeated and missing ids, beside texts of their own."""
    words = [f"word{i}" for i in range(400)]
    a, near = " ".join(words), " ".join([*words[:-1], "other"])
    others = [" ".join(f"{name}{i}" for i in range(300)) for name in ("b", "c", "d")]
    rows = [(1, a), (5, near), (5, others[0]), (None, near), (None, a), (None, others[1]), (None, others[1]), (7, others[2]), (7, others[2])]
    frame = spark.createDataFrame([(i, text, n, "x") for n, (i, text) in enumerate(rows)], "doc_id long, text string, row int, key string")
    kept = simhash.one_of_each_group(frame.repartition(4))
    assert kept.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, a), (5, others[0]), (None, others[1]), (7, others[2])], key=str)
