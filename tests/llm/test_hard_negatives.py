"""Hard negatives against a comparison of all rows, and the order and bounds that choose their blocks."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm.hard_negatives import Wanted, _along_curve, hard_negatives, hilbert_index

SCHEMA = "vec_id bigint, label int, vector array<bigint>"


def brute(rows, every):
    """The same rows by comparing every anchor with all others."""
    rows = [r for r in rows if None not in r]
    out = []
    for key, label, vector in rows:
        if key % every:
            continue

        def score(other):
            return sum(a * b for a, b in zip(vector, other))

        ranked = sorted((-score(v), i, own) for i, own, v in rows if i != key)
        for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
            close = [(i, -s) for s, i, own in ranked if own != label and -50 * high <= -100 * s <= -95 * high][:3]
            out += [(key, positive, rank + 1, i, -high, s) for rank, (i, s) in enumerate(close)]
    return sorted(out)


@pytest.mark.parametrize("curve_bits,dimensions", [(1, 3), (3, 2), (2, 3), (4, 2)])
def test_curve_visits_neighbours(curve_bits, dimensions):
    points = np.array(list(itertools.product(range(1 << curve_bits), repeat=dimensions)))
    places = hilbert_index(points, curve_bits)
    assert sorted(places) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_all_scores():
    draw = np.random.default_rng(1)
    rows, anchors = draw.integers(-9, 9, (40, 6)), draw.integers(-9, 9, (30, 6))
    scores = anchors @ rows.T
    for low, high in ((-50, 10), (60, 90), (200, 300)):
        asked = Wanted(np.arange(30), np.zeros(30, int), anchors, True, np.full((30, 1), low), np.full((30, 1), high), 3)
        fits, most = asked.blocks(0, np.array([0, 0]), rows.min(axis=0), rows.max(axis=0))
        assert fits[((scores >= low) & (scores <= high)).any(axis=1)].all() and (most >= scores.max(axis=1)).all()


@pytest.mark.parametrize("scale", [3, 40, 1 << 26])
def test_equals_comparison_of_all_rows(spark, scale):
    """Small blocks and batches; a small scale makes many ties, the largest needs integers beyond doubles."""
    draw = np.random.default_rng(scale)
    centres = draw.normal(0, scale, (5, 6))
    rows = [(i, int(draw.integers(4)), [int(x) for x in np.floor(centres[i % 5] + draw.normal(0, scale / 3, 6))]) for i in range(300)]
    rows += [(900 + i, i % 3, [scale] * 6) for i in range(60)]
    rows += [(None, 1, [1] * 6), (1000, None, [1] * 6), (1010, 1, None)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, block_rows=16, anchor_batch=20).collect()
    assert sorted(map(tuple, found)) == brute(rows, 10)


def test_far_blocks_stay_unread(spark):
    """Vectors at right angles to the anchor cannot reach its scores: their blocks are left out."""
    rows = [(i, 0, [100 + i % 7, i % 3] if i < 160 else [i % 3, 100 + i % 7]) for i in range(320)]
    frame = spark.createDataFrame(rows, "id bigint, label bigint, vector array<bigint>").withColumn("anchor", F.lit(False))
    placed = _along_curve(frame, 2).orderBy("curve", "id").collect()
    asked = Wanted(np.array([0]), np.array([0]), np.array([[100, 0]]), True, np.array([[9000]]), np.array([[1 << 40]]), 5)
    read = []
    for start in range(0, 320, 16):
        block = np.array([r["vector"] for r in placed[start:start + 16]])
        read.append(asked.blocks(start // 16, np.array([0, 0]), block.min(axis=0), block.max(axis=0))[0].any())
    assert sum(read) == 10


def test_repeated_keys_short_vectors_and_empty_table(spark):
    rows = [(0, 1, [4, 4]), (0, 1, [4, 4]), (1, 1, [4]), (2, 2, [3]), (3, 2, []), (4, 1, [-4, -4])]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit(1)).withColumn("anchor", F.lit("x"))
    assert [tuple(r) for r in hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 16, 12)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).collect() == []
