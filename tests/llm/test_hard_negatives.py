"""Hard negatives against brute force; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from farebox.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id bigint, score string"  # the last two clash with columns of the operator


def brute_force(rows, every):
    kept = {}
    for i, vector, label in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [float(np.float32(x)) for x in vector])
            kept[i] = min(kept.get(i, row), row)
    scaled = {i: [math.floor(256 * x) for x in v] for i, (_, v) in kept.items()}
    out = set()
    for a in kept:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(scaled[a], scaled[b], strict=False)), b) for b in kept if b != a)
        for p, positive in [s for s in scores if kept[s[1]][0] == kept[a][0]][:5]:
            fits = [(n, b) for n, b in scores if kept[b][0] != kept[a][0] and 30 * -p <= 100 * -n <= 90 * -p]
            out |= {(a, positive, rank, b, -p, -n) for rank, (n, b) in enumerate(fits[:10], 1)}
    return out


def check(spark, rows, every=3):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = hard_negatives.mine_negatives(frame, f"vec_id % {every} = 0").collect()
    expected = brute_force(rows, every)
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def clustered(seed, count, labels=4):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    return [(i, [round(c + pick.gauss(0, 0.4), 1) for c in pick.choice(centres)], pick.randrange(labels)) for i in range(count)]


@pytest.mark.parametrize("tree,leaf,block", [(8192, 64, 2048), (50, 4, 7)])
def test_matches_brute_force(spark, monkeypatch, tree, leaf, block):
    for name, value in (("TREE_ROWS", tree), ("LEAF_ROWS", leaf), ("BLOCK_ROWS", block)):
        monkeypatch.setattr(hard_negatives, name, value)
    check(spark, clustered(1, 400))


def test_odd_rows(spark):
    rows = clustered(2, 60, labels=2)
    same = [(i, [1.0, 0.5], i % 2) for i in range(100, 180)]  # ties go by the smaller id
    odd = [
        (200, None, 1), (201, [1.0, None], 1), (202, [float("nan")], 1), (203, [float("inf")], 0), (204, [1.0], None), (None, [1.0], 1),
        (205, [], 1), (207, [0.0] * 6, 0), (210, [2.0] * 9, 1), (3, [0.1], 0), rows[0], rows[0],
    ]
    check(spark, rows + same + odd)
    check(spark, [])


def test_boxes_are_left_out(spark, monkeypatch):
    """Clusters that lie apart need few of the leaves."""
    centres = np.repeat(np.eye(8) * 10, 200, axis=0)
    vectors = (centres + np.random.default_rng(0).normal(0, 0.1, centres.shape)) * 256
    order = hard_negatives.tiled(vectors)
    tree = hard_negatives.Tree(np.arange(1600)[order], np.zeros(1600, np.int64), vectors[order])
    zero = np.zeros(1, np.int64).tobytes()
    search = hard_negatives.Search([np.array([-1]).tobytes(), zero, vectors[:1].astype("<i4").tobytes(), zero, zero], hard_negatives.Wanted(3, same_label=True))
    opened = []
    monkeypatch.setattr(search, "_score", lambda *a, run=search._score: (opened.append(a[1]), run(*a), search.settle()))
    search.visit(tree)
    assert len(opened) < len(tree.levels[0][0]) / 2
    scores = vectors @ np.floor(vectors[0])
    assert set(search.kept[2]) == set(np.argsort(-scores)[:3])
