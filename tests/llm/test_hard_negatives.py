"""Hard negatives against brute force."""

import numpy as np
import pytest
from ledgerline.llm import hard_negatives

SCHEMA = "vec_id long, vector array<long>, label long, score string"


def brute_force(rows, anchors):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows])
    labels = np.array([r[2] for r in rows])
    found = set()
    for a in anchors:
        at = int(np.flatnonzero(ids == a)[0])
        scores = vectors @ vectors[at]
        order = sorted((i for i in range(len(ids)) if i != at), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            wanted = [i for i in order if labels[i] != labels[at] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, int(ids[p]), k, int(ids[i]), int(scores[p]), int(scores[i])) for k, i in enumerate(wanted[:10], 1)}
    return found


@pytest.mark.parametrize("largest", [9, 200, 40_000_000])
def test_equal_to_brute_force(spark, monkeypatch, largest):
    """Small numbers make many ties; large ones don't fit a double's digits."""
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 25)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 64)
    rng = np.random.default_rng(largest)
    centres = rng.integers(-largest, largest + 1, (6, 8))
    vectors = centres[rng.integers(0, 6, 900)] // 2 + rng.integers(-largest // 2, largest // 2 + 1, (900, 8))
    vectors[:20] = vectors[20]
    rows = [(i, v.tolist(), int(l)) for i, (v, l) in enumerate(zip(vectors, rng.integers(0, 4, 900)))]
    odd = [(None, [1] * 8, 1, "x"), (1001, None, 1, "x"), (1002, [1, None] + [1] * 6, 1, "x"), (1003, [1], 1, "x"), (1004, [0] * 8, None, "x")]
    table = spark.createDataFrame([(*r, "x") for r in rows] + odd + [(*r, "x") for r in rows[:50]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, table.filter("vec_id % 10 = 0"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(0, 900, 10))


def test_without_anchors_or_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2], 1, "x"), (2, [1, 3], 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), table).count() == 0


def test_tree_joins_each_point_by_its_shortest_edge():
    points = np.array([[0.0, 10.0], [0.0, 11.0], [5.0, 0.0], [5.0, 1.0]])
    assert hard_negatives.spanning_tree(points) == [(2, -1, 5.0), (3, 2, 1.0), (0, -1, 10.0), (1, 0, 1.0)]
