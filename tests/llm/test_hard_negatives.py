"""Hard negatives against a comparison of all pairs. All vectors are made up for the test."""

import math

import numpy as np
import pytest

from arenaflow.llm import hard_negatives as HN

EMBEDDINGS = "vec_id long, embedding array<double>, label int, score double, turn int"


def expected(rows, every, positives, negatives, low, high):
    valid = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            valid[i] = min(valid.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in valid.items()}
    out = []
    for a, (label, v) in whole.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in whole.items() if i != a and len(w) == len(v)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:positives]:
            fitting = [i for i in order if whole[i][0] != label and low * score[p] <= 100 * score[i] <= high * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def rows(seed, n, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 8))
    out = [(i, (centres[i % 4] + spread * rng.normal(size=8)).round(2).tolist(), int(rng.integers(0, 3))) for i in range(n)]
    out += [(n, None, 1), (n + 1, [1.0] * 8, None), (n + 2, [float("nan")] * 8, 1), (n + 3, [None] * 8, 1), (10 * n, [], 1), (10 * n + 1, [], 2)]
    out += [out[5], out[10], (20 * n, [1.0, 2.0], 0), (20 * n + 1, [1.0, 2.0], 0), (20 * n + 2, [1.0, 1.9], 1), (30 * n, [0.0] * 8, 2)]
    return out


@pytest.mark.parametrize("spread, low, high", [(0.05, 80, 100), (1.0, 80, 100), (0.3, 50, 120)])
def test_matches_all_pairs(spark, monkeypatch, spread, low, high):
    monkeypatch.setattr(HN, "ANCHORS", 20)
    monkeypatch.setattr(HN, "ROWS", 150)
    monkeypatch.setattr(HN, "STEP", 60)
    data = rows(1, 400, spread)
    table = spark.createDataFrame([(*r, 0.5, 3) for r in data], EMBEDDINGS).repartition(3)
    got = HN.hard_negatives(spark, table, every=10, low=low, high=high)
    assert sorted(map(tuple, got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == expected(data, 10, 5, 5, low, high)


def test_bounds_spare_most_rows():
    rng = np.random.default_rng(4)
    anchors = np.floor(256 * (np.ones(16) + 0.001 * rng.normal(size=(50, 16))))
    vectors = np.floor(256 * rng.normal(size=(3000, 16)))
    order, parents, edges = HN.spanning_tree(anchors)
    least = 0.9 * (anchors @ vectors.T).max()
    got = list(HN.bounded_scores(anchors[order], parents, edges, vectors, lambda i, low, high: high >= least))
    assert sum(len(at) for _, at, _ in got[1:]) < 0.1 * 49 * 3000
    for i, at, exact in got:
        true = vectors @ anchors[order[i]]
        assert (true[at] == exact).all() and set(np.flatnonzero(true >= least)) <= set(at)


def test_large_numbers_are_exact():
    rows_ = np.array([[2.0**40 + 1, 3.0], [2.0**62, 2.0**62]])
    assert HN.scores(rows_, np.array([2.0**20 + 1, 1.0])).tolist() == [(2**40 + 1) * (2**20 + 1) + 3, 2**63 - 1]


def test_empty_table(spark):
    assert HN.hard_negatives(spark, spark.createDataFrame([], EMBEDDINGS)).collect() == []
