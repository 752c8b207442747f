"""Models on made-up rows with a known structure: the classifier must beat chance on held-out
matches, and the ratings must match a direct Newton solution computed in plain Python."""

import math
import random

from arenaflow.plans import fields as FL
from arenaflow.plans import models as ML


def _interval_rows(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lead = rng.gauss(0, 1500)
        win = rng.random() < 1 / (1 + math.exp(-lead / 500))
        vals = {}
        for s in FL.SNAPSHOT_STATS:
            base = rng.randrange(1000, 5000)
            vals[f"{s}_a"], vals[f"{s}_b"] = base + int(lead if s == "total_gold" else 0), base
        rows.append({"match_id": f"M{i}", "lane": "TOP", "champion_a_id": 1, "champion_b_id": 2, "interval_min": 15, "win_a": win, **vals})
    cols = ["match_id", "lane", "champion_a_id", "champion_b_id", "interval_min", "win_a"] + [f"{s}_{x}" for s in FL.SNAPSHOT_STATS for x in "ab"]
    schema = "match_id string, lane string, champion_a_id long, champion_b_id long, interval_min long, win_a boolean, " + ", ".join(
        f"{c} long" for c in cols[6:]
    )
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_classifier_beats_chance_on_held_out_matches(spark):
    scored = ML.win_prediction(_interval_rows(spark))
    acc = {r.split: r.accuracy for r in ML.prediction_accuracy(scored).collect()}
    assert acc["test"] > 0.75
    assert scored.count() == 600


def _newton(games, reg=0.1):
    """Full-matrix Newton on the penalised Bradley-Terry log-likelihood (NumPy)."""
    import numpy as np

    ids = sorted({a for a, _, _, _ in games} | {b for _, b, _, _ in games})
    idx = {c: i for i, c in enumerate(ids)}
    r = np.zeros(len(ids))
    for _ in range(100):
        g = -reg * r
        h = reg * np.eye(len(ids))
        for a, b, n, w in games:
            i, j = idx[a], idx[b]
            p = 1 / (1 + math.exp(r[j] - r[i]))
            g[i] += w - n * p
            g[j] -= w - n * p
            c = n * p * (1 - p)
            h[i, i] += c
            h[j, j] += c
            h[i, j] -= c
            h[j, i] -= c
        step = np.linalg.solve(h, g)
        r = r + step
        if np.abs(step).max() < 1e-12:
            break
    return {c: float(r[idx[c]]) for c in ids}


def test_ratings_match_direct_solution(spark):
    rng = random.Random(11)
    strength = {1: 1.0, 2: 0.0, 3: -1.0, 4: 0.5}
    rows = []
    for i in range(400):
        a, b = rng.sample(sorted(strength), 2)
        win = rng.random() < 1 / (1 + math.exp(strength[b] - strength[a]))
        rows.append((f"M{i}", a, b, "MIDDLE", win))
    rows.append(("X", 1, 1, "MIDDLE", True))  # mirror pairing, ignored
    detail = spark.createDataFrame(rows, "match_id string, champion_a_id long, champion_b_id long, lane string, win_a boolean")
    got = {r.champion_id: r.rating for r in ML.champion_strength_ratings(detail, tolerance=1e-9, max_iterations=400).collect()}
    agg = {}
    for _, a, b, _, w in rows:
        if a != b:
            n, k = agg.get((a, b), (0, 0))
            agg[(a, b)] = (n + 1, k + int(w))
    expected = _newton([(a, b, n, k) for (a, b), (n, k) in agg.items()])
    assert set(got) == set(expected)
    for k in expected:
        assert abs(got[k] - expected[k]) < 1e-6
    assert got[1] > got[2] > got[3]
