"""Clusters against plain k-means in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from dispensa.llm.clustering import Axes, cluster, nearest


def plain_clusters(rows, k, rounds, seed, dims, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in drawn[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[j]) for x in zip(*groups[j])] if j in groups else c
                   for j, c in enumerate(centres)]
    placed = [(i, *place(v)[::-1]) for i, v in kept]
    spread = {j: sum(d for _, c, d in placed if c == j) for _, j, _ in placed}
    return sorted(((i, j, d, spread[j], sum(spread.values()), centres[j]) for i, j, d in placed), key=repr)


@pytest.mark.parametrize("k", [1, 5, 40])
def test_equals_plain_k_means(spark, k):
    draw = random.Random(k)
    rows = [(i, [draw.gauss(i % 4, 0.7) for _ in range(6)]) for i in range(150)]
    rows += [(i, [0.5] * 6) for i in range(150, 190)]  # ties and equal vectors
    rows += [rows[3], (None, [1.0] * 6), (900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, []),
             (904, [float("nan")] + [0.0] * 5), (905, [float("-inf")] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "x", 1.5) for i, v in rows],
                                  "vec_id long, embedding array<double>, cluster string, distance double")
    got = cluster(table, k, 4, 3, dims=6, scale=64, leading=2).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain_clusters(rows, k, 4, 3, 6, 64)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster(table, 3, 2, 3).collect() == []


def test_most_centroids_are_ruled_out_unmeasured():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (20, 8))
    points = centres[rng.integers(0, 20, 2000)] + rng.integers(-20, 20, (2000, 8))
    axes = Axes(points.mean(0), np.linalg.eigh(np.cov(points.T))[1][:, ::-1][:, :4])
    best, distance, measured = nearest(points, *axes.split(points), centres, axes)
    every = ((points[:, None] - centres) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert measured < 1.5 * len(points)
