"""Clusters equal a plain k-means in Python integers, and the pivots spare work."""

import hashlib
import math
import random

import numpy as np

from touchdown.llm.centroids import Centroids, cluster_vectors, distances, nearest


def _plain(rows, k, rounds, dims, scale):
    kept = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)
    ]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    assign = lambda: [min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c)) for _, v in kept]
    for _ in range(rounds):
        labels = assign()
        for c in set(labels):
            members = [v for (_, v), label in zip(kept, labels) if label == c]
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    labels = assign()
    found = [(i, c, square(v, centroids[c])) for (i, v), c in zip(kept, labels)]
    total = {c: sum(d for _, x, d in found if x == c) for c in set(labels)}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return sorted((i, c, d, total[c], sum(total.values()), digest(c)) for i, c, d in found)


def test_equals_plain_k_means(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(draw.choice([-1, 0, 2]), 0.3) for _ in range(4)]) for i in range(300)]
    # Ties, repeated vectors, and vectors that cannot be used.
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 340)] + [(-7, [-0.0001, 0.0, 1.0, 1e-9])]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0, None, 1.0, 1.0]), (404, [math.nan] * 4), (405, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as cluster", "1 as distance", "2 as point").repartition(5)
    for k, rounds in ((8, 10), (3, 1), (1, 2)):
        got = sorted(map(tuple, cluster_vectors(table, k, rounds, dims=4).collect()))
        assert got == _plain(rows, k, rounds, 4, 1024)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    twice = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.25])] * 2 + [(None, [1.0, 1.0])], schema), dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in twice.collect()) == [(0, 0), (1, 0), (1, 0)]


def test_pivots_rule_out_distant_centroids():
    draw = np.random.default_rng(1)
    centres = draw.integers(-5000, 5000, (16, 8))
    points = (centres[draw.integers(0, 16, 2000)] + draw.integers(-50, 50, (2000, 8))).astype(np.int64)
    pivots = centres[:8]
    label, distance, spent = nearest(points, distances(points, pivots), Centroids(centres, distances(centres, pivots)))
    every = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (label == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert spent < every.size / 4
