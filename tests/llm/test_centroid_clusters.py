"""Clustering against a plain version, and bounds against true distances."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from cabflow.llm.centroid_clusters import Nearest, choose_pivots, cluster, lower_bounds, pivot_distances, squared

SCHEMA = "vec_id long, embedding array<float>, cluster string"  # a column with the name of a result


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((str(i), n, d, sum(e for _, e, m in found if m == n), sum(e for _, e, _ in found), digest[n]) for i, d, n in found)


def made_up_vectors(n: int, seed: int = 5):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 0.3) for _ in range(64)] for _ in range(12)]
    return [(i, [m + rng.gauss(0, 0.05) for m in rng.choice(middles)], "x") for i in range(n)]


def test_equals_the_plain_version(spark):
    rows = made_up_vectors(160)
    rows += [(200, rows[3][1], "x"), (3, rows[3][1], "x"), (None, rows[4][1], "x"), (201, None, "x"), (202, [], "x"), (203, [1.0] * 63, "x"),
             (204, [None] + [1.0] * 63, "x"), (205, [math.nan] * 64, "x"), (206, [math.inf] * 64, "x"), (207, [0.0] * 64, "x"), (208, [9000.0] * 64, "x")]
    found = cluster(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == plain_clusters(rows)


def test_few_equal_or_no_vectors(spark):
    same = [(i, [0.5] * 64, "x") for i in range(10)]
    for rows in (same, made_up_vectors(3), [(1, None, None)], []):
        assert sorted((str(r[0]), *r[1:]) for r in cluster(spark.createDataFrame(rows, SCHEMA)).collect()) == plain_clusters(rows)


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(3)
    middles = rng.integers(-3000, 3000, (8, 64))
    points = middles[rng.integers(0, 8, 2000)] + rng.integers(-40, 40, (2000, 64))
    pivots = choose_pivots(middles, 4)
    to_pivots = pivot_distances(points, pivots)
    bounds = lower_bounds(to_pivots, pivot_distances(middles, pivots), pivot_distances(pivots, pivots))
    exact = np.stack([squared(points, c[None]) for c in middles], axis=1)
    assert (bounds <= np.sqrt(exact)).all()
    nearest = Nearest(middles, pivots)
    label, distance = nearest.find(points, to_pivots)
    assert (label == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert nearest.compared < exact.size / 2
