"""Clusters against plain rounds over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from starloom.llm import centroids


def plain(rows, clusters, rounds, size):
    """Every vector compared with every centroid in every round, in Python integers."""
    kept = [(k, [math.floor(256 * float(x)) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        found = [near(v)[1] for _, v in kept]
        for i in set(found):
            own = [v for (_, v), f in zip(kept, found) if f == i]
            centres[i] = [sum(x) // len(own) for x in zip(*own)]
    final = [(k, *near(v)) for k, v in kept]
    total = sum(d for _, d, _ in final)
    return sorted((k, i, d, sum(e for _, e, j in final if j == i), total, centres[i]) for k, d, i in final)


def made_up(n, size, spread):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 1, (6, size))
    return [(i, [float(np.float32(x)) for x in middles[i % 6] + rng.normal(0, spread, size)]) for i in range(n)]


ODD = [(900, None), (901, [1.0] * 7), (902, [float("nan")] + [0.0] * 7), (903, [float("inf")] * 8), (904, [None] + [1.0] * 7), (905, [])]


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_plain_rounds(spark, spread):
    rows = made_up(300, 8, spread)
    rows += [(500 + i, rows[0][1]) for i in range(60)] + [(7, rows[7][1])] + ODD
    df = spark.createDataFrame([(k, v, 1, "x") for k, v in rows], "vec_id bigint, embedding array<float>, cluster int, centroid string").repartition(5)
    got = sorted(map(tuple, centroids.cluster_vectors(df, clusters=9, size=8).collect()))
    assert got == plain(rows, 9, 5, 8)


def test_few_or_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame(ODD, schema), size=8).collect() == []
    rows = made_up(3, 8, 0.1)
    got = sorted(map(tuple, centroids.cluster_vectors(spark.createDataFrame(rows, schema), size=8).collect()))
    assert got == plain(rows, 40, 5, 8)


def test_bounds_hold_and_beat_the_full_way():
    rng = np.random.default_rng(8)
    tighter = 0
    for _ in range(200):
        before = rng.normal(0, 100, (5, 3))
        after = before + rng.normal(0, 20, (5, 3))
        radii = rng.uniform(0, 80, 5)
        allowed = centroids.approaches(before, after, radii)
        for i in range(5):
            inside = rng.normal(0, 1, (300, 3))
            inside = before[i] + inside / np.linalg.norm(inside, axis=1)[:, None] * radii[i] * rng.uniform(0, 1, (300, 1)) ** 0.3
            gain = np.linalg.norm(inside[:, None] - before, axis=2) - np.linalg.norm(inside[:, None] - after, axis=2)
            assert (gain.max(axis=0) <= allowed[i] + 1e-9).all()
        tighter += (allowed < 0.9 * np.linalg.norm(after - before, axis=1)).mean()
    assert tighter / 200 > 0.3


def test_most_vectors_need_no_scan():
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1000, (10, 16)).astype(np.int64)
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-40, 40, (500, 16))
    cluster, distance, bound, scanned = centroids.assign(vectors, centres, np.full(500, -1), np.zeros(500))
    assert scanned == 500
    moved = centres + rng.integers(-30, 30, centres.shape)
    radii = np.array([np.sqrt(distance[cluster == i].max()) for i in range(10)])
    bound = bound - centroids.loosening(centres, moved, radii)[cluster]
    again, _, _, scanned = centroids.assign(vectors, moved, cluster, bound)
    assert scanned == 0 and (again == centroids.squared_distances(vectors, moved).argmin(axis=1)).all()
