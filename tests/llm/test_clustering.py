"""Clusters against a plain version that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np

from slotwise.llm.clustering import Simplex, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_clusters(rows, size, clusters, rounds, scale=256):
    kept = {
        i: [math.floor(scale * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    }
    centroids = [kept[i] for i in sorted(kept, key=lambda i: sha(f"2:{i}"))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, vs in groups.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    out = {i: nearest(v)[::-1] for i, v in kept.items()}
    sums = {}
    for n, d in out.values():
        sums[n] = sums.get(n, 0) + d
    digest = [sha(",".join(map(str, c))) for c in centroids]
    return {i: (n, d, sums[n], sum(sums.values()), digest[n]) for i, (n, d) in out.items()}


def cluster(spark, rows, **options):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    return {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df, **options).collect()}


def test_clusters_equal_full_comparison(spark):
    draw = random.Random(5)
    middles = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    values = [[float(np.float32(m + draw.gauss(0, 0.3))) for m in draw.choice(middles)] for _ in range(300)]
    values += [values[0]] * 40 + [[0.0] * 6] * 3 + [[-0.001] * 6, [1000.0] * 6]
    values += [None, [], [1.0] * 5, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] * 6]
    rows = [(3 * i + 1, v) for i, v in enumerate(values)]
    for pivots in (1, 4, 9):
        got = cluster(spark, rows, size=6, clusters=9, rounds=3, pivots=pivots)
        assert got == plain_clusters(rows, 6, 9, 3)


def test_few_equal_and_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [2.0, 0.0])]
    assert cluster(spark, rows, size=2) == plain_clusters(rows, 2, 40, 5)
    assert cluster(spark, rows[:1], size=2) == plain_clusters(rows[:1], 2, 40, 5)
    assert cluster(spark, [(1, None)], size=2) == {}


def test_apexes_bound_distances():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-300, 300, (60, 12)).astype(float)
    simplex = Simplex(np.vstack([vectors[:5], vectors[:2]]))  # repeated pivots add nothing
    apex = simplex.apexes(simplex.distances(vectors))
    assert apex.shape[1] == 5
    true = ((vectors[:, None] - vectors[None]) ** 2).sum(axis=2)
    inside = ((apex[:, None, :-1] - apex[None, :, :-1]) ** 2).sum(axis=2)
    assert (inside + (apex[:, None, -1] - apex[None, :, -1]) ** 2 <= true + 1e-3).all()
    assert (inside + (apex[:, None, -1] + apex[None, :, -1]) ** 2 >= true - 1e-3).all()
