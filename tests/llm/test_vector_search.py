"""Tree search against brute force, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from slotwise.llm.vector_search import best, nearest_neighbours


def brute(ids, x, queries, k=10):
    out = {}
    for q in queries:
        d = np.sqrt(((x - x[ids.index(q)]) ** 2).sum(1))
        out[q] = sorted((s, i) for s, i in zip(d, ids) if i != q)[:k]
    return out


def test_recall_and_order(spark):
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(draw.normal(0, 2, 12), 1, (400, 12)) for _ in range(8)] + [np.ones((700, 12))])
    ids = list(range(0, 3 * len(x), 3))
    docs = spark.createDataFrame([(i, v.tolist(), "x") for i, v in zip(ids, x)], "vec_id long, embedding array<double>, leaf string")
    rows = nearest_neighbours(docs, F.col("vec_id") % 100 == 0).collect()
    want = brute(ids, x, [i for i in ids if i % 100 == 0])
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got.keys() == want.keys() and all(len(v) == 10 and v == sorted(v) for v in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    assert got[9600] == want[9600]  # one of 700 equal vectors: the smallest ids win


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [4.0, 6.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0])]
    rows += [(6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (100, [4.0, 6.0]), (200, None)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_neighbours(docs, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 0.0), (0, 2, 2, 5.0), (0, 3, 100, 5.0), (100, 1, 2, 0.0), (100, 2, 0, 5.0), (100, 3, 1, 5.0)]
    assert nearest_neighbours(docs.limit(0), F.lit(True)).count() == 0


def test_fewer_rows_than_asked_for():
    found = best(np.ones((1, 2)), np.array([1]), np.ones((1, 2)), np.array([1]), 10)
    assert found.empty
