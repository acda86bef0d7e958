"""Nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and has a bounded number of leaves, so
it fits in every task. Every vector is then put into its leaf. A query walks
the tree best bin first: a priority queue holds the branches seen so far by
the distance to their centres, and the nearest is opened next. How many leaves
a query visits is calibrated: a sample of queries is answered exactly over all
vectors, and the visits are widened until the wanted share of those neighbours
lies in the visited leaves.

Queries meet the vectors of their leaves in blocks of bounded size. A leaf with
a large share of all vectors is cut into many blocks, so it is no special case.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table, saved
from slotwise.session import ship_package

SAMPLE = 20_000  # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF_ROWS = 256
MAX_LEAVES = 4096
BLOCK = 4096  # vectors or queries that meet in one block
TRIALS = 200  # queries that are answered exactly for the calibration
RECALL = 0.97  # of the calibration queries; the promise is 0.9


@dataclass
class Tree:
    """Nodes in breadth-first order; ``leaf`` is the leaf number or -1, children are ``first .. first + count``."""

    centres: np.ndarray
    first: np.ndarray
    count: np.ndarray
    leaf: np.ndarray

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: at every node, the child with the nearest centre."""
        at = np.zeros(len(x), dtype=np.int64)
        for node in range(len(self.leaf)):
            if self.leaf[node] < 0:
                here = np.flatnonzero(at == node)
                if len(here):
                    children = self.centres[self.first[node] : self.first[node] + self.count[node]]
                    at[here] = self.first[node] + nearest(x[here], children)
        return self.leaf[at]

    def leaves(self, q: np.ndarray) -> Iterator[int]:
        """All leaves for one query, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield int(self.leaf[node])
                continue
            a, n = self.first[node], self.count[node]
            for k, d in enumerate(((self.centres[a : a + n] - q) ** 2).sum(1)):
                heapq.heappush(queue, (float(d), int(a + k)))


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * x @ centres.T, axis=1)


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 1) -> Tree:
    """Split the largest part of the sample again and again until there are ``leaves`` leaves.

    A part of equal vectors is not split.
    """
    draw = np.random.default_rng(seed)
    centres, first, count = [sample.mean(0)], [0], [0]
    queue = [(-len(sample), 0, np.arange(len(sample)))]
    total = 1
    while queue and total < leaves:
        _, node, rows = heapq.heappop(queue)
        different = np.unique(sample[rows], axis=0)
        if len(different) < 2:
            continue
        means = different[draw.choice(len(different), min(BRANCHES, len(different)), replace=False)]
        for _ in range(10):
            owner = nearest(sample[rows], means)
            kept = np.unique(owner)
            means = np.stack([sample[rows[owner == k]].mean(0) for k in kept])
        owner = nearest(sample[rows], means)
        first[node], count[node] = len(centres), len(means)
        for k in range(len(means)):
            centres.append(means[k])
            first.append(0)
            count.append(0)
            mine = rows[owner == k]
            if len(mine) > 1:
                heapq.heappush(queue, (-len(mine), len(centres) - 1, mine))
        total += len(means) - 1
    count = np.array(count)
    leaf = np.where(count == 0, np.cumsum(count == 0) - 1, -1)
    return Tree(np.array(centres), np.array(first), count, leaf)


def best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``x`` to each query but itself, ties to the smaller id.

    A product finds the rows that may be among them; their distances are then taken exactly.
    """
    out = []
    for at in range(0, len(queries), 64):
        q = queries[at : at + 64]
        rough = (q**2).sum(1)[:, None] + (x**2).sum(1) - 2 * q @ x.T
        rough[query_ids[at : at + 64, None] == ids] = np.inf
        edge = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + np.abs((q**2).sum(1)) + (x**2).sum(1).max())
        for i in range(len(q)):
            may = np.flatnonzero((rough[i] <= edge[i] + slack[i]) & np.isfinite(rough[i]))
            score = np.sqrt(((x[may] - q[i]) ** 2).sum(1))
            order = np.lexsort((ids[may], score))[:k]
            out.append((np.full(len(order), query_ids[at + i]), ids[may][order], score[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))


FOUND = "query_id long, vec_id long, score double"


def top(found: DataFrame, k: int) -> DataFrame:
    """Rank what the blocks found; Spark keeps ``k`` rows per query and task before the shuffle."""
    return found.selectExpr(
        "query_id", "row_number() over (partition by query_id order by score, vec_id) as rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, v`` without null, zero or non-finite vectors, and of the most common length only."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "vec_id is not null and v is not null and exists(v, x -> x <> 0)"
        " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    length = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("v") == (length["d"] if length else 0))


def exact_neighbours(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The nearest rows to a bounded set of queries, by comparing each with every row."""
    q, ids = _matrix(queries["v"]), queries["vec_id"].to_numpy()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best(q, ids, _matrix(batch["v"]), batch["vec_id"].to_numpy(), k)

    return top(rows.mapInPandas(run, FOUND), k)


def calibrate(tree: Tree, rows: DataFrame, trials: pd.DataFrame, k: int, recall: float) -> int:
    """The fewest leaf visits that reach ``recall`` on the trial queries."""
    truth = exact_neighbours(rows.select("vec_id", "v"), trials, k).select("query_id", "vec_id")
    places = truth.join(rows.select("vec_id", "leaf"), "vec_id").toPandas()
    if places.empty:
        return 1
    order = {i: {leaf: n for n, leaf in enumerate(tree.leaves(q))} for i, q in zip(trials["vec_id"], _matrix(trials["v"]))}
    needed = np.sort([order[q][leaf] + 1 for q, leaf in zip(places["query_id"], places["leaf"])])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = RECALL,
) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` marks (a condition on ``vec_id``).

    Returns ``query_id, rank, vec_id, score``, nearest first; the score is the
    Euclidean distance in double precision, and ties go to the smaller id. Rows
    with a null id, or a vector that is null, zero, not finite or of another
    length than most, take no part. With fewer rows than ``k``, all are returned.
    A repeated id is found each time. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors, id_col, vector_col)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    leaves = int(min(MAX_LEAVES, len(sample), max(1, rows.count() // LEAF_ROWS)))
    tree = fit_tree(_matrix(sample["v"]), leaves)
    packed = spark.sparkContext.broadcast(pickle.dumps(tree))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = pickle.loads(packed.value)
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.place(_matrix(batch["v"])))

    placed = saved(rows.mapInPandas(place, "vec_id long, v array<double>, leaf long"), "vector-leaves")
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # one row a leaf
    visits = calibrate(tree, placed, sample.head(TRIALS), k, recall)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = pickle.loads(packed.value)
        for batch in batches:
            out = []
            for i, v in zip(batch["vec_id"], batch["v"]):
                seen = 0
                for n, leaf in enumerate(tree.leaves(np.asarray(v))):
                    if n >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    blocks = -(-sizes.get(leaf, 0) // BLOCK)
                    out += [(i, v, leaf, b) for b in range(blocks)]
            yield pd.DataFrame(out, columns=["query_id", "q", "leaf", "block"])

    queries = placed.where(is_query).select("vec_id", "v")
    parts = max(1, -(-queries.count() * min(visits, len(sizes)) // (BLOCK * len(sizes))))  # blocks of queries at each leaf
    asked = queries.mapInPandas(visit, "query_id long, q array<double>, leaf long, block long").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), F.lit(parts))
    )
    blocks = F.ceil(F.element_at(F.create_map(*[F.lit(int(x)) for pair in sizes.items() for x in pair]), F.col("leaf")) / BLOCK)
    stored = placed.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(7)), blocks)).withColumn(
        "part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)"))
    )

    def meet(q: pa.Table, x: pa.Table) -> pa.Table:
        q, x = q.to_pandas(), x.to_pandas()
        if q.empty or x.empty:
            found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        else:
            found = best(_matrix(q["q"]), q["query_id"].to_numpy(), _matrix(x["v"]), x["vec_id"].to_numpy(), k)
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        return pa.Table.from_pandas(found, schema=schema, preserve_index=False)

    keys = ["leaf", "block", "part"]
    return top(asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(meet, FOUND), k)


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, path, "embeddings"), F.col("vec_id") % 100 == 0)
