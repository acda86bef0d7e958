"""Centroid clustering of integer vectors with bounds from an n-simplex projection.

A few pivots span a simplex. A vector's distances to them, measured once and
stored, fix the apex that the vector adds to that simplex: coordinates within the
pivots' hull, and a height above it. The heights of two vectors may point the
same way or opposite ways, so the distance of two apexes bounds that of the
vectors from below, and with one of them mirrored from above. A centroid whose
lower bound exceeds the smallest upper bound can't be the nearest. Only the
others are compared, exactly, on integers.

Vectors stay where they are in every round. Tasks add up the vectors of each
cluster, and only those sums are shuffled, so a large cluster is no special case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.tables import read_table, saved
from slotwise.session import ship_package

SIZE = 64  # components of a vector
SCALE = 256  # a component x becomes floor(SCALE * x)
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 8
SLACK = 1e-6  # relative allowance for rounding in the bounds


class Simplex:
    """The simplex of some pivots; ``corners`` holds their coordinates, one pivot a row."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = independent(pivots.astype(np.float64))
        edges = self.pivots[1:] - self.pivots[0]
        # Row i of the triangular factor holds the coordinates of pivot i + 1 when pivot 0 is the origin.
        self.corners = np.linalg.qr(edges.T, mode="r").T if len(edges) else np.zeros((0, 0))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in self.pivots], axis=1)

    def apexes(self, distances: np.ndarray) -> np.ndarray:
        """Coordinates of the vectors with these distances to the pivots; the last one is the height."""
        squares = distances**2
        sides = (self.corners**2).sum(axis=1)
        right = (squares[:, :1] + sides - squares[:, 1:]) / 2
        inside = np.linalg.solve(self.corners, right.T).T if len(sides) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (inside**2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def independent(pivots: np.ndarray) -> np.ndarray:
    """The first pivot and those that add a direction of their own to the ones before."""
    kept, base = [pivots[0]], np.zeros((0, pivots.shape[1]))
    for p in pivots[1:]:
        edge = p - pivots[0]
        rest = edge - base.T @ (base @ edge)
        rest -= base.T @ (base @ rest)
        if np.linalg.norm(rest) > 1e-3 * max(np.linalg.norm(edge), 1):
            kept.append(p)
            base = np.vstack([base, rest / np.linalg.norm(rest)])
    return np.array(kept)


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each vector and centroid, whether the bounds leave the centroid a chance to be the nearest."""
    inside = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = inside + (apexes[:, None, -1] - centres[None, :, -1]) ** 2
    upper = inside + (apexes[:, None, -1] + centres[None, :, -1]) ** 2
    size = (apexes**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)[None, :]
    return lower - SLACK * size <= (upper + SLACK * size).min(axis=1)[:, None] + 1e-6


def assign(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each vector; ties go to the smaller number."""
    nearest = np.zeros(len(vectors), dtype=np.int32)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    open_pairs = possible(apexes, centres)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_pairs[:, number])
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        closer = distance < best[rows]
        best[rows[closer]] = distance[closer]
        nearest[rows[closer]] = number
    return nearest, best


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of the rows whose vectors are complete, as whole numbers."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.where((F.size(x) == size) & finite).select(
        F.col(id_col).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector")
    )


def start_order(vec_id: Column) -> Column:
    return F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")).cast("binary"), 256)


def cluster_vectors(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = SIZE,
    scale: int = SCALE,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    pivots: int = PIVOTS,
) -> DataFrame:
    """Put every complete vector into one of ``clusters`` clusters.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``. Vectors that are null, have another number of components or
    hold a null or non-finite one are left out. Repeated rows each count. Rows with
    a null id take part but start no cluster. With fewer vectors than ``clusters``
    there are as many clusters as vectors with an id; without any the result is
    empty. Squared distances must fit in a long. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    whole = saved(whole_vectors(rows, id_col, vector_col, size, scale), "whole-vectors")
    first = whole.where("vec_id is not null").orderBy(start_order(F.col("vec_id")), "vec_id", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, size)
    simplex = Simplex(centroids[:pivots]) if len(first) else None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = simplex.distances(matrix(batch.column(1), np.float64))
            lists = pa.ListArray.from_arrays(np.arange(0, far.size + 1, far.shape[1], dtype=np.int32), far.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "pivot_distances"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, cluster int, distance long"
    if not len(first):
        return described(spark.createDataFrame([], result), centroids)
    stored = saved(whole.mapInArrow(measure, f"vec_id {id_type}, vector array<long>, pivot_distances array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = matrix(batch.column("vector"), np.int64)
        apexes = simplex.apexes(matrix(batch.column("pivot_distances"), np.float64))
        centres = simplex.apexes(simplex.distances(centroids.astype(np.float64)))
        return vectors, *assign(vectors, apexes, centroids, centres)

    for _ in range(rounds):
        centroids = moved(stored, assigned, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, best = assigned(batch, centroids)
            columns = [batch.column("vec_id"), pa.array(nearest), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return described(saved(stored.mapInArrow(label, result), "clusters"), centroids)


def moved(stored: DataFrame, assigned, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; empty clusters keep theirs."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors, nearest, _ = assigned(batch, centroids)
            np.add.at(sums, nearest, vectors)
            counts += np.bincount(nearest, minlength=len(centroids))
        for number in np.flatnonzero(counts):
            at = np.arange(sums.shape[1], dtype=np.int32)
            columns = [np.full(len(at), number, np.int32), at, sums[number], np.full(len(at), counts[number])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "at", "total", "n"])

    parts = stored.mapInArrow(add_up, "cluster int, at int, total long, n long")
    centroids = centroids.copy()
    # One row for each component of each centroid, whatever the number of vectors.
    for r in parts.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        centroids[r.cluster, r.at] = r.total // r.n
    return centroids


def described(labels: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``labels`` with the sums of distances and a digest of each row's centroid."""
    spark = labels.sparkSession
    texts = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(texts, "cluster int, _centroid string").select(
        "cluster", F.sha2(F.col("_centroid").cast("binary"), 256).alias("centroid_sha256")
    )
    sums = labels.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row for each cluster.
    clusters = sums.join(digests, "cluster").crossJoin(total)
    return labels.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(read_table(spark, path, "embeddings"))
