"""Exact k-means on integer vectors, with centroids ruled out in a rotated space.

Components become integers first, so every distance, sum and centroid is exact and a run
gives the same clusters on any number of tasks. The vectors' principal axes are found
once, from the moments of all of them. Beside its integers each vector then stores its
coordinates on the leading axes and the norm of what those leave out. For a centroid taken
apart the same way,

    |projected difference|^2 + (difference of the residual norms)^2

is never more than the true squared distance. A centroid whose bound exceeds the best
distance found so far is out; the others are measured in integers.

Every round is one pass over the stored vectors in which each task returns sums and counts
per cluster. Only those sums, bounded by clusters times dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensa.llm.text import Scratch

# Squared distances of up to 64 such components still fit 64 bits.
_LARGEST = 1 << 27


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(rows: DataFrame, add, size: int, kind: str) -> np.ndarray:
    """Sum over all rows of what ``add`` returns for a batch: ``size`` numbers of one kind."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            total += add(batch)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "total"])

    found = np.zeros(size, dtype=object if kind == "long" else np.float64)
    parts = rows.mapInArrow(partial, f"place long, total {kind}")
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():
        found[place] = total
    return found


class Axes:
    """The leading principal axes of a set of vectors."""

    def __init__(self, mean: np.ndarray, axes: np.ndarray):
        self.mean, self.axes = mean, axes

    @classmethod
    def of(cls, vectors: DataFrame, dims: int, leading: int) -> Axes:
        def moments(batch: pa.RecordBatch) -> np.ndarray:
            x = _matrix(batch.column("point"), dims).astype(np.float64)
            return np.concatenate([[len(x)], x.sum(0), (x.T @ x).ravel()])

        total = _totals(vectors.select("point"), moments, 1 + dims + dims * dims, "double")
        mean = total[1:dims + 1] / max(total[0], 1)
        spread = total[dims + 1:].reshape(dims, dims) / max(total[0], 1) - np.outer(mean, mean)
        return cls(mean, np.linalg.eigh(spread)[1][:, ::-1][:, :leading])

    def split(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates on the axes, and the norm of the rest."""
        centred = points - self.mean
        leading = centred @ self.axes
        return leading, np.linalg.norm(centred - leading @ self.axes.T, axis=1)


def nearest(points: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            axes: Axes) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of every point (the first of equals), its squared distance, and how
    many distances were measured."""
    c_leading, c_rest = axes.split(centroids)
    bound = np.stack([((leading - c) ** 2).sum(1) + (rest - r) ** 2 for c, r in zip(c_leading, c_rest)], axis=1)
    # Bounds are rounded; the allowance is far above the error and far below real gaps.
    size = (leading ** 2).sum(1) + rest ** 2 + (axes.mean ** 2).sum() + ((c_leading ** 2).sum(1) + c_rest ** 2).max()
    bound -= 1e-9 * size[:, None]

    best = bound.argmin(axis=1)
    distance = ((points - centroids[best]) ** 2).sum(1)
    first, measured = best.copy(), len(points)
    for c in range(len(centroids)):
        open_ = np.flatnonzero((bound[:, c] <= distance) & (first != c))
        measured += len(open_)
        d = ((points[open_] - centroids[c]) ** 2).sum(1)
        closer = (d < distance[open_]) | ((d == distance[open_]) & (c < best[open_]))
        best[open_[closer]], distance[open_[closer]] = c, d[closer]
    return best, distance, measured


def _place(batch: pa.RecordBatch, centroids: np.ndarray, axes: Axes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = _matrix(batch.column("point"), centroids.shape[1]).astype(np.int64)
    leading = _matrix(batch.column("leading"), axes.axes.shape[1])
    best, distance, _ = nearest(points, leading, batch.column("rest").to_numpy(), centroids, axes)
    return points, best, distance


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int, row_id: str = "vec_id", vector: str = "embedding",
            dims: int = 64, scale: int = 1024, leading: int = 16) -> DataFrame:
    """``row_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and the
    final ``centroid`` of every vector.

    A component x becomes floor(scale * x). The first centroids are the ``k`` vectors with the
    smallest SHA-256 of ``<seed>:<id>``. Each round assigns every vector to its nearest centroid
    (the lower number of equals) and moves the centroid to the floor of its vectors' mean; a
    centroid without vectors stays.

    Left out: null vectors, vectors of another length, with a null, infinite or NaN component,
    or with one of 2**27 or more after scaling, whose distances would not fit 64 bits. Repeated
    rows each count and each get a row; a null id hashes like an empty one. Fewer than ``k``
    vectors make fewer clusters, and no vectors an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    value = F.col(vector)
    scaled = F.transform(value, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    sound = (F.size(value) == dims) & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * F.lit(float(scale))) < _LARGEST))
    points = vectors.where(sound).select(F.col(row_id).alias("id"), scaled.cast("array<int>").alias("point"))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    seeds = points.orderBy(draw, "point").limit(k).select("point").collect()
    kind = f"{row_id} {vectors.schema[row_id].dataType.simpleString()}, cluster int, distance long"
    if not seeds:
        return spark.createDataFrame([], f"{kind}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([s.point for s in seeds], dtype=np.int64)
    axes = Axes.of(points, dims, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, rest = axes.split(_matrix(batch.column("point"), dims))
            ends = pa.array(np.arange(len(low) + 1, dtype=np.int32) * low.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(low.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], names=["id", "point", "leading", "rest"])

    id_type = points.schema["id"].dataType.simpleString()
    stored = scratch.keep(points.mapInArrow(
        rotate, f"id {id_type}, point array<int>, leading array<double>, rest double"), "rotated")

    for _ in range(rounds):
        def sums(batch: pa.RecordBatch, centroids=centroids) -> np.ndarray:
            at, best, _ = _place(batch, centroids, axes)
            total = np.zeros((len(centroids), dims + 1), dtype=np.int64)
            for c in np.unique(best):
                mine = at[best == c]
                total[c] = [len(mine), *mine.sum(0)]
            return total.ravel()

        found = _totals(stored.select("point", "leading", "rest"), sums, len(centroids) * (dims + 1), "long")
        found = found.reshape(len(centroids), dims + 1)
        centroids = np.array([[s // row[0] for s in row[1:]] if row[0] else old
                              for row, old in zip(found.tolist(), centroids.tolist())], dtype=np.int64)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, distance = _place(batch, centroids, axes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(best.astype(np.int32)), pa.array(distance)], names=[row_id, "cluster", "distance"])

    labelled = scratch.keep(stored.mapInArrow(label, kind), "labelled")
    spread = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, spread[c], sum(spread.values()), centroids[c].tolist()) for c in sorted(spread)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(F.broadcast(clusters), "cluster").select(
        row_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
