"""Cluster vectors around centroids, most of which a cheap lower bound rules out.

The vectors are rotated so that their leading coordinates hold most of what
tells them apart (the principal components).  Stored with each vector are
these coordinates and the norm of the rest.  The distance between two vectors'
leading coordinates, squared, plus the squared difference of their rests'
norms is never more than their squared distance.  So the bound, on few
coordinates, leaves few centroids to a vector, and only those are compared,
exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.vectors import first_vectors, group_sums, integer_vectors, matrix, moved, sum_groups
from freightlens.session import run_folder
from freightlens.sources.store import stage

#: Coordinates after the rotation that the bound looks at.
LEADING = 12
#: Rounding errors of the bound, as a share of the squared norms, that must not rule a centroid out.
ROUNDING = 1e-9


def principal_axes(vectors: DataFrame, length: int, leading: int) -> np.ndarray:
    """The ``leading`` orthonormal axes (as columns) along which the vectors vary most.

    Every task sends the sums of its vectors and of their products.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            points = np.column_stack([np.ones(batch.num_rows), matrix(batch.column(0)) if batch.num_rows else np.empty((0, length))])
            total += points.T @ points
        yield pa.RecordBatch.from_arrays([pa.array(range(length + 1), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["line", "sums"])

    lines = vectors.select("vector").mapInArrow(moments, "line int, sums array<double>").groupBy("line").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(length + 1)]).alias("sums"))
    total = np.array([r.sums for r in lines.orderBy("line").collect()])
    mean = total[0, 1:] / total[0, 0]
    return np.linalg.eigh(total[1:, 1:] / total[0, 0] - np.outer(mean, mean))[1][:, :-leading - 1:-1]


def projected(points: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates along the axes, and the norm of what they leave out."""
    leading = points @ axes
    rest = np.einsum("ij,ij->i", points, points) - np.einsum("ij,ij->i", leading, leading)
    return np.column_stack([leading, np.sqrt(np.maximum(rest, 0))])


def nearest_centroids(points: np.ndarray, sketch: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point, of equally near ones the first, and the squared distance to it."""
    short = projected(centroids.astype(float), axes)
    norms = lambda rows: np.einsum("ij,ij->i", rows, rows)
    size = norms(sketch)[:, None] + norms(short)
    bound = size - 2 * sketch @ short.T - ROUNDING * size - 1

    def exact(rows: np.ndarray, which: np.ndarray) -> np.ndarray:
        apart = points[rows] - centroids[which]
        return np.einsum("ij,ij->i", apart, apart)

    everyone = np.arange(len(points))
    likely = bound.argmin(axis=1)
    distance = exact(everyone, likely)
    rows, which = np.nonzero(bound <= distance[:, None])  # the survivors, the likely one among them
    squares = exact(rows, which)
    order = np.lexsort((which, squares, rows))
    first = order[np.searchsorted(rows[order], everyone)]
    return which[first], squares[first]


def with_sketches(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """(vector, sketch): the vectors with their leading rotated coordinates and the norm of the rest."""

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketch = projected(matrix(batch.column(0)).astype(float), axes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketch.tolist(), pa.list_(pa.float64()))], ["vector", "sketch"])

    return vectors.select("vector").mapInArrow(rotate, "vector array<int>, sketch array<double>")


def fit_centroids(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The centroids after ``rounds`` of Lloyd's algorithm that start from ``first``, and the axes used on the way."""
    spark, (clusters, length) = vectors.sparkSession, first.shape
    axes = principal_axes(vectors, length, min(LEADING, length))
    stored, centroids = stage(spark, with_sketches(vectors, axes), run_folder(spark, "vector_sketches")), first
    for _ in range(rounds):
        def sums_of(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            points, sketch = matrix(batch.column(0)), batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            return group_sums(nearest_centroids(points, sketch, centroids, axes)[0], points, clusters)

        centroids = moved(centroids, sum_groups(stored, sums_of, length))
    return centroids, axes


def assign_clusters(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Add ``cluster``, the nearest centroid, and ``distance``, squared, to every vector."""

    @F.arrow_udf("cluster int, distance long")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            points = matrix(batch) if len(batch) else np.empty((0, centroids.shape[1]), np.int64)
            cluster, distance = nearest_centroids(points, projected(points.astype(float), axes), centroids, axes)
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return vectors.withColumn("found", assign("vector")).select("row", "found.cluster", "found.distance")


def cluster_vectors(rows: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, length: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, and the final centroids.

    The frame has a row per usable vector: row (all input columns, as a
    struct), cluster and distance (squared, in scaled units).  A vector is
    left out if it is null, has not ``length`` components, or holds a null,
    NaN or infinity.  The centroids start at the vectors whose ids, hashed
    with ``seed``, come first; with fewer vectors than ``clusters`` there are
    as many centroids as vectors.  Repeated rows count as often as they come;
    an empty table gives an empty result and no centroids.
    """
    vectors = integer_vectors(rows.where(F.size(vector_col) == length), vector_col, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row")[id_col].cast("string")), 256)
    first = first_vectors(vectors, place, clusters)
    if not first:
        none = vectors.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none.limit(0), np.empty((0, length), np.int64)
    centroids, axes = fit_centroids(vectors, np.array(first, np.int64), rounds)
    return assign_clusters(vectors, centroids, axes), centroids
