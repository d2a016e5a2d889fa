"""Integer vectors and the steps that Lloyd's algorithm repeats on them, whatever finds the nearest centre.

Components are scaled and rounded down to integers, so that sums, means and
distances are exact and come out the same on every run and cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components must stay below this, so that no squared distance over up to 64 of them overflows.
TOO_LARGE = 1 << 27


def integer_vectors(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """(row, vector): every row with a usable vector, as a struct, and its components as floor(scale * x).

    A vector that is null, or holds a null, a NaN or an infinity, is left out.
    A scaled component of ``TOO_LARGE`` or more is an error.
    """
    finite = lambda x: F.abs(x.cast("double")) < float("inf")  # not true for NaN either
    error = F.raise_error(F.lit(f"a vector component is too large for the scale {scale}")).cast("int")
    scaled = lambda x: x.cast("double") * scale
    # Null for unusable components, as Spark may scale a vector before it filters it.
    whole = lambda x: F.when(F.abs(scaled(x)) < TOO_LARGE, F.floor(scaled(x)).cast("int")).when(finite(x), error)
    usable = F.forall(vector_col, lambda x: x.isNotNull() & finite(x))
    return rows.where(usable).select(F.struct("*").alias("row"), F.transform(vector_col, whole).alias("vector"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of 64-bit integers."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(lists), -1)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances, a row per point and a column per centre."""
    out = np.empty((len(points), len(centres)), np.int64)
    for i, centre in enumerate(centres):
        apart = points - centre
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def group_sums(groups: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """A row per group from 0 to ``count`` - 1: how many points it has, then their exact component sums."""
    order = np.argsort(groups, kind="stable")
    ends = np.searchsorted(groups[order], np.arange(count + 1))
    before = np.zeros((len(points) + 1, points.shape[1]), np.int64)
    np.cumsum(points[order], axis=0, out=before[1:])
    return np.column_stack([np.diff(ends), before[ends[1:]] - before[ends[:-1]]])


def sum_groups(stored: DataFrame, sums_of: Callable[[pa.RecordBatch], np.ndarray], width: int) -> dict[int, list[int]]:
    """By group, how many points it has and their component sums, over all of ``stored``.

    ``sums_of`` gives them for a batch, as :func:`group_sums` does.  A task
    adds up its batches and sends one row per group, so what is shuffled and
    collected depends on the number of groups and tasks, not on the rows.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(sums_of(batch) for batch in batches if batch.num_rows)
        if np.ndim(total):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["group", "sums"])

    added = stored.mapInArrow(local, "group int, sums array<long>").groupBy("group").agg(
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]))
    return dict(map(tuple, added.collect()))


def moved(centres: np.ndarray, sums: dict[int, list[int]]) -> np.ndarray:
    """Every centre at the rounded-down mean of its group; one without points stays where it is."""
    out = centres.copy()
    for group, (n, *totals) in sums.items():
        out[group] = [total // n for total in totals]
    return out


def first_vectors(vectors: DataFrame, order: Column, count: int) -> list[list[int]]:
    """The ``count`` first vectors by ``order``, nulls last; ties go to the smaller vector."""
    first = vectors.select(order.alias("place"), "vector").orderBy(F.col("place").asc_nulls_last(), "vector").limit(count)
    return [r.vector for r in first.collect()]


def decimal_digest(numbers: np.ndarray) -> str:
    """SHA-256, in hex, of the numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
