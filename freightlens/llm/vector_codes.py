"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's algorithm over cover trees.  Every batch of
vectors is arranged, part by part, in a tree of balls: the points of a ball
are covered by balls of half its radius.  Points lie in tree order with their
cumulative sums, so the sum over a ball is one subtraction.  In a round a ball
goes to an entry as a whole if by the triangle inequality no point in it can
be nearer to another one.  Only the other balls are opened, and the points of
the last ones compared exactly.  The trees are built once, stored, and used in
every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.vectors import first_vectors, group_sums, integer_vectors, matrix, moved, squared_distances, sum_groups
from freightlens.session import run_folder
from freightlens.sources.store import stage

#: Balls with no more points than this are not divided: comparing them takes less time than dividing them.
LEAF_POINTS = 128
#: Points that may become centres, compared with the others at a time.
CENTRES_TRIED = 32


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def cover(points: np.ndarray, reach: float) -> np.ndarray:
    """For every point the row of its centre: the first one within ``reach``.

    The first point without a centre becomes the next one.  Some are tried at
    a time; of these, one that an earlier centre covers is none itself.
    """
    # Seen from the first point, rounding errors stay small against the reach.
    places, left = (points - points[0]).astype(float), np.arange(len(points))
    norms, centres = np.einsum("ij,ij->i", places, places), np.empty(len(points), np.int64)
    while len(left):
        some = left[:CENTRES_TRIED]
        near = norms[left, None] + norms[some] - 2 * places[left] @ places[some].T <= reach * reach
        np.fill_diagonal(near, True)
        for i in range(1, len(some)):
            near[:, i] &= not near[i, :i].any()
        found = near.any(axis=1)
        centres[left[found]] = some[near[found].argmax(axis=1)]
        left = left[~found]
    return centres


class CoverTree:
    """Points in tree order and balls: (first point, which is the centre, end, radius rounded up, first child, end)."""

    def __init__(self, points: np.ndarray, balls: np.ndarray):
        self.points, self.balls = points, balls

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """The tree of the points, and for each place in tree order the row of ``points`` that it holds.

        The first point that no ball covers yet becomes the next centre, so
        centres lie more than half the parent's radius apart.
        """
        order = np.arange(len(points))
        radius = int(np.ceil(np.sqrt(squared_distances(points, points[:1]).max())))
        balls = [[0, len(points), radius, 0, 0]]
        for ball in balls:  # grows while it is read
            at, end, size, *_ = ball
            ball[3] = ball[4] = len(balls)
            if end - at <= LEAF_POINTS or not size:
                continue
            inside = points[order[at:end]]
            centres = cover(inside, size / 2)
            sorted_in = np.argsort(centres, kind="stable")
            order[at:end] = order[at:end][sorted_in]
            apart = inside[sorted_in] - inside[centres[sorted_in]]
            starts = np.flatnonzero(np.diff(centres[sorted_in], prepend=-1))
            radii = np.ceil(np.sqrt(np.maximum.reduceat(np.einsum("ij,ij->i", apart, apart), starts))).astype(int)
            balls.extend([at + start, at + stop, size, 0, 0] for start, stop, size in zip(starts.tolist(), [*starts[1:].tolist(), end - at], radii.tolist()))
            ball[4] = len(balls)
        return cls(points[order], np.array(balls, np.int64)), order

    @cached_property
    def sums_before(self) -> np.ndarray:
        """For every place the sum of the points before it, and the sum of all at the end."""
        return np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that belong to one entry as a whole, their entries, and the other points (places) with theirs."""
        whole, whole_entries, compared = [], [], []
        level = self.balls[:1]
        while len(level):
            distances = np.sqrt(squared_distances(self.points[level[:, 0]], entries))
            best = distances.argmin(axis=1)
            rows = np.arange(len(level))
            nearest = distances[rows, best]
            distances[rows, best] = np.inf
            # Half a unit outweighs the rounding of the roots.
            settled = nearest + 2 * level[:, 2] + 0.5 < distances.min(axis=1)
            whole.append(level[settled])
            whole_entries.append(best[settled])
            level = level[~settled]
            last = level[:, 3] == level[:, 4]
            compared.append(ranges(level[last, 0], level[last, 1]))
            level = self.balls[ranges(level[~last, 3], level[~last, 4])]
        places = np.concatenate(compared)
        return np.concatenate(whole), np.concatenate(whole_entries), places, squared_distances(self.points[places], entries).argmin(axis=1)

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """By entry, how many points are nearest to it and their component sums."""
        balls, of_balls, places, of_places = self.assign(entries)
        sums = group_sums(of_places, self.points[places], len(entries))
        totals = np.column_stack([balls[:, 1] - balls[:, 0], self.sums_before[balls[:, 1]] - self.sums_before[balls[:, 0]]])
        np.add.at(sums, of_balls, totals)
        return sums

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """By place, the nearest entry; of equally near ones the first."""
        balls, of_balls, places, of_places = self.assign(entries)
        found = np.empty(len(self.points), np.int64)
        found[ranges(balls[:, 0], balls[:, 1])] = np.repeat(of_balls, balls[:, 1] - balls[:, 0])
        found[places] = of_places
        return found


def stored_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Cover trees of all vectors, a row per batch and part: part, points and balls (binary, 32-bit integers)."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                trees = [CoverTree.build(part)[0] for part in np.split(matrix(batch.column(0)), parts, axis=1)]
                packed = [[a.astype("<i4").tobytes() for a in arrays] for arrays in ([t.points for t in trees], [t.balls for t in trees])]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *map(pa.array, packed)], ["part", "points", "balls"])

    grown = vectors.select("vector").mapInArrow(grow, "part int, points binary, balls binary")
    return stage(vectors.sparkSession, grown, run_folder(vectors.sparkSession, "cover_trees"))


def fit_codebooks(vectors: DataFrame, first: np.ndarray, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, position) after ``rounds`` of Lloyd's algorithm that start from ``first``."""
    parts, entries, width = first.shape
    trees, codebooks = stored_trees(vectors, parts), first
    for _ in range(rounds):
        def sums_of(batch: pa.RecordBatch, codebooks: np.ndarray = codebooks) -> np.ndarray:
            sums = np.zeros((parts, entries, width + 1), np.int64)
            for part, points, balls in zip(*(column.to_pylist() for column in batch.columns)):
                unpack = lambda data, columns: np.frombuffer(data, "<i4").astype(np.int64).reshape(-1, columns)
                sums[part] += CoverTree(unpack(points, width), unpack(balls, 5)).entry_sums(codebooks[part])
            return sums.reshape(parts * entries, width + 1)

        codebooks = moved(codebooks.reshape(-1, width), sum_groups(trees, sums_of, width)).reshape(first.shape)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (binary, a byte per part: the nearest entry) and ``error`` (squared distance to these entries) to every vector."""

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            code = np.zeros((len(batch), len(codebooks)), np.uint8)
            error = np.zeros(len(batch), np.int64)
            for i, points in enumerate(np.split(matrix(batch), len(codebooks), axis=1) if len(batch) else []):
                tree, order = CoverTree.build(points)
                code[order, i] = tree.nearest(codebooks[i])
                apart = points - codebooks[i][code[:, i]]
                error += np.einsum("ij,ij->i", apart, apart)
            yield pa.StructArray.from_arrays([pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)], ["code", "error"])

    return vectors.withColumn("found", encode("vector")).select("row", "found.code", "found.error")


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks fitted to them.

    The frame has a row per usable vector: row (all input columns, as a
    struct), code and error.  A vector is left out if it is null, holds a
    null, NaN or infinity, or cannot be cut into ``parts`` equal parts.  The
    codebooks start from the ``entries`` vectors with the smallest ids, or
    all if there are fewer.  Vectors whose length differs from that of the
    smallest id are left out too.  Repeated rows count as often as they come;
    an empty table gives an empty result and codebooks without entries.
    """
    vectors = integer_vectors(rows, vector_col, scale)
    vectors = vectors.where((F.size("vector") > 0) & (F.size("vector") % parts == 0))
    first = first_vectors(vectors, F.col("row")[id_col], entries)
    if not first:
        empty = vectors.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty.limit(0), np.empty((parts, 0, 0), np.int64)
    length = len(first[0])
    vectors = vectors.where(F.size("vector") == length)
    if any(len(vector) != length for vector in first):
        first = first_vectors(vectors, F.col("row")[id_col], entries)
    start = np.stack(np.split(np.array(first, np.int64), parts, axis=1))
    codebooks = fit_codebooks(vectors, start, rounds)
    return encode_vectors(vectors, codebooks), codebooks
