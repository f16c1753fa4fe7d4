"""Cluster vectors around centroids, finding the nearest one by Orchard's search.

Components are scaled and rounded down to integers, so all distances, means
and ties are exact and every run gives the same clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

SCALE = 64


def usable_vectors(vectors: DataFrame, size: int, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector has exactly ``size`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector_col) == size) & finite)


def _integers(column: pa.Array, size: int) -> np.ndarray:
    """Scaled vectors as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(flat * SCALE)
    if len(whole) and np.abs(whole).max() > math.isqrt((2**63 - 1) // size) // 2:
        raise ValueError("a vector's components are too large for distances of 64 bits")
    return whole.astype(np.int64).reshape(-1, size)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


class NeighbourLists:
    """Centroids, each with all centroids in order of their distance from it."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = np.stack([_squares(centroids, c) for c in centroids])
        self.order = np.argsort(gaps, axis=1, kind="stable")
        # A neighbour at squared distance g can be as close as the present centroid at d only while g <= 4 d;
        # beyond that (g - 1) // 4 >= d, which needs no number above g.
        self.beyond = (np.take_along_axis(gaps, self.order, axis=1) - 1) // 4

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every point, the smaller one on ties, and the squared distance.

        A point reads the list of its present centroid, jumps to the list of
        any closer one that it meets, measures no centroid twice, and stops
        where the list is strictly beyond twice its present distance.  All
        points of a batch take their steps together.
        """
        best = np.zeros(len(points), dtype=np.int64)
        distance = _squares(points, self.centroids[0])
        place = np.zeros(len(points), dtype=np.int64)
        seen = np.zeros((len(points), len(self.centroids)), dtype=bool)
        seen[:, 0] = True
        searching = np.arange(len(points))
        while len(searching):
            searching = searching[place[searching] < len(self.centroids)]
            searching = searching[self.beyond[best[searching], place[searching]] < distance[searching]]
            found = self.order[best[searching], place[searching]]
            place[searching] += 1
            fresh = ~seen[searching, found]
            rows, found = searching[fresh], found[fresh]
            seen[rows, found] = True
            measured = _squares(points[rows], self.centroids[found])
            closer = (measured < distance[rows]) | ((measured == distance[rows]) & (found < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = found[closer], measured[closer], 0
        return best, distance


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 together with the seed; a null id counts as empty text."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = vectors.select(F.col(vector_col).alias("v")).orderBy(key, vector_col).limit(clusters).collect()
    return np.concatenate([_integers(pa.array([r.v]), len(r.v)) for r in rows]) if rows else np.zeros((0, 0), np.int64)


def _means(vectors: DataFrame, centroids: np.ndarray, vector_col: str) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of the vectors nearest to it; one without vectors stays."""
    lists = NeighbourLists(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = _integers(batch.column(0), centroids.shape[1])
            best, _ = lists.nearest(points)
            np.add.at(totals, best, points)
            rows += np.bincount(best, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(used), pa.array(rows[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["cluster", "rows", "totals"])

    sums = vectors.select(vector_col).mapInArrow(add_up, "cluster long, rows long, totals array<long>")
    sums = sums.select("cluster", "rows", F.posexplode("totals").alias("place", "total"))
    moved = centroids.copy()
    for row in sums.groupBy("cluster", "place").agg((F.sum("total")).alias("total"), F.sum("rows").alias("rows")).collect():
        moved[row.cluster, row.place] = row.total // row.rows
    return moved


def fit_centroids(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Centroids after ``rounds`` of assigning all vectors and moving each centroid to the mean of its own.

    Takes vectors that ``usable_vectors`` has kept.  Only the sums per centroid
    leave the executors.  Fewer vectors than ``clusters`` give as many
    centroids as there are vectors, no vectors none.
    """
    centroids = first_centroids(vectors, clusters, seed, id_col, vector_col)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(vectors, centroids, vector_col)
    return centroids


def with_clusters(vectors: DataFrame, centroids: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Add each vector's ``cluster`` and its squared ``distance`` from that centroid, in scaled units.

    All rows and other columns stay, also repeated rows and null ids; existing
    columns of these names are replaced.
    """
    vectors = vectors.drop("cluster", "distance")
    schema = StructType([*vectors.schema.fields]).add("cluster", IntegerType()).add("distance", LongType())
    place = vectors.columns.index(vector_col)
    lists = NeighbourLists(centroids) if len(centroids) else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = lists.nearest(_integers(batch.column(place), centroids.shape[1]))
                yield pa.record_batch([*batch.columns, pa.array(best.astype(np.int32)), pa.array(distance)], schema.names)

    return vectors.mapInArrow(assign, schema)


def inertia(clustered: DataFrame) -> list[Row]:
    """Summed ``distance`` of every ``cluster`` that has vectors."""
    return clustered.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
