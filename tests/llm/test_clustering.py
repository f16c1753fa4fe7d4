"""Clustering compared with plain Python."""

import hashlib
import math

import numpy as np

from rillet.llm import clustering


def plain_clusters(rows, clusters, rounds):
    """Compare every vector with every centroid."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in points), centroids


def test_clusters_equal_comparing_with_every_centroid(spark):
    random = np.random.default_rng(3)
    # Small whole multiples of 1/64 make many equal distances and equal vectors.
    rows = [(i, (random.integers(-3, 4, 5) / 64).tolist()) for i in range(600)]
    rows += [(1000 + i, (random.normal(size=5) * 9).tolist()) for i in range(300)] + [rows[0]] * 200
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for clusters, rounds in ((16, 3), (40, 2), (1, 1)):
        centroids = clustering.fit_centroids(vectors, clusters, rounds)
        got = clustering.with_clusters(vectors, centroids).collect()
        want, want_centroids = plain_clusters(rows, clusters, rounds)
        assert centroids.tolist() == want_centroids
        assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want


def test_search_stops_before_the_far_centroids():
    centroids = np.array([[0], [1], [1000], [1001], [5000]])
    measured = []
    lists = clustering.NeighbourLists(centroids)
    full = clustering._squares
    clustering._squares = lambda a, b: measured.append(len(a)) or full(a, b)
    try:
        best, distance = lists.nearest(np.array([[0], [2], [1000]]))
    finally:
        clustering._squares = full
    assert best.tolist() == [0, 1, 2] and distance.tolist() == [0, 1, 0]
    assert sum(measured) < 3 * len(centroids)


def test_unusable_vectors_and_odd_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0], "a"), (None, [0.5, -1.0], "b"), (3, None, "c"), (4, [1.0], "d"), (5, [1.0, None], "e"),
            (6, [nan, 1.0], "f"), (7, [1.0, -inf], "g"), (8, [], "h"), (1, [0.5, 1.0], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string")
    usable = clustering.usable_vectors(table, 2)
    assert sorted(r.cluster for r in usable.collect()) == ["a", "a", "b"]
    centroids = clustering.fit_centroids(usable, 16, 3)
    placed = clustering.with_clusters(usable, centroids)
    assert placed.columns == ["vec_id", "embedding", "cluster", "distance"] and [r.distance for r in placed.collect()] == [0, 0, 0]
    none = usable.limit(0)
    assert clustering.with_clusters(none, clustering.fit_centroids(none, 16, 3)).count() == 0
