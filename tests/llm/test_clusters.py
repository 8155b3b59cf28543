"""Clusters against a comparison of every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from shoplens.llm.clusters import Orchard, cluster_vectors


def plain(rows, clusters, rounds, scale=256):
    """Exact clustering in Python's own whole numbers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, own in members.items():
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {}
    for _, cluster, distance in placed:
        inertia[cluster] = inertia.get(cluster, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in placed)


@pytest.mark.parametrize("count,clusters", [(400, 12), (5, 40)])
def test_equals_comparing_all_centroids(spark, count, clusters):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(9, 6))[rng.integers(9, size=count)] + 0.3 * rng.normal(size=(count, 6))).astype(np.float32)
    vectors[: count // 3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [None] * 6, [float("nan")] * 6, [float("-inf")] * 6, [1.0] * 5, []]
    data = rows + [(count + i, v) for i, v in enumerate(odd)]
    random.Random(1).shuffle(data)
    frame = spark.createDataFrame([(i, v, 0) for i, v in data], "vec_id long, embedding array<float>, cluster int").repartition(3)
    got = cluster_vectors(frame, clusters, rounds=3, width=6).collect()
    assert sorted(map(tuple, got)) == plain(rows, clusters, 3)


def test_search_finds_the_first_of_equally_near_centroids():
    rng = np.random.default_rng(8)
    centroids, vectors = rng.integers(-3, 4, (30, 2)), rng.integers(-4, 5, (500, 2))
    at, distance = Orchard(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert at.tolist() == every.argmin(1).tolist() and distance.tolist() == every.min(1).tolist()


def test_huge_components_missing_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(None, [3e38, 0.0]), (None, [-3e38, 0.0]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert len(cluster_vectors(frame, 1, width=2).collect()) == 3
    assert cluster_vectors(frame.limit(0), width=2).collect() == []
