"""Clusters against a plain version that compares every vector with every centroid in every round."""

import hashlib

import numpy as np
import pytest

from quarry.llm import centroids
from quarry.llm.centroids import cluster_vectors, embedding_clusters, most_nearing

COLUMNS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def plain_clusters(rows, size, clusters=8, rounds=10, seed=3, scale=1024):
    """The same clustering in whole Python numbers."""
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((vec_id, [int(np.floor(float(x) * scale)) for x in vector]))
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [vector for _, vector in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centres))[::-1]

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, vector in kept:
            members[nearest(vector)[0]].append(vector)
        centres = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centres)]
    found = [(vec_id, *nearest(vector)) for vec_id, vector in kept]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    own = [sum(d for _, cluster, d in found if cluster == i) for i in range(len(centres))]
    return sorted((v, c, d, own[c], sum(own), names[c]) for v, c, d in found)


def result(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()))


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 4))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.3, size=4)).tolist()) for i in range(600)]
    rows += rows[:50]  # repeated rows
    rows += [(1000, None), (1001, [1.0]), (1002, [0.0] * 4), (1003, [1.0, None, 0.0, 0.0])]
    rows += [(1004, [float("nan")] * 4), (1005, [float("inf"), 0.0, 0.0, 0.0]), (1006, [0.0] * 4)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster")
    read = [(r.vec_id, r.embedding) for r in df.collect()]
    assert result(cluster_vectors(df, 4)) == plain_clusters(read, 4)
    assert result(cluster_vectors(df.limit(0), 4)) == []
    few = df.where("vec_id IN (0, 1, 1000)")
    assert result(cluster_vectors(few, 4)) == plain_clusters([r for r in read if r[0] in (0, 1)], 4)


def test_registered_clusters_equal_plain_ones(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    read = [(r.vec_id, r.embedding) for r in table.collect()]
    assert result(embedding_clusters(spark, odd_dir)) == plain_clusters(read, 64)


def test_huge_components_are_held(spark):
    rows = [(i, [x, 0.0]) for i, x in enumerate([1e300, -1e300, 0.5, 0.25])]
    found = result(cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2, 2))
    assert len(found) == 4 and all(r[2] >= 0 for r in found)


@pytest.mark.parametrize("size", [2, 5])
def test_no_point_of_a_sphere_comes_nearer_than_bounded(size):
    rng = np.random.default_rng(size)
    tighter = 0
    for _ in range(300):
        centre, old = rng.normal(size=(2, size)) * 4
        new, radius = old + rng.normal(size=size), rng.random() * 4
        points = rng.normal(size=(500, size))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True)
        nearer = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = most_nearing(centre, radius, old, new)
        assert nearer.max() <= bound + 1e-9
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 50


def test_vectors_out_of_doubt_are_not_scanned(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (np.eye(4)[i % 4] * 8 + rng.normal(scale=0.1, size=4)).tolist()) for i in range(400)]
    df = centroids.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 4, 1024)
    old = np.eye(4, dtype=np.int64) * 8192
    known = centroids.Bounds(centroids._scan(df, old), old)
    assert known.table.where(known.in_doubt(old + 20)).count() == 0
    assert known.table.where(known.in_doubt(old[[1, 0, 2, 3]])).count() >= 200
