"""Clusters against plain k-means over Python integers."""

import hashlib
import math
import random

import numpy as np

from tidepool.llm.clusters import cluster_vectors, hadamard, nearest


def plain_clusters(rows, clusters, rounds, width):
    """Vector, cluster, distance and centroid digest by the definition, on whole numbers."""
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda row: (digest(row[0]), row[1]))[:clusters]]
    away = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    for turn in range(rounds + 1):
        chosen = [min(range(len(centroids)), key=lambda i: (away(v, centroids[i]), i)) for _, v in kept]
        if turn < rounds:
            for i in set(chosen):
                mine = [v for (_, v), c in zip(kept, chosen) if c == i]
                centroids[i] = [sum(column) // len(mine) for column in zip(*mine)]
    return sorted((key, c, away(v, centroids[c]), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for (key, v), c in zip(kept, chosen))


def found_clusters(frame, **settings):
    rows = cluster_vectors(frame, **settings).collect()
    total = sum(row.distance for row in rows)
    for row in rows:
        assert row.inertia == total
        assert row.cluster_inertia == sum(other.distance for other in rows if other.cluster == row.cluster)
    return sorted((row.vec_id, row.cluster, row.distance, row.centroid_sha256) for row in rows)


def test_clusters_equal_plain_means(spark):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(i % 5, 1) for _ in range(12)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(60)] + [(7, rows[7][1]), (7, [0.5] * 12)]
    rows += list(enumerate([None, [], [1.0] * 11, [1.0] * 11 + [None], [math.nan] * 12, [1.0] * 11 + [-math.inf]], 900))
    frame = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    assert found_clusters(frame, clusters=6, width=12) == plain_clusters(rows, 6, 3, 12)


def test_few_equal_and_no_vectors(spark):
    rows = [(i, [0.25] * 4) for i in range(5)] + [(9, [1e30, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows[:5], "vec_id long, embedding array<float>")
    assert found_clusters(frame, width=4) == plain_clusters(rows[:5], 16, 3, 4)
    assert {row.vec_id for row in cluster_vectors(spark.createDataFrame(rows, frame.schema), width=4).collect()} == {0, 1, 2, 3, 4, 9}
    assert cluster_vectors(frame).count() == 0
    assert cluster_vectors(frame.limit(0)).count() == 0


def test_nearest_equals_all_distances():
    draw = np.random.default_rng(1)
    rows, centroids = draw.integers(-40, 40, (500, 64)), draw.integers(-40, 40, (16, 64))
    rows[:100] = centroids[draw.integers(0, 16, 100)]
    centroids[5] = centroids[2]
    cluster, distance = nearest(hadamard(rows), hadamard(centroids))
    plain = ((rows[:, None] - centroids[None]) ** 2).sum(2)
    assert (cluster == plain.argmin(1)).all() and (distance == plain.min(1)).all()
