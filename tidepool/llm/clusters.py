"""Clusters of vectors around centroids, in exact integer arithmetic."""

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, ship_package


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of integer rows, filled up with zeros to a power of two.

    Squared distances between transformed rows are those between the rows, times the width
    of the result.
    """
    width = 1 << (rows.shape[1] - 1).bit_length()
    out = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    half = 1
    while half < width:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        half *= 2
    return out


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row and its squared distance; ties go to the smaller number.

    Both sides come transformed. An eighth of the coefficients gives every centroid a lower
    bound. The centroid with the least one is finished, and others are carried on, twice as
    many coefficients at a time, only while they may still be as near. Those left at the end
    have all coefficients counted, so their distances are exact.
    """
    width = rows.shape[1]
    edges = sorted({max(1, width >> step) for step in range(4)})
    bound = ((rows[:, None, :edges[0]] - centroids[None, :, :edges[0]]) ** 2).sum(2)
    lead = bound.argmin(1)
    total = np.full(bound.shape, np.iinfo(np.int64).max)
    best = ((rows - centroids[lead]) ** 2).sum(1)
    row, rival = np.nonzero(bound <= best[:, None])
    so_far = bound[row, rival]
    for low, high in zip(edges, edges[1:]):
        so_far = so_far + ((rows[row, low:high] - centroids[rival, low:high]) ** 2).sum(1)
        near = so_far <= best[row]
        row, rival, so_far = row[near], rival[near], so_far[near]
    total[row, rival] = so_far
    return total.argmin(1), total.min(1) // width


def _whole(scale: int, width: int, batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer components of the vectors without null or non-finite numbers."""
    numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    good = np.isfinite(numbers).all(1)
    most = float((1 << 30) // width)  # squared distances of transformed rows stay below 2^63
    return batch.column(0).filter(pa.array(good)), np.clip(np.floor(numbers[good] * scale), -most, most).astype(np.int64)


def _integers(scale: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, whole = _whole(scale, width, batch)
        yield pa.record_batch({"id": ids, "whole": pa.ListArray.from_arrays(np.arange(0, whole.size + 1, width, dtype=np.int32), whole.ravel())})


def _assigned(scale: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turned = hadamard(centroids)
    for batch in batches:
        ids, whole = _whole(scale, centroids.shape[1], batch)
        cluster, distance = nearest(hadamard(whole), turned)
        yield pa.record_batch({"id": ids, "cluster": cluster.astype(np.int32), "distance": distance})


def _sums(scale: int, centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's componentwise sums for each cluster; the place after the last holds the number of vectors."""
    turned, (clusters, width) = hadamard(centroids), centroids.shape
    sums = np.zeros((clusters, width + 1), np.int64)
    for batch in batches:
        _, whole = _whole(scale, width, batch)
        cluster, _ = nearest(hadamard(whole), turned)
        for number in np.unique(cluster):
            mine = whole[cluster == number]
            sums[number] += [*mine.sum(0), len(mine)]
    yield pa.record_batch({"cluster": np.repeat(np.arange(clusters), width + 1), "place": np.tile(np.arange(width + 1), clusters), "value": sums.ravel()})


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: str = "1", key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assigns every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Each component x counts as the integer ``floor(scale * x)``, and all sums, means (rounded
    down) and squared distances are exact, so results do not depend on how rows are dealt
    out. The first centroids are the vectors whose ids have the smallest SHA-256 of
    ``seed:id``. Ties go to the centroid with the smaller number; an empty cluster keeps its
    centroid. Every round is one pass in which each task returns one sum for each cluster and
    component; the driver holds the centroids alone.

    Vectors of another width, or with null or non-finite components, are left out; no vectors
    left give an empty table. Repeated ids are vectors of their own, a null id never makes a
    centroid while others can. Integers beyond ``2^30 / width`` are held at that bound, where
    distances would pass 64 bits.

    Returns ``key, cluster, distance, cluster_inertia, inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256`` (of the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where(F.size("vector") == width)
    id_type = rows.schema["id"].dataType.simpleString()
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = (rows.mapInArrow(functools.partial(_integers, scale, width), f"id {id_type}, whole array<long>")
             .orderBy(drawn.asc_nulls_last(), "whole").limit(clusters).collect())
    centroids = np.array([row.whole for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        sums = (rows.mapInArrow(functools.partial(_sums, scale, centroids), "cluster long, place long, value long")
                .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
        totals = {(row.cluster, row.place): int(row.value) for row in sums}
        for number in range(len(centroids)):
            if totals[number, width]:
                centroids[number] = [totals[number, place] // totals[number, width] for place in range(width)]

    kind = f"id {id_type}, cluster int, distance long"
    assigned = rows.mapInArrow(functools.partial(_assigned, scale, centroids), kind).checkpoint() if first else spark.createDataFrame([], kind)
    inertia = {row.cluster: int(row.inertia) for row in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    about = [(number, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
             for number, own in inertia.items()]
    found = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(found), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
