"""Centroid clustering with an exact integer Walsh-Hadamard search.

Vectors become integers, so every distance and mean is exact and a rerun gives
the same clusters on any cluster layout. The transform keeps squared distances
but for a constant factor and gathers most of a difference in its first, coarse
coefficients. The search adds up squared coefficient differences from coarse to
fine, and drops a centroid as soon as its sum is above the full distance of
another one; what is left at the end has all coefficients added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored

# A component x becomes the integer floor(SCALE * x).
SCALE = 64

# Rows whose coefficients are compared at a time; they then stay in the processor's cache.
SLICE_ROWS = 4096

# Below this magnitude, all sums of the search fit in 64-bit integers; larger components take exact Python integers.
PLAIN_LIMIT = 1 << 24


def transformed(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coefficients with few sign changes first.

    The row length must be a power of two.
    """
    dimensions = vectors.shape[1]

    def butterflies(rows: np.ndarray) -> np.ndarray:
        half = 1
        while half < dimensions:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        return rows.reshape(len(rows), dimensions)

    sign_changes = (np.diff(butterflies(np.eye(dimensions, dtype=np.int64)), axis=1) != 0).sum(axis=1)
    return butterflies(vectors)[:, np.argsort(sign_changes)]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and its squared distance, for each integer vector."""
    dimensions = vectors.shape[1]
    if max((int(abs(part).max()) for part in (vectors, centroids) if part.size), default=0) >= PLAIN_LIMIT:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    own, other = transformed(vectors), transformed(centroids)
    level = min(4, dimensions)
    total = ((own[:, None, :level] - other[None, :, :level]) ** 2).sum(axis=2)
    likely = total.argmin(axis=1)
    bound = ((own - other[likely]) ** 2).sum(axis=1)
    row, number = np.nonzero(total <= bound[:, None])
    total = total[row, number]
    while level < dimensions:
        finer = slice(level, 2 * level)
        total = total + ((own[row, finer] - other[number, finer]) ** 2).sum(axis=1)
        left = total <= bound[row]
        row, number, total = row[left], number[left], total[left]
        level *= 2
    best = np.lexsort((number, total, row))
    best = best[np.unique(row[best], return_index=True)[1]]
    return number[best], total[best] // dimensions


def integer_vectors(vectors: DataFrame, dimensions: int = 64) -> DataFrame:
    """vec_id and ``components``, the integers floor(SCALE * x), of every usable vector.

    Vectors that are null, have another length or hold a null or non-finite
    component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.coalesce((F.size("embedding") == dimensions) & finite, F.lit(False)))
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("components"))


def _batches(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, part.column("components").flatten().to_numpy().reshape(-1, dimensions)


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean (rounded down) of the vectors nearest to each centroid; a centroid without any stays.

    Each task sends one row of sums per centroid and batch, so large clusters cost no more than small ones.
    """
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _batches(batches, dimensions):
            nearest = nearest_centroids(rows, centroids)[0]
            found = np.unique(nearest)
            sums = [rows[nearest == number].sum(axis=0) for number in found]
            counts = [(nearest == number).sum() for number in found]
            yield pa.RecordBatch.from_pydict({"cluster": found, "size": counts, "sums": sums}, types)

    types = pa.schema([("cluster", pa.int64()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))])
    partial = vectors.mapInArrow(add_up, "cluster long, size long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(dimensions)]
    means = centroids.copy()
    for cluster, size, *sums in partial.groupBy("cluster").agg(F.sum("size"), *exact).collect():  # k rows at most
        means[cluster] = [int(total) // size for total in sums]
    return means


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64) -> DataFrame:
    """vec_id, cluster, distance (squared, in integers), cluster_inertia, inertia and
    centroid_sha256 (of the final centroid's components, comma-joined) of every usable vector.

    The start centroids are the k vectors whose ``seed:vec_id`` has the smallest
    SHA-256. A table with fewer vectors has fewer clusters; repeated rows count
    each, and equal vectors share a cluster. A squared distance that a 64-bit
    integer can't hold raises an error.
    """
    kept = stored(integer_vectors(vectors, dimensions), "integer-vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(digest.asc_nulls_last(), "components").limit(k).collect()
    centroids = np.array([row["components"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        centroids = next_centroids(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _batches(batches, dimensions):
            cluster, distance = nearest_centroids(rows, centroids)
            columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = stored(kept.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # k rows at most
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    clusters = kept.sparkSession.createDataFrame(
        [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the table ``embeddings`` after three rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
