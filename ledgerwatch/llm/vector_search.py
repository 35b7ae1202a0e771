"""Nearest-neighbour search over randomly rotated one-bit codes.

Every vector is scaled to length one, turned by a fixed random rotation and
kept as one sign bit per dimension with a correction scalar. The bits give an
estimate of each cosine together with an error bound. Only vectors whose upper
bound reaches the k-th best lower bound are compared exactly, in double
precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import read_table, stored

# Rows that meet in one task; the number of blocks follows the tables.
INDEX_BLOCK = 10_000
QUERY_BLOCK = 2_000

# Error bound in standard deviations of the estimate.
SIGMAS = 4.0


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))[0]


def _matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten(), np.float64).reshape(-1, dimensions)


def build_index(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding, code (packed sign bits) and correction for every usable vector.

    Rows without a vec_id take no part, nor do vectors that are null, zero, hold
    a null or non-finite component, or have another length than most.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    ).select("vec_id", "embedding")
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = usual["length"] if usual else 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimensions)
        for batch in batches:
            rows = _matrix(batch.column("embedding"), dimensions)
            turned = rows / np.linalg.norm(rows, axis=1, keepdims=True) @ turn
            codes = [code.tobytes() for code in np.packbits(turned > 0, axis=1)]
            correction = np.abs(turned).sum(axis=1) / np.sqrt(dimensions)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.binary()), pa.array(correction)],
                ["vec_id", "embedding", "code", "correction"],
            )

    schema = usable.withColumns({"code": F.lit(b""), "correction": F.lit(0.0)}).schema
    return usable.where(F.size("embedding") == dimensions).mapInArrow(encode, schema)


def nearest_in_block(index: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest vec_ids of each query, by bounds first and exactly then.

    A repeated vec_id is one neighbour, as near as the nearest of its vectors.
    """
    found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(index) and len(queries):
        index = index.sort_by("vec_id")
        dimensions = len(index["embedding"][0])
        rows, asked = _matrix(index["embedding"], dimensions), _matrix(queries["embedding"], dimensions)
        lengths = np.sqrt((rows * rows).sum(axis=1))
        ids = index["vec_id"].to_numpy()
        firsts = np.unique(ids, return_index=True)[1]
        bits = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(len(rows), -1)
        signs = np.unpackbits(bits, axis=1, count=dimensions).astype(np.float32) * 2 - 1
        correction = index["correction"].to_numpy()
        error = SIGMAS * np.sqrt(np.maximum(1 - correction**2, 0)) / correction / np.sqrt(max(dimensions - 1, 1))
        turned = asked / np.linalg.norm(asked, axis=1, keepdims=True) @ rotation(dimensions)
        for query, vector, own in zip(queries["vec_id"].to_pylist(), asked, turned.astype(np.float32)):
            estimate = signs @ own / (np.sqrt(dimensions) * correction)
            others = ids != query
            lower = np.maximum.reduceat(np.where(others, estimate - error, -np.inf), firsts)
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            near = np.flatnonzero(others & (estimate + error >= least))
            # Row by row in the same order of additions: equal vectors get equal scores.
            score = (rows[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[near], -score))
            best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])[:k]]
            found["query_id"] += [query] * len(best)
            found["vec_id"] += ids[near][best].tolist()
            found["score"] += score[best].tolist()
    return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def search(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k nearest of the index for each query.

    ``queries`` are rows of an index. Blocks of queries meet blocks of index
    rows, each pair of blocks in a group of its own that returns k rows a query.
    A query's own vec_id is no candidate; equal cosines go to the smaller vec_id.
    Repeated query rows count once.
    """
    n_rows, n_queries = index.count() // INDEX_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    rows = index.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)).alias("row_block"),
        F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("query_block"),
        *index.columns,
    )
    asked = queries.dropDuplicates(["vec_id"]).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_rows - 1).cast("long"))).alias("row_block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int").alias("query_block"),
        "vec_id",
        "embedding",
    )
    blocks = ["row_block", "query_block"]
    found = (
        rows.groupBy(*blocks)
        .cogroup(asked.groupBy(*blocks))
        .applyInArrow(lambda own, other: nearest_in_block(own, other, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of ``embeddings``, among all vectors."""
    index = stored(build_index(read_table(spark, folder, "embeddings")), "vector-index")
    return search(index, index.where("vec_id % 50 = 0"))
