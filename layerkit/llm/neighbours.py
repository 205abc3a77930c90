"""Nearest vectors by cross-polytope hashing.

Each table turns unit vectors by a pseudo-random rotation (three rounds of
random signs and a fast Hadamard transform) and files them under their largest
signed coordinate, the nearest corner of the cross-polytope.  A query looks in
the corners nearest to it; what it meets is ranked by exact distance on the
original vectors.  Full buckets are split, so no task holds an unbounded one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.common import durable
from layerkit.operators.broadcast import bounded_broadcast

#: Vectors and queries that meet in one task at most.
BUCKET_VECTORS, BUCKET_QUERIES = 16_384, 4_096


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors under the table's pseudo-random rotation, padded to a power of two."""
    n, dim = vectors.shape
    size = 1 << max(0, dim - 1).bit_length()
    x = np.zeros((n, size))
    x[:, :dim] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([size, table]).choice([-1.0, 1.0], size=(3, size))
    for sign in signs:
        x = x * sign
        half = 1
        while half < size:
            pairs = x.reshape(n, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            half *= 2
        x /= np.sqrt(size)
    return x


def corners(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each rotated vector, nearest first: ``2 * axis``, plus 1 if negative."""
    x = rotated(vectors, table)
    both = np.stack([x, -x], axis=2).reshape(len(x), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def usable(vector: Column) -> Column:
    """Whether a vector is whole, finite and not zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda v: v != 0), F.lit(False))


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row of (id, vector, cell) for each bucket a vector belongs to or probes."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                stacked = np.stack(same["vector"].to_numpy()).astype(np.float64)
                for table in range(tables):
                    found = corners(stacked, table, probes)
                    for k in range(found.shape[1]):
                        yield same.assign(cell=found[:, k] + (table << 32))

    return vectors.mapInPandas(file, f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, cell long")


def _search(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query among the points of its cells: (query_id, vec_id, score), maybe repeated."""
    parts = (
        points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BUCKET_VECTORS).cast("int").alias("point_parts"))
        .join(queries.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BUCKET_QUERIES).cast("int").alias("query_parts")), "cell")
    )
    parts = durable(parts)
    parts = bounded_broadcast(parts)

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))

    points = points.join(parts, "cell").withColumn("p", F.pmod(F.xxhash64("id"), F.col("point_parts"))).withColumn("q", every("query_parts"))
    queries = queries.join(parts, "cell").withColumn("q", F.pmod(F.xxhash64("id"), F.col("query_parts"))).withColumn("p", every("point_parts"))

    def nearest(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(near):
            near = near.sort_values("id")
            ids, x = near["id"].to_numpy(), np.stack(near["vector"].to_numpy()).astype(np.float64)
            squares = (x * x).sum(axis=1)
            for query, vector in zip(asked["id"], asked["vector"].map(np.float64)):
                rough = squares - 2 * (x @ vector) + vector @ vector
                rough[ids == query] = np.inf
                keep = np.flatnonzero(np.isfinite(rough))
                if len(keep) > k:
                    limit = np.partition(rough[keep], k - 1)[k - 1]
                    keep = keep[rough[keep] <= limit + 1e-9 * (1 + squares[keep] + abs(limit))]
                exact = np.sqrt(((x[keep] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[keep], exact))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[keep][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})

    keys = ["cell", "p", "q"]
    return (
        queries.select("id", "vector", *keys).groupBy(*keys)
        .cogroup(points.select("id", "vector", *keys).groupBy(*keys))
        .applyInPandas(nearest, "query_id long, vec_id long, score double")
    )


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 10, tables: int = 12, probes: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for each query, by Euclidean distance.

    ``is_query`` marks the rows that ask; every other row is a candidate.  Vectors
    that are null, zero or not finite take no part, nor do rows without an id;
    vectors only meet others of their length.  Ties go to the smaller id, and
    rows that repeat an id count as one vector, found at its nearest.  A query whose buckets
    hold fewer than ``k`` others searches all vectors.
    """
    kept = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    # Single precision travels as it is, in half the space; tasks compute in double precision.
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>" if single else "array<double>").alias("vector")]
    points, queries = kept.select(*columns), kept.where(is_query).select(*columns).dropDuplicates(["id"])

    def ranked(found: DataFrame) -> DataFrame:
        nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        )

    found = durable(ranked(_search(_filed(points, tables, 1), _filed(queries, tables, probes), k)))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    few = durable(queries.join(full, "id", "left_anti"))
    if not few.isEmpty():
        by_length = F.size("vector").cast("long").alias("cell")
        rest = ranked(_search(points.select("*", by_length), few.select("*", by_length), k))
        found = found.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
