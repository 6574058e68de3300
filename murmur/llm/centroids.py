"""Centroid clustering of integer vectors with a distance matrix that is updated, not recomputed.

Every vector keeps its exact dot product with each centroid. When centroids move, only the
components that changed are multiplied again: the product grows by ``x[j] * change[j]`` for
each non-zero change. The squared distance is ``|x|^2 - 2 x.c + |c|^2`` in whole numbers, so
the nearest centroid is exact and ties go to the smaller number.

The state (vector, products, cluster) is written after every round to the shared work
folder. Rows never move between tasks; the driver holds the centroids and one row of sums
per cluster.

Rows without a vector, of another length, or with a null or non-finite component are left
out. Equal vectors share a cluster, repeated rows all count, and a missing id is kept as it
is. With fewer vectors than clusters there are fewer clusters; an empty table gives none. A
component of ``LIMIT`` or more after scaling stops the job, as sums of its squares might not
fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import stored
from murmur.session import ship_package
from murmur.sources.tables import read_table

LIMIT = 1 << 24
STATE = "vec_id long, parts array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(``vec_id``, ``parts``): each component ``x`` of ``embedding`` as ``floor(scale * x)``."""
    components = F.col("embedding").cast("array<double>")

    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    def whole(x: Column) -> Column:
        scaled = F.floor(x * scale)
        too_large = F.raise_error(F.lit(f"a scaled component reaches {LIMIT}")).cast("int")
        return F.when(F.abs(x * scale) < LIMIT, scaled.cast("int")).otherwise(too_large)

    kept = vectors.where((F.size("embedding") == size) & F.forall(components, usable))
    return kept.select(F.col("vec_id").cast("long"), F.transform(components, whole).alias("parts"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; a missing id is hashed as an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    rows = vectors.select(F.sha2(name, 256).alias("hash"), "parts").orderBy("hash", "parts").limit(clusters)
    return np.array([r.parts for r in rows.collect()], np.int64)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), kind))


def assign(state: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """Bring the products from the centroids ``before`` to those of ``now`` and find the nearest ones."""
    changes = [(np.nonzero(row)[0], row[row != 0]) for row in now - before]
    norms = (now * now).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch["parts"], batch.num_rows)
            products = _matrix(batch["products"], batch.num_rows)
            for number, (where, change) in enumerate(changes):
                if where.size:
                    products[:, number] += parts[:, where] @ change
            distances = (parts * parts).sum(axis=1)[:, None] - 2 * products + norms
            nearest = distances.argmin(axis=1)
            columns = [
                batch["vec_id"],
                batch["parts"],
                _lists(products, pa.int64()),
                pa.array(nearest, pa.int32()),
                pa.array(distances[np.arange(len(nearest)), nearest], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "parts", "products", "cluster", "distance"])

    return stored(state.mapInArrow(update, STATE), "centroid-round")


def mean_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays."""
    sums = [F.sum(F.col("parts")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        moved[row["cluster"]] = [total // row["n"] for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster integer vectors (``vec_id``, ``parts``) for a number of rounds.

    Returns one row per vector (``vec_id``, ``parts``, ``products``, ``cluster``,
    ``distance``) and the final centroids.
    """
    ship_package(vectors.sparkSession)
    vectors = stored(vectors, "whole-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], STATE), centroids
    none = F.array_repeat(F.lit(0).cast("long"), len(centroids)).alias("products")
    state = assign(vectors.select("vec_id", "parts", none), np.zeros_like(centroids), centroids)
    for _ in range(rounds):
        moved = mean_centroids(state, centroids)
        state, centroids = assign(state, centroids, moved), moved
    return state, centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-component embedding in one of 16 clusters after three rounds, with the clusters' inertia."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), size=64, scale=64)
    state, centroids = cluster_vectors(vectors, clusters=16, rounds=3)
    names = [(number, ",".join(map(str, row))) for number, row in enumerate(centroids.tolist())]
    described = spark.createDataFrame(names, "cluster int, parts string").select(
        "cluster", F.sha2("parts", 256).alias("centroid_sha256")
    )
    inertia = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = state.agg(F.sum("distance").alias("inertia"))
    # One row per cluster, so small enough for every task.
    clusters = described.join(inertia, "cluster").join(F.broadcast(total))
    return state.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
