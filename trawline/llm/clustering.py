"""K-means over embeddings in exact integer arithmetic, using bisecting hyperplanes instead of distances.

The points closer to centroid j than to centroid i lie on one side of a hyperplane: x . 2(cj - ci) > |cj|^2 - |ci|^2.
With the normal and threshold precomputed for every pair, finding the nearest centroid takes k - 1 sign tests, each of
which eliminates one candidate. Only the distance to the nearest centroid is computed.

Each iteration is one pass over the staged points. A task emits one partial sum per centroid and component, so the
shuffled and collected data does not grow with the table or cluster size. Integer sums are order-independent, which
makes the result deterministic under any partitioning and across task retries.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.plans.staging import stage

# Maximum number of vector components that a task processes at once.
PORTION_COMPONENTS = 2**19

Centroids = list[list[int]]


def _overflow_safe_dtype(largest: int, dimensions: int) -> type:
    """Return int64 if dot products of components up to `largest` cannot overflow it, else `object` (Python ints)."""
    return np.int64 if 4 * dimensions * largest**2 < 2**63 else object


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


@dataclass(frozen=True)
class Bisectors:
    """The hyperplane bisecting each centroid pair. `normals[j][i]` and `thresholds[j][i]` separate j from i < j."""

    centroids: np.ndarray
    normals: list[np.ndarray]
    thresholds: list[np.ndarray]

    @classmethod
    def of(cls, centroids: Centroids) -> Self:
        points = np.array(centroids, np.int64)
        points = points.astype(_overflow_safe_dtype(_max_abs(points), points.shape[1]))
        sq_norms = (points * points).sum(axis=1)
        indices = range(len(points))
        return cls(
            points,
            [2 * (points[j] - points[:j]) for j in indices],
            [sq_norms[j] - sq_norms[:j] for j in indices],
        )

    def portions(self, points: pa.Array) -> Iterator[np.ndarray]:
        """Yield the points as bounded-size matrices, each with a dtype that keeps centroid arithmetic exact."""
        dimensions = self.centroids.shape[1]
        matrix = points.flatten().to_numpy().reshape(-1, dimensions)
        chunk_size = PORTION_COMPONENTS // dimensions + 1
        for start in range(0, len(matrix), chunk_size):
            chunk = matrix[start : start + chunk_size]
            yield chunk.astype(
                _overflow_safe_dtype(
                    max(_max_abs(chunk), _max_abs(self.centroids)), dimensions
                ),
                copy=False,
            )

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid. Ties go to the lower index."""
        nearest = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            projections = np.einsum(
                "ij,ij->i", points, self.normals[candidate][nearest]
            )
            nearest[projections > self.thresholds[candidate][nearest]] = candidate
        return nearest


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Return each `vec_id` with a `point` quantized as floor(`scale` * x), staged for reuse across iterations.

    Rows are dropped if the `embedding` is null, has the wrong length, or contains a null or non-finite component.
    Scaled components are clamped to the 64-bit range. Duplicate rows and ids are kept as separate points.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: F.abs(x) < float("inf")
    )
    point = F.transform(vector, lambda x: F.floor(x * scale))
    return stage(
        embeddings.where(is_valid).select(
            F.col("vec_id").cast("bigint"), point.alias("point")
        )
    )


def init_centroids(points: DataFrame, num_clusters: int, seed: int) -> Centroids:
    """Return the first `num_clusters` points ordered by SHA-256 of `<seed>:<vec_id>`, or all if there are fewer.

    Null ids sort last, and points with the same id are ordered by their components.
    """
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [
        row.point
        for row in points.orderBy(sort_key.asc_nulls_last(), "point")
        .limit(num_clusters)
        .collect()
    ]


def update_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Run one iteration, moving each centroid to the floored mean of its points. Empty clusters keep their centroid."""
    bisectors = Bisectors.of(centroids)
    num_clusters = len(centroids)
    dimensions = len(centroids[0])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per cluster: the component sums, followed by the point count.
        totals = np.zeros((num_clusters, dimensions + 1), object)
        for batch in batches:
            for chunk in bisectors.portions(batch["point"]):
                labels = bisectors.winners(chunk)
                for cluster in np.unique(labels):
                    members = chunk[labels == cluster]
                    totals[cluster] += np.array(
                        [*members.sum(axis=0).tolist(), len(members)], object
                    )
        sums = pa.array(totals.ravel().tolist(), pa.decimal128(38, 0))
        yield pa.record_batch({"cell": np.arange(totals.size), "total": sums})

    totals_df = (
        points.select("point")
        .mapInArrow(sum_partition, "cell bigint, total decimal(38, 0)")
        .groupBy("cell")
        .sum("total")
    )
    totals = np.array(
        [int(total) for _, total in sorted(totals_df.collect())], object
    ).reshape(num_clusters, -1)
    return [
        [total // count for total in sums] if count else old
        for old, (*sums, count) in zip(centroids, totals)
    ]


def fit_centroids(
    points: DataFrame, num_clusters: int, rounds: int, seed: int = 0
) -> Centroids:
    """Fit centroids to the output of `quantize_embeddings` for up to `rounds` iterations, stopping on convergence."""
    centroids = init_centroids(points, num_clusters, seed)
    previous = []
    for _ in range(rounds):
        if centroids == previous:
            break
        centroids, previous = update_centroids(points, centroids), centroids
    return centroids


def assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each `vec_id` with its nearest `cluster` (the lower index on a tie) and the squared `distance` to it.

    `cluster_inertia` and `inertia` are the sums of distances within the cluster and over all points. A distance or sum
    that overflows 64 bits is null, but the cluster assignment is still exact. Empty input returns no rows.
    """

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in bisectors.portions(batch["point"]):
                labels = bisectors.winners(chunk)
                distances = ((chunk - bisectors.centroids[labels]) ** 2).sum(axis=1)
                overflows = distances > np.iinfo(np.int64).max
                distance = pa.array(
                    np.where(overflows, 0, distances).astype(np.int64), mask=overflows
                )
                ids = batch["vec_id"].slice(offset, len(chunk))
                offset = offset + len(chunk)
                yield pa.record_batch(
                    {"vec_id": ids, "cluster": labels, "distance": distance}
                )

    bisectors = Bisectors.of(centroids) if centroids else None
    assigned = stage(
        points.select("vec_id", "point").mapInArrow(
            assign_partition, "vec_id bigint, cluster int, distance bigint"
        )
    )
    decimal_distance = F.coalesce(
        F.col("distance").cast("decimal(28, 0)"), F.expr(str(2**63))
    )
    sums = {
        cluster: int(total)
        for cluster, total in assigned.groupBy("cluster")
        .agg(F.sum(decimal_distance))
        .collect()
    }

    def to_bigint_or_null(total: int) -> Column:
        return F.lit(total if total < 2**63 else None).cast("bigint")

    cluster_inertias = F.array(
        *[
            to_bigint_or_null(sums.get(cluster, 0))
            for cluster in range(max(len(centroids), 1))
        ]
    )
    inertia_columns = {
        "cluster_inertia": cluster_inertias[F.col("cluster")],
        "inertia": to_bigint_or_null(sum(sums.values())),
    }
    return assigned.withColumns(inertia_columns)


def centroid_digest(centroids: Centroids) -> Column:
    """Return the SHA-256 of the centroid of each row's `cluster`, serialized as comma-separated decimal integers."""
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return F.lit(digests).cast("array<string>")[F.col("cluster")]
