"""Dense clusters of near-identical vectors, which trees cannot split and which are too large to compare pairwise.

Angular distance satisfies the triangle inequality. A cluster's members, the vectors within half the threshold angle of
its centroid, are therefore all linked to each other, and those links only need to be counted. Any other vector linked
to a member lies within 1.5 times the threshold angle of the centroid. Non-members in that range are boundary vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit

from weekledger.llm.arrays import RaggedArray, lengths_to_offsets
from weekledger.llm.frames import MaterializeFn, with_struct_fields
from weekledger.llm.texts import sliced_udf
from weekledger.llm.vectors import group_by_length, sample_by_hash, to_normalized_matrix

SAMPLE_SIZE = 2048

_MIN_SAMPLED_MEMBERS = 4
# Floating-point margin for both cosine bounds, applied so that borderline pairs are compared explicitly.
_ROUNDING_TOLERANCE = 1e-9


def assign_dense_clusters(
    vectors: DataFrame, threshold: float, min_cluster_size: int, save: MaterializeFn
) -> DataFrame:
    """Add ``crowd`` (cluster id, or null) and ``beside`` (clusters before its own where it is a boundary vector).

    ``vectors`` must be materialized and contain only valid vectors. Centroids with roughly ``min_cluster_size`` or more
    members are detected in a sample of at most ``SAMPLE_SIZE`` vectors, which also bounds the number of clusters.
    Members of an undetected cluster are still linked by the regular search, just more slowly.
    """
    n_vectors = vectors.count()
    sample = sample_by_hash(vectors, n_vectors, SAMPLE_SIZE)["embedding"]
    min_sampled_members = max(
        min_cluster_size * len(sample) / max(n_vectors, 1), _MIN_SAMPLED_MEMBERS
    )
    centroids_by_dim = {
        dim: np.array(centroids)
        for dim, rows in group_by_length(sample)
        if (
            centroids := _find_centroids(
                to_normalized_matrix(sample.take(rows)), threshold, min_sampled_members
            )
        )
    }
    if not centroids_by_dim:
        return vectors.withColumns(
            {"crowd": lit(None).cast("long"), "beside": array().cast("array<long>")}
        )
    max_centroids, (member_cutoff, boundary_cutoff) = max(
        map(len, centroids_by_dim.values())
    ), _cosine_bounds(threshold)

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        similarities = np.full((len(embeddings), max_centroids), -np.inf)
        for dim, rows in group_by_length(embeddings):
            if dim in centroids_by_dim:
                similarities[rows, : len(centroids_by_dim[dim])] = (
                    to_normalized_matrix(embeddings.take(rows))
                    @ centroids_by_dim[dim].T
                )
        is_earlier_cluster = ~np.logical_or.accumulate(
            similarities >= member_cutoff, axis=1
        )
        is_boundary = is_earlier_cluster & (similarities >= boundary_cutoff)
        id_offsets = (
            embeddings.value_lengths().to_numpy().astype(np.int64) * max_centroids
        )
        rows, centroid_indices = np.nonzero(is_boundary)
        cluster_ids = pa.array(
            id_offsets + is_earlier_cluster.sum(axis=1), mask=is_earlier_cluster[:, -1]
        )
        boundary_cluster_ids = RaggedArray(
            id_offsets[rows] + centroid_indices,
            lengths_to_offsets(is_boundary.sum(axis=1)),
        ).to_arrow()
        return pa.StructArray.from_arrays(
            [cluster_ids, boundary_cluster_ids], ["crowd", "beside"]
        )

    assignments = sliced_udf(assign_batch, "crowd long, beside array<long>")(
        "embedding"
    )
    return save(with_struct_fields(vectors, assignments, ["crowd", "beside"]))


def count_intra_cluster_links(clustered_df: DataFrame) -> DataFrame:
    """Return each member's ``vec_id``, ``n_links`` (the others' total ``copies``) and ``root`` (smallest member id)."""
    members = clustered_df.where("crowd IS NOT NULL")
    cluster_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("root")
    )
    n_links = col("total") - col("copies")
    return members.join(broadcast(cluster_stats), "crowd").select(
        "vec_id", n_links.alias("n_links"), "root"
    )


def _cosine_bounds(threshold: float) -> tuple[float, float]:
    """Return the minimum cosine similarity to the centroid for a member and for a boundary vector."""
    angle = math.acos(threshold)
    return (
        math.cos(angle / 2) + _ROUNDING_TOLERANCE,
        math.cos(3 * angle / 2) - _ROUNDING_TOLERANCE,
    )


def _find_centroids(
    points: np.ndarray, threshold: float, min_members: float
) -> list[np.ndarray]:
    """Find unit centroids of the highest-degree points' neighbours, keeping those with at least ``min_members``."""
    adjacency = points @ points.T >= threshold
    member_cutoff = _cosine_bounds(threshold)[0]
    degrees = adjacency.sum(axis=1)
    unvisited = np.ones(len(points), dtype=bool)
    centroids = []
    while degrees.max() >= min_members:
        neighbours = adjacency[degrees.argmax()] & unvisited
        centroid = points[neighbours].sum(axis=0)
        centroid /= np.linalg.norm(centroid)
        if (
            np.count_nonzero(points[neighbours] @ centroid >= member_cutoff)
            >= min_members
        ):
            centroids.append(centroid)
        degrees -= adjacency[:, neighbours].sum(axis=1)
        unvisited &= ~neighbours
    return centroids
