"""K-means clustering of stores by seasonal sales profile.

A single k-means run can converge to a poor local optimum, so twelve runs are initialized, iterated and scored
together, with one Spark job over all stores per pass. The best run is then refined. Only centroids and aggregates
are collected to the driver. Random draws hash the store IDs, so the result does not depend on partitioning.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from weekledger.functions.vectors import squared_distance, vector_mean
from weekledger.session import materialize

MONTHS = range(1, 13)
_NUM_INITIALIZATIONS = 12
_INIT_ITERATIONS = 4
_MAX_ITERATIONS = 100
# Refinement has converged when at most this fraction of the stores would change segment.
_CONVERGENCE_TOLERANCE = 0.002
# Profiles within this squared distance of each other differ only by floating-point noise.
_DUPLICATE_PROFILE_TOLERANCE = 1e-24


def compute_seasonal_profiles(sales_df: DataFrame) -> DataFrame:
    """Return the 12 monthly means, normalized to average 1, for stores with positive sales in every calendar month."""
    month = F.month("sale_date")
    monthly_means = array(
        *[
            avg(when(month == month_number, col("sales_amount")))
            for month_number in MONTHS
        ]
    )
    store_means_df = (
        sales_df.where("sales_amount > 0")
        .groupBy("store")
        .agg(monthly_means.alias("means"))
    )
    complete_df = store_means_df.withColumn("level", vector_mean(col("means"))).where(
        col("level").isNotNull()
    )
    return complete_df.select(
        "store", transform("means", lambda mean: mean / col("level")).alias("profile")
    )


def _mean_profile() -> Column:
    return array(*[avg(col("profile")[month_number - 1]) for month_number in MONTHS])


def _nested_array_literal(values: list, levels: int = 2) -> Column:
    """Build a constant array column from nested lists of numbers, sent to Spark as a single JSON string."""
    return from_json(
        lit(json.dumps(values)), "array<" * levels + "double" + ">" * levels
    )


def _squared_distances(centroids: Column) -> Column:
    return transform(
        centroids, lambda centroid: squared_distance(col("profile"), centroid)
    )


def _with_nearest_centroid(
    profiles_df: DataFrame, centroids: Column, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``output_col`` and the squared distance to it as ``gap``."""
    distances_df = profiles_df.withColumn(
        "distances", _squared_distances(centroids)
    ).withColumn("gap", array_min("distances"))
    return distances_df.withColumn(
        output_col, (array_position("distances", col("gap")) - 1).cast("int")
    )


def _initialize_centroids(profiles_df: DataFrame, num_clusters: int) -> list:
    """Return the best k-means++ run's centroids, fewer than ``num_clusters`` if too few profiles are distinct."""
    runs_df = profiles_df.withColumn(
        "run", explode(sequence(lit(0), lit(_NUM_INITIALIZATIONS - 1)))
    )
    centroids_by_run = [[] for _ in range(_NUM_INITIALIZATIONS)]

    def assign_clusters() -> DataFrame:
        return _with_nearest_centroid(
            runs_df,
            _nested_array_literal(centroids_by_run, levels=3)[col("run")],
            "segment",
        )

    # Weighted sampling: minimizing an exponential draw divided by the weight selects a store with probability
    # proportional to that weight, its squared distance to the nearest centroid.
    exponential_draw = -log(
        (shiftrightunsigned(xxhash64("store", "run", size("distances")), 11) + 1)
        / 2.0**53
    )
    weight = coalesce("gap", lit(1.0))
    for _ in range(num_clusters):
        next_centroid = min_by(
            "profile",
            when(weight > _DUPLICATE_PROFILE_TOLERANCE, exponential_draw / weight),
        )
        for run, profile in (
            assign_clusters().groupBy("run").agg(next_centroid).collect()
        ):
            centroids_by_run[run] += [profile] if profile else []
    if not centroids_by_run[0]:
        return [[1.0] * len(MONTHS)]

    for _ in range(_INIT_ITERATIONS):
        clusters = (
            assign_clusters()
            .groupBy("run", "segment")
            .agg(_mean_profile(), F.sum("gap"))
            .collect()
        )
        centroids_by_run, costs = [[] for _ in centroids_by_run], [
            0.0
        ] * _NUM_INITIALIZATIONS
        for run, _, mean, cost in sorted(clusters):
            # Round to mask floating-point differences caused by Spark's nondeterministic summation order.
            centroids_by_run[run].append([round(value, 9) for value in mean])
            costs[run] += cost
    return sorted(
        next(
            centroids
            for centroids, cost in zip(centroids_by_run, costs)
            if cost <= min(costs) * (1 + 1e-9)
        )
    )


def _refine_centroids(
    profiles_df: DataFrame, centroids: list, num_clusters: int
) -> tuple[list, list]:
    """Run Lloyd's algorithm over all stores. Return the assignment centroids and the resulting cluster means.

    ``previous_centroids`` is set while the current centroids are the exact means of the clusters it produced. Only
    then is a missing cluster reseeded from the store farthest from its centroid, since distances to approximate
    initial centroids are not meaningful.
    """
    previous_centroids = None
    for _ in range(_MAX_ITERATIONS):
        previous_assignments_df = _with_nearest_centroid(
            profiles_df,
            _nested_array_literal(previous_centroids or centroids),
            "before",
        )
        assignments_df = _with_nearest_centroid(
            previous_assignments_df, _nested_array_literal(centroids), "segment"
        )
        clusters = assignments_df.groupBy("segment").agg(
            _mean_profile().alias("mean"),
            count("*").alias("size"),
            count_if(col("before") != col("segment")).alias("newcomers"),
            F.max(struct("gap", "profile")).alias("farthest"),
        )
        clusters = sorted(clusters.collect())
        if not clusters:
            return centroids, centroids
        cluster_means = [cluster.mean for cluster in clusters]
        max_squared_distance, farthest_profile = max(
            cluster.farthest for cluster in clusters
        )
        if (
            previous_centroids
            and len(clusters) < num_clusters
            and max_squared_distance > _DUPLICATE_PROFILE_TOLERANCE
        ):
            previous_centroids = None
            centroids = [*cluster_means, farthest_profile]
        elif previous_centroids and sum(
            c.newcomers for c in clusters
        ) <= _CONVERGENCE_TOLERANCE * sum(c.size for c in clusters):
            return previous_centroids, centroids
        else:
            previous_centroids = (
                centroids if len(cluster_means) == len(centroids) else None
            )
            centroids = cluster_means
    raise ArithmeticError("the store segments did not settle")


def cluster_stores_by_seasonality(
    sales_df: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Return each store's ``profile``, ``segment`` and ``distance`` from the mean profile of that segment."""
    profiles_df = materialize(compute_seasonal_profiles(sales_df), "profiles")
    centroids, cluster_means = _refine_centroids(
        profiles_df, _initialize_centroids(profiles_df, num_clusters), num_clusters
    )
    distance = sqrt(
        _squared_distances(_nested_array_literal(cluster_means))[col("segment")]
    ).alias("distance")
    return _with_nearest_centroid(
        profiles_df, _nested_array_literal(centroids), "segment"
    ).select("store", "profile", "segment", distance)
