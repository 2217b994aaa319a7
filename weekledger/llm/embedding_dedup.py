"""Embedding deduplication: verify pairs sharing a ``spill_forest`` leaf by cosine similarity, then group matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weekledger.llm.arrays import RaggedArray, intersection_sizes
from weekledger.llm.components import connected_components, local_connected_components
from weekledger.llm.crowds import count_intra_cluster_links, assign_dense_clusters
from weekledger.llm.frames import (
    MaterializeFn,
    explode_range,
    salted_join,
    stored_steps,
)
from weekledger.llm.spill_forest import build_forest, apply_in_passes
from weekledger.llm.vectors import (
    select_ids_and_vectors,
    is_valid_vector,
    to_normalized_matrix,
    vector_digest,
)
from weekledger.session import materialize

VECTORS_PER_BLOCK = 1024

_VECTOR_COLUMNS = ("vec_id", "embedding", "copies")


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float = 0.9,
    leaf_size: int = 512,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` per vector.

    Every link has a double-precision cosine similarity of at least ``threshold``. The number of trees is derived from
    their depth so that, for uniformly distributed vectors, a pair exactly at the threshold is missed with probability
    about ``miss_rate``. More trees are added while the miss rate measured on a sample is higher. Exact duplicates are
    always linked and are searched only once. Large dense clusters (see ``crowds``) are handled separately, with full
    recall. Vectors that are null or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Null ids are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and leaf_size > 1):
        raise ValueError(
            "the threshold must lie in (0, 1], the miss rate in (0, 1), and a leaf must hold a pair"
        )
    with stored_steps(rows.sparkSession) as save:
        vectors = select_ids_and_vectors(rows).withColumn(
            "digest", when(is_valid_vector(), vector_digest())
        )
        valid_df = vectors.where(col("digest").isNotNull())
        dedup_aggs = (
            F.min("vec_id").alias("vec_id"),
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
        )
        distinct_df = save(valid_df.groupBy("digest").agg(*dedup_aggs))

        clustered_df = assign_dense_clusters(
            distinct_df.select(*_VECTOR_COLUMNS), threshold, leaf_size, save
        )
        unclustered_df = clustered_df.where("crowd IS NULL").select(*_VECTOR_COLUMNS)
        leaves = build_forest(
            unclustered_df.drop("copies"), threshold, leaf_size, miss_rate, save
        )
        blocks = _assign_leaf_blocks(leaves, unclustered_df, save)
        leaves_per_vector = leaves.count() / max(distinct_df.count(), 1)
        leaf_matches = apply_in_passes(
            blocks,
            leaves_per_vector,
            lambda batch_df: _compare(batch_df, threshold),
            save,
        )
        cluster_matches = save(
            _compare(_assign_cluster_blocks(clustered_df), threshold).unionByName(
                count_intra_cluster_links(clustered_df)
            )
        )
        matches = leaf_matches.unionByName(cluster_matches)
        roots = connected_components(
            matches.select("vec_id", "root"), save
        ).withColumnRenamed("id", "vec_id")
        degrees = matches.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        groups = distinct_df.join(degrees, "vec_id", "left").join(
            roots, "vec_id", "left"
        )
        groups = groups.select(
            "digest",
            col("copies").alias("size"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "vec_id").alias("component_id"),
        )

        labelled_df = salted_join(
            valid_df.select("vec_id", "digest"), save(groups), ["digest"], "vec_id"
        )
        invalid_df = vectors.where(col("digest").isNull()).select(
            "vec_id", lit(0), "vec_id"
        )
        result = labelled_df.select("vec_id", "n_links", "component_id").union(
            invalid_df
        )
        return materialize(
            result.withColumn("kept", col("vec_id") == col("component_id")),
            "near_vectors",
        )


def _assign_leaf_blocks(
    leaves: DataFrame, vectors: DataFrame, save: MaterializeFn
) -> DataFrame:
    """Hash-partition each leaf's vectors into blocks, pairing each block with itself and every other in the leaf."""
    leaves_by_vector = leaves.groupBy("vec_id").agg(
        sort_array(collect_list(struct("node", "size"))).alias("homes")
    )
    assignments = save(vectors.join(leaves_by_vector, "vec_id")).select(
        "*", posexplode("homes").alias("number", "home")
    )
    n_blocks = ceil(col("home")["size"] / VECTORS_PER_BLOCK)
    return assignments.select(
        *_VECTOR_COLUMNS,
        col("home")["node"].alias("node"),
        F.slice(col("homes")["node"], 1, col("number")).alias("earlier"),
        pmod(xxhash64("vec_id"), n_blocks).alias("block"),
        explode_range(n_blocks).alias("other"),
    )


def _assign_cluster_blocks(clustered_df: DataFrame) -> DataFrame:
    """Hash-partition cluster members into even blocks and boundary vectors into odd ones, pairing even with odd."""
    side = col("side")
    members = clustered_df.where("crowd IS NOT NULL").select(
        *_VECTOR_COLUMNS, col("crowd").alias("node"), lit(0).alias("side")
    )
    candidates = members.union(
        clustered_df.select(*_VECTOR_COLUMNS, explode("beside"), lit(1))
    )
    n_blocks = array(
        *(ceil(count_if(side == side_id) / VECTORS_PER_BLOCK) for side_id in (0, 1))
    )
    block_counts = (
        candidates.groupBy("node")
        .agg(n_blocks.alias("n_blocks"))
        .where("n_blocks[0] > 0 AND n_blocks[1] > 0")
    )
    assignments = candidates.join(broadcast(block_counts), "node").withColumn(
        "other", explode_range(col("n_blocks")[1 - side])
    )
    return assignments.select(
        *_VECTOR_COLUMNS,
        "node",
        array().cast("array<long>").alias("earlier"),
        (2 * pmod(xxhash64("vec_id"), col("n_blocks")[side]) + side).alias("block"),
        (2 * col("other") + 1 - side).alias("other"),
    )


def _compare(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``root`` (the smallest reachable id) for the linked vectors within each tile.

    A tile is a pair of blocks (``block``, ``other``) in one ``node``. A vector pair is counted only in the first leaf
    both share. Each tile checks this against the vectors' ``earlier`` leaves, so pairs are never materialized.
    """
    tiles = blocks.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    ).drop("other")

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vec_id")
        low, high = key[1].as_py(), key[2].as_py()
        points = to_normalized_matrix(tile["embedding"])
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        adjacency = points[left] @ points[right].T >= threshold
        if low == high:
            adjacency = np.triu(adjacency, 1)
        left_matched = adjacency.any(axis=1)
        right_matched = adjacency.any(axis=0)
        left = left[left_matched]
        right = right[right_matched]
        earlier_leaves = RaggedArray.from_arrow(tile["earlier"])
        new_links = adjacency[left_matched][:, right_matched] & (
            intersection_sizes(earlier_leaves.take(left), earlier_leaves.take(right))
            == 0
        )
        n_links = np.zeros(len(tile), dtype=np.int64)
        n_links[left] += new_links @ copies[right]
        n_links[right] += copies[left] @ new_links
        rows, columns = np.nonzero(new_links)
        members, roots = local_connected_components(left[rows], right[columns])
        ids = tile["vec_id"].to_numpy()
        return pa.table(
            {"vec_id": ids[members], "n_links": n_links[members], "root": ids[roots]}
        )

    return tiles.groupBy("node", "low", "high").applyInArrow(
        compare_tile, "vec_id long, n_links long, root long"
    )
