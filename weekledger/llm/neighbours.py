"""Approximate nearest-neighbour search with a forest of random-projection trees.

A top-level partitioner splits the vectors into cells, and each query is routed only to its nearest cells. In a large
cell, vectors are hash-partitioned by id into shards of bounded size, and queries into blocks. Each shard builds its own
trees. A query traverses them all through one priority queue, and the vectors in the first leaves visited are ranked by
exact distance. Spark then keeps each query's top k across all shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, pmod, xxhash64

from weekledger.llm.frames import (
    MaterializeFn,
    broadcast_if_small,
    explode_range,
    stored_steps,
)
from weekledger.llm.search_forest import SearchForest, find_top_k
from weekledger.llm.trunk import VectorPartitioner
from weekledger.llm.vectors import (
    as_matrix,
    select_ids_and_vectors,
    is_valid_vector,
    vector_digest,
)
from weekledger.session import materialize

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    trees: int = 16,
    leaf_size: int = 64,
    shard_size: int = 16_384,
    sample_size: int = 32_768,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1. The score is the Euclidean distance in double precision, and ties go to the smaller id. Candidates
    with the query's own id or a different dimension are excluded. The partitioner is fitted on at most ``sample_size``
    candidates and then applied to all. The partitioner and each shard estimate their recall against brute force on a
    few vectors, and probe enough cells and leaves for the combined recall to reach ``recall``. Vectors that are null or
    zero, or have a null or non-finite component, are excluded. Rows with a null id are dropped, the rest are
    deduplicated by id, and other columns are ignored.
    """
    if min(k, trees, leaf_size, shard_size, sample_size) < 1 or not 0 < recall <= 1:
        raise ValueError("counts must be positive, and the recall must lie in (0, 1]")
    queries, candidates = (
        select_ids_and_vectors(df)
        .where(is_valid_vector())
        .withColumn("length", F.size("embedding"))
        for df in (queries, candidates)
    )
    recall_per_level = math.sqrt(recall)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _NEIGHBOUR_SCHEMA.empty_table()
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        vectors = as_matrix(shard["embedding"])
        forest = SearchForest(vectors, trees, leaf_size)
        leaf_budget = forest.leaves_needed(vectors, k, recall_per_level)
        query_ids = block["vec_id"].to_pylist()
        query_vectors = as_matrix(block["embedding"])
        candidate_rows = (
            forest.candidates(query, leaf_budget, k + 1) for query in query_vectors
        )
        non_self_rows = (
            rows[ids[rows] != query_id]
            for query_id, rows in zip(query_ids, candidate_rows)
        )
        results = [
            (np.full(len(rows), query_id), ids[rows], distances)
            for query_id, (rows, distances) in zip(
                query_ids, find_top_k(vectors, query_vectors, non_self_rows, k)
            )
        ]
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    with stored_steps(queries.sparkSession) as save:
        partitioner = VectorPartitioner(candidates, shard_size, sample_size)
        assigned_vectors = save(
            partitioner.place(_collapse_duplicate_vectors(candidates, k))
        )
        routed_queries = save(
            partitioner.route(queries, assigned_vectors, k, recall_per_level)
        )
        blocks, shards = _tiles(
            routed_queries.withColumn("cell", explode("cells")),
            assigned_vectors,
            shard_size,
            save,
        )
        shard_results = blocks.cogroup(shards).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        top_k = shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)
        return materialize(top_k, "neighbours")


def _collapse_duplicate_vectors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. They win every tie, and ``k`` remain if one is the query."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = candidates.withColumn("digest", vector_digest()).withColumn(
        "place", row_number
    )
    return ranked.where(col("place") <= k + 1).drop("digest", "place")


def _tiles(
    visits: DataFrame, placed: DataFrame, size: int, save: MaterializeFn
) -> tuple[GroupedData, GroupedData]:
    """Group queries (``visits``) and vectors (``placed``) to cogroup each query block with every shard of its cell."""
    cell_keys = ["length", "cell"]
    id_hash = xxhash64("vec_id")
    n_blocks = col("n_blocks")
    n_shards = col("n_shards")

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*cell_keys).agg(ceil(count("*") / size).alias(output_col))

    bucket_counts = save(
        count_buckets(visits, "n_blocks").join(
            count_buckets(placed, "n_shards"), cell_keys
        )
    )
    bucket_counts = broadcast_if_small(bucket_counts, bucket_counts.count())

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        keyed = df.join(bucket_counts, cell_keys).select(
            *cell_keys,
            shard.alias("shard"),
            block.alias("block"),
            "vec_id",
            "embedding",
        )
        return keyed.groupBy(*cell_keys, "shard", "block")

    blocks = group_by_tile(visits, explode_range(n_shards), pmod(id_hash, n_blocks))
    return blocks, group_by_tile(
        placed, pmod(id_hash, n_shards), explode_range(n_blocks)
    )
