"""Partition vectors into cells, the leaves of the top tree levels shared by all trees in a nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, row_number

from weekledger.llm.search_forest import SearchForest, find_top_k
from weekledger.llm.texts import map_slices, sliced_udf
from weekledger.llm.vectors import as_matrix, group_by_length, sample_by_hash

CALIBRATION_QUERIES = 128

_MIN_SPLIT_SIZE = 8
_DEFAULT_CELL = 0
_NEIGHBOUR_DTYPE = np.dtype(
    [
        ("query", np.int64),
        ("vec_id", np.int64),
        ("cell", np.int64),
        ("score", np.float64),
    ]
)


class VectorPartitioner:
    """Partitions vectors into cells of about ``cell_size``, using one tree per vector length.

    The trees are fitted to at most ``sample_size`` vectors. This also limits the number of cells, so cells get larger
    when the sample is too sparse. A length missing from the sample gets a single cell.
    """

    def __init__(self, vectors: DataFrame, cell_size: int, sample_size: int) -> None:
        n_vectors = vectors.count()
        sample = sample_by_hash(vectors, n_vectors, sample_size)["embedding"]
        leaf_size = max(cell_size * len(sample) // max(n_vectors, 1), _MIN_SPLIT_SIZE)
        self._trees = {
            length: SearchForest(
                np.unique(as_matrix(sample.take(rows)), axis=0), 1, leaf_size
            )
            for length, rows in group_by_length(sample)
        }

    def place(self, vectors: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each vector. Cell ids are unique only within a vector ``length``."""

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            cells = np.full(len(embeddings), _DEFAULT_CELL)
            for length, rows in group_by_length(embeddings):
                if length in self._trees:
                    cells[rows] = self._trees[length].homes(
                        as_matrix(embeddings.take(rows))
                    )
            return pa.array(cells)

        return vectors.withColumn("cell", sliced_udf(assign_cells, "long")("embedding"))

    def route(
        self, queries: DataFrame, indexed_vectors: DataFrame, k: int, recall: float
    ) -> DataFrame:
        """Add ``cells``, the nearest cells to probe per query: enough to meet ``recall`` and cover over ``k`` vectors."""
        n_probes = self._cells_needed(queries, indexed_vectors, k, recall)
        counts = (
            indexed_vectors.where(col("length").isin(*self._trees))
            .groupBy("length", "cell")
            .count()
        )
        sizes = {(length, cell): size for length, cell, size in counts.collect()}

        def select_probe_cells(query: np.ndarray) -> list[int]:
            cells, n_candidates = [], 0
            for cell in self._walk(query):
                cells.append(cell)
                n_candidates += sizes.get((len(query), cell), 0)
                if len(cells) >= n_probes and n_candidates > k:
                    break
            return cells

        def route_batch(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                map(select_probe_cells, embeddings.to_numpy(zero_copy_only=False)),
                pa.list_(pa.int64()),
            )

        return queries.withColumn(
            "cells", sliced_udf(route_batch, "array<long>")("embedding")
        )

    def _walk(self, query: np.ndarray) -> Iterator[int]:
        return (
            self._trees[len(query)].leaves(query)
            if len(query) in self._trees
            else iter([_DEFAULT_CELL])
        )

    def _cells_needed(
        self, queries: DataFrame, indexed_vectors: DataFrame, k: int, recall: float
    ) -> int:
        """Estimate how many cells to probe for ``recall``, using exact neighbours of ``CALIBRATION_QUERIES`` queries."""
        if not any(tree.has_cuts for tree in self._trees.values()):
            return 1
        sample = sample_by_hash(queries, queries.count(), CALIBRATION_QUERIES)
        sample_queries = [
            (row["vec_id"], np.array(row["embedding"])) for row in sample.to_pylist()
        ]
        probe_counts = []
        for query_idx, cells in (
            _find_exact_neighbours(sample_queries, indexed_vectors, k)
            .groupBy("query")
            .agg(collect_list("cell"))
            .collect()
        ):
            cell_ranks = {
                cell: rank
                for rank, cell in enumerate(self._walk(sample_queries[query_idx][1]), 1)
            }
            probe_counts += [cell_ranks[cell] for cell in cells]
        return math.ceil(np.quantile(probe_counts or [1], recall))


def _find_exact_neighbours(
    queries: list[tuple[int, np.ndarray]], indexed_vectors: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours of a few queries by brute force, each with its ``query`` index and ``cell``."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        batch, neighbours = batch.sort_by("vec_id"), []
        for length, rows in group_by_length(batch["embedding"]):
            ids, cells = (batch[name].to_numpy()[rows] for name in ("vec_id", "cell"))
            points = as_matrix(batch["embedding"].take(rows))
            query_indices = [
                query_idx
                for query_idx, (_, query) in enumerate(queries)
                if len(query) == length
            ]
            query_matrix = np.array(
                [queries[query_idx][1] for query_idx in query_indices]
            )
            candidates = (
                np.flatnonzero(ids != queries[query_idx][0])
                for query_idx in query_indices
            )
            for query_idx, (top_k, distances) in zip(
                query_indices, find_top_k(points, query_matrix, candidates, k)
            ):
                neighbours += [
                    (query_idx, *hit)
                    for hit in zip(ids[top_k], cells[top_k], distances)
                ]
        hits = np.array(neighbours, _NEIGHBOUR_DTYPE)
        return {name: hits[name] for name in _NEIGHBOUR_DTYPE.names}

    local_top_k = map_slices(
        indexed_vectors,
        "embedding",
        scan_batch,
        "query long, vec_id long, cell long, score double",
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return local_top_k.withColumn("rank", rank).where(col("rank") <= k)
