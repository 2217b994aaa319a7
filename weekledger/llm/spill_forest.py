"""A forest of random-projection trees with overlapping splits (spill trees), built on Spark.

A node projects its vectors onto a random direction and splits near the median. Vectors close to the split spill into
both children. In each iteration, every oversized node plans several levels of splits from a bounded sample, then routes
all its vectors through those levels in slices. This repeats until no node is oversized, so neither a whole tree nor all
of a node's vectors are ever collected in one place. The first iteration routes each slice through all trees, so it
shuffles each vector only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, xxhash64

from weekledger.llm.arrays import mix64
from weekledger.llm.frames import MaterializeFn, explode_range, salted_join
from weekledger.llm.vectors import to_normalized_matrix

SAMPLE_PER_NODE = 8192
VECTORS_PER_TRIAL = 2048
ROWS_PER_SLICE = 16_384
COPIES_PER_PASS = 3

# The spill margin around a split, in standard deviations of the projected distance of a pair at the similarity threshold.
_SPILL = 0.3
_MIN_SPLIT_SIZE = 32
_SPLIT_QUANTILES = np.linspace(0.1, 0.9, 9)
_MAX_SPLIT_DIRECTIONS = 4
# A split must reduce a node's pair count to at most this fraction. A tight cluster has no such split and remains a leaf.
_MAX_REMAINING_PAIR_FRACTION = 0.9
_SPLITS_TYPE = pa.list_(
    pa.struct({"node": pa.int64(), "direction": pa.int64(), "at": pa.float64()})
)
_SPLIT_PLAN_SCHEMA = "node long, size long, trees long, cuts array<struct<node: long, direction: long, at: double>>"

Splits = dict[int, tuple[int, float]]
Leaves = dict[int, np.ndarray]


def estimate_num_trees(
    n_vectors: int, threshold: float, leaf_size: int, miss_rate: float
) -> int:
    """Estimate the number of trees needed to achieve ``miss_rate`` for pairs with cosine similarity ``threshold``.

    Assumes uniformly distributed vectors with normally distributed projections. Closer pairs are missed far less often.
    """
    distance = math.sqrt(2 - 2 * threshold)
    overlap = 2 * _SPILL
    excess = (
        math.exp(-overlap * overlap / 2) / math.sqrt(2 * math.pi)
        - overlap * math.erfc(overlap / math.sqrt(2)) / 2
    )
    separation_prob = 2 * distance * excess / math.sqrt(math.pi * (1 + threshold))
    child_fraction = 1 - math.erfc(_SPILL * distance / math.sqrt(2)) / 2
    depth = math.ceil(math.log(max(n_vectors / leaf_size, 1), 1 / child_fraction))
    tree_miss_rate = 1 - (1 - separation_prob) ** depth
    return math.ceil(math.log(miss_rate, tree_miss_rate)) if tree_miss_rate > 0 else 1


def build_forest(
    vectors: DataFrame,
    threshold: float,
    leaf_size: int,
    miss_rate: float,
    materialize: MaterializeFn,
) -> DataFrame:
    """Build the forest and return a row of ``vec_id``, ``node`` and node ``size`` for each vector in each leaf.

    ``vectors`` must be materialized and contain only valid vectors. Each dimension gets ``estimate_num_trees`` trees of
    its own, and more if those miss too many similar pairs in a sample of at most ``VECTORS_PER_TRIAL`` vectors.
    """
    n_vectors = vectors.count()
    trees = estimate_num_trees(n_vectors, threshold, leaf_size, miss_rate)
    members = vectors.select(
        "vec_id", xxhash64(F.size("embedding")).alias("node"), lit(True).alias("new")
    )
    split_nodes = partial(
        _split_oversized_nodes,
        vectors=vectors,
        threshold=threshold,
        leaf_size=leaf_size,
        miss_rate=miss_rate,
    )
    leaves, max_size = [], leaf_size
    while True:
        sizes = materialize(members.groupBy("node").agg(F.count("*").alias("size")))
        with_sizes = materialize(salted_join(members, sizes, ["node"], "vec_id"))
        is_oversized = col("new") & (col("size") > max_size)
        leaves.append(with_sizes.where(~is_oversized).drop("new"))
        if not (n_pending := with_sizes.where(is_oversized).count()):
            return reduce(DataFrame.unionByName, leaves)
        members = apply_in_passes(
            with_sizes.where(is_oversized),
            n_pending / n_vectors,
            partial(split_nodes, trees=trees),
            materialize,
        )
        # Node sizes below the root are estimated from a sample, so allow larger leaves to avoid another iteration.
        max_size, trees = 2 * leaf_size, 1


def apply_in_passes(
    members: DataFrame,
    copies_per_vector: float,
    step: Callable[[DataFrame], DataFrame],
    materialize: MaterializeFn,
) -> DataFrame:
    """Apply ``step`` to ``members``, which has ``copies_per_vector`` rows per vector, one subset of nodes at a time.

    Multiple trees and overlapping splits replicate vectors, increasingly so with depth. Each pass is materialized before
    the next, so the shuffle files hold only about ``COPIES_PER_PASS`` copies of the vectors at any time.
    """
    n_passes = max(math.ceil(copies_per_vector / COPIES_PER_PASS), 1)
    subsets = (
        members.where(pmod("node", lit(n_passes)) == pass_idx)
        for pass_idx in range(n_passes)
    )
    return reduce(
        DataFrame.unionByName, (materialize(step(subset)) for subset in subsets)
    )


class _RecallEstimator:
    """Counts the trees that find each similar pair in a sample. Splitting a loose cluster separates many such pairs."""

    def __init__(self, points: np.ndarray, threshold: float) -> None:
        self.points = points
        self._linked = np.triu(points @ points.T >= threshold, 1)
        self._finds = np.zeros(np.count_nonzero(self._linked), dtype=np.int64)
        self._n_trees = 0

    def add_tree(self, leaves: Leaves) -> None:
        same_leaf = np.zeros_like(self._linked)
        for rows in leaves.values():
            same_leaf[np.ix_(rows, rows)] = True
        self._finds += same_leaf[self._linked]
        self._n_trees += 1

    @property
    def miss_rate(self) -> float:
        """The mean fraction of similar pairs missed with one tree left out, which discounts pairs found by chance."""
        missed = (
            np.count_nonzero(self._finds == 0)
            + np.count_nonzero(self._finds == 1) / self._n_trees
        )
        return missed / max(len(self._finds), 1)


def _split_oversized_nodes(
    members: DataFrame,
    vectors: DataFrame,
    threshold: float,
    leaf_size: int,
    miss_rate: float,
    trees: int,
) -> DataFrame:
    """Split each oversized node by several levels in at least ``trees`` trees. ``new`` is false for unsplit roots."""

    def spill_margin(points: np.ndarray) -> float:
        return _SPILL * math.sqrt((2 - 2 * threshold) / points.shape[1]) + 1e-9

    def plan_splits(sample: pa.Table) -> pa.Table:
        start_node = sample["node"][0].as_py()
        size = sample["size"][0].as_py()
        points = to_normalized_matrix(sample.sort_by("vec_id")["embedding"])
        max_size = (
            leaf_size
            if len(points) >= size
            else max(leaf_size * len(points) / size, _MIN_SPLIT_SIZE)
        )
        if trees == 1:
            splits, n_trees = (
                _choose_splits(start_node, points, max_size, spill_margin(points)),
                1,
            )
        else:
            splits, estimator = {}, _RecallEstimator(
                points[:: math.ceil(len(points) / VECTORS_PER_TRIAL)], threshold
            )
            for n_trees, root in enumerate(_roots(start_node), 1):
                splits |= _choose_splits(root, points, max_size, spill_margin(points))
                estimator.add_tree(
                    _route_to_leaves(
                        [root], splits, estimator.points, spill_margin(points)
                    )
                )
                if n_trees >= trees and estimator.miss_rate <= miss_rate:
                    break
        splits_array = pa.array(
            [[(node, *split) for node, split in splits.items()]], _SPLITS_TYPE
        )
        return pa.table(
            {
                "node": [start_node],
                "size": [size],
                "trees": [n_trees],
                "cuts": splits_array,
            }
        )

    def route_slice(rows: pa.Table, plans: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.schema(
                {"vec_id": pa.int64(), "node": pa.int64(), "new": pa.bool_()}
            ).empty_table()
        splits = {
            split["node"]: (split["direction"], split["at"])
            for plan in plans["cuts"].to_pylist()
            for split in plan
        }
        roots = list(
            islice(
                _roots(rows["node"][0].as_py()),
                max(plans["trees"].to_pylist(), default=trees),
            )
        )
        points = to_normalized_matrix(rows["embedding"])
        leaves = _route_to_leaves(roots, splits, points, spill_margin(points))
        nodes = np.repeat(list(leaves), [len(indices) for indices in leaves.values()])
        ids = rows["vec_id"].take(np.concatenate(list(leaves.values())))
        return pa.table({"vec_id": ids, "node": nodes, "new": ~np.isin(nodes, roots)})

    hash_bucket = pmod(xxhash64("vec_id", "node"), col("size"))
    samples = (
        members.where(hash_bucket < SAMPLE_PER_NODE)
        .join(vectors, "vec_id")
        .groupBy("node")
    )
    plans = samples.applyInArrow(plan_splits, _SPLIT_PLAN_SCHEMA)
    n_slices = ceil(col("size") / ROWS_PER_SLICE)
    slices = members.select(
        "vec_id", "node", pmod(hash_bucket, n_slices).alias("slice")
    ).join(vectors, "vec_id")
    replicated_plans = plans.withColumn("slice", explode_range(n_slices))
    cogrouped = slices.groupBy("node", "slice").cogroup(
        replicated_plans.groupBy("node", "slice")
    )
    return cogrouped.applyInArrow(route_slice, "vec_id long, node long, new boolean")


def _roots(node: int) -> Iterator[int]:
    """Generate root ids for any number of trees over a node's members, starting with the node's own id."""
    return (node ^ tree_idx for tree_idx in count())


def _choose_splits(
    root: int, points: np.ndarray, max_size: float, margin: float
) -> Splits:
    """Choose a split direction and position for each tree node with more than ``max_size`` points."""
    splits, stack = {}, [(root, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) > max_size and (
            split := _find_best_split(node, node_points, margin)
        ):
            splits[node] = split
            stack += [
                (child, node_points[mask])
                for child, mask in _split_node(node, *split, node_points, margin)
            ]
    return splits


def _route_to_leaves(
    roots: list[int], cuts: Splits, points: np.ndarray, margin: float
) -> Leaves:
    """Route the points down from each root and return the row indices in each leaf."""
    leaves = {}
    stack = [(root, np.arange(len(points))) for root in roots]
    while stack:
        node, indices = stack.pop()
        if node in cuts:
            stack += [
                (child, indices[mask])
                for child, mask in _split_node(
                    node, *cuts[node], points[indices], margin
                )
            ]
        else:
            leaves[node] = indices
    return leaves


def _project(node: int, direction: int, points: np.ndarray) -> np.ndarray:
    normal = np.random.default_rng([node % (1 << 64), direction]).standard_normal(
        points.shape[1]
    )
    return points @ (normal / np.linalg.norm(normal))


def _split_node(
    node: int, direction: int, at: float, points: np.ndarray, margin: float
) -> list[tuple[int, np.ndarray]]:
    """Return the id and boolean point mask for each of a node's two children."""
    projections = _project(node, direction, points)
    children = (
        mix64(mix64(np.array([node, node])) + np.arange(2, dtype=np.uint64))
        .view(np.int64)
        .tolist()
    )
    return list(zip(children, (projections <= at + margin, projections >= at - margin)))


def _find_best_split(
    node: int, points: np.ndarray, margin: float
) -> tuple[int, float] | None:
    """Return the first direction with an acceptable split and the position that leaves the fewest pairs, or None."""
    for direction in range(_MAX_SPLIT_DIRECTIONS):
        projections = np.sort(_project(node, direction, points))
        quantiles = projections[(_SPLIT_QUANTILES * len(projections)).astype(int)]
        candidates = np.concatenate(
            [quantiles, quantiles - 3 * margin, quantiles + 3 * margin]
        )
        left_fraction = np.searchsorted(
            projections, candidates + margin, side="right"
        ) / len(projections)
        right_fraction = 1 - np.searchsorted(projections, candidates - margin) / len(
            projections
        )
        pair_fraction = left_fraction**2 + right_fraction**2
        if pair_fraction.min() <= _MAX_REMAINING_PAIR_FRACTION:
            return direction, float(candidates[pair_fraction.argmin()])
    return None
