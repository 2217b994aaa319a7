"""Test embedding deduplication and nearest neighbour search against brute-force results."""

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_components,
    make_vectors,
    with_conflicting_columns,
)
from weekledger.llm import crowds, embedding_dedup, neighbours, queries, spill_forest
from weekledger.llm.embedding_dedup import find_near_duplicate_vectors
from weekledger.llm.frames import stored_steps
from weekledger.llm.neighbours import find_nearest_neighbours
from weekledger.llm.search_forest import SearchForest, find_top_k

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 32,
    [None] + [1.0] * 31,
    [np.nan] + [1.0] * 31,
    [-np.inf] + [1.0] * 31,
]


def l2_normalize(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    points, noise = l2_normalize(points), rng.standard_normal(points.shape)
    orthogonal = l2_normalize(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_near_duplicates(points: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(points) @ l2_normalize(points).T >= 0.9) & ~np.eye(
        len(points), dtype=bool
    )
    roots = reference_components(range(len(points)), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize(
    "sample_size", [crowds.SAMPLE_SIZE, 1], ids=["crowd noticed", "crowd unnoticed"]
)
def test_dedup_matches_brute_force_with_dense_clusters_duplicates_and_borderline_pairs(
    spark, sample_size, monkeypatch
):
    monkeypatch.setattr(crowds, "SAMPLE_SIZE", sample_size)
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 150)
    rng = np.random.default_rng(14)
    base = rng.standard_normal((700, 32))
    above_threshold = make_vectors_at_cosine(base[:150], 0.9001, rng)
    dense_cluster = make_vectors_at_cosine(np.tile(base[300], (500, 1)), 0.99, rng)
    parts = [
        base,
        above_threshold,
        make_vectors_at_cosine(above_threshold[:30], 0.92, rng),
        make_vectors_at_cosine(base[150:300], 0.8999, rng),
        dense_cluster,
    ]
    points = np.vstack([*parts, np.tile(base[0], (200, 1)), 1e30 * base[:3]]).astype(
        np.float32
    )
    expected = brute_force_near_duplicates(points)
    unmatched = [*INVALID_VECTORS, *INVALID_VECTORS, [1.0, 2.0]]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in range(len(points), len(points) + len(unmatched))
    ]

    rows = [
        *enumerate([*points.tolist(), *unmatched]),
        (None, points[0].tolist()),
        (1, points[1].tolist()),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_vectors(spark, rows)),
        leaf_size=128,
        miss_rate=1e-5,
    )
    assert sorted(result_df.collect()) == expected


def test_overlapping_dense_clusters_and_nearby_vectors_count_each_edge_once(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 150)
    rng = np.random.default_rng(20)
    centre = rng.standard_normal((1, 8))
    centres = np.vstack([centre, make_vectors_at_cosine(centre, 0.8, rng), -centre])
    dense = make_vectors_at_cosine(np.repeat(centres, 300, axis=0), 0.985, rng)
    nearby = make_vectors_at_cosine(
        np.repeat(centres, 150, axis=0), rng.uniform(0.7, 0.99, (450, 1)), rng
    )
    points = rng.permutation(
        np.vstack([dense, nearby, dense[:40], nearby[:40]])
    ).astype(np.float32)
    vectors_df = make_vectors(spark, enumerate(points.tolist()))
    with stored_steps(spark) as materialize:
        assigned_df = crowds.assign_dense_clusters(
            materialize(vectors_df), 0.9, 64, materialize
        )
        assert not assigned_df.where("crowd IS NOT NULL AND size(beside) > 0").isEmpty()
    assert sorted(
        find_near_duplicate_vectors(vectors_df, leaf_size=64, miss_rate=1e-7).collect()
    ) == brute_force_near_duplicates(points)


def test_dense_cluster_members_skip_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(21)
    original_compare = embedding_dedup._compare
    compared_ids = set()
    points = rng.standard_normal((2100, 32))
    points[::3] = make_vectors_at_cosine(np.tile(points[0], (700, 1)), 0.99, rng)

    def spy_compare(blocks, threshold):
        compared_ids.update(row.vec_id for row in blocks.select("vec_id").collect())
        return original_compare(blocks, threshold)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    assert sorted(
        find_near_duplicate_vectors(
            make_vectors(spark, enumerate(points.tolist()))
        ).collect()
    ) == brute_force_near_duplicates(points)
    assert compared_ids == {vec_id for vec_id in range(2100) if vec_id % 3}


def test_trees_built_over_multiple_sampling_rounds_preserve_recall(spark, monkeypatch):
    monkeypatch.setattr(spill_forest, "SAMPLE_PER_NODE", 200)
    monkeypatch.setattr(spill_forest, "ROWS_PER_SLICE", 1000)
    rng = np.random.default_rng(15)
    base = rng.standard_normal((1500, 32))
    vectors_df = make_vectors(
        spark,
        enumerate(np.vstack([base, make_vectors_at_cosine(base, 0.9, rng)]).tolist()),
    )
    with stored_steps(spark) as materialize:
        leaves = (
            spill_forest.build_forest(
                materialize(vectors_df), 0.9, 50, 0.01, materialize
            )
            .toArrow()
            .to_pandas()
        )
    assert leaves.groupby("node").size().max() <= 100
    leaves_by_id = leaves.groupby("vec_id").node.apply(set)
    assert (
        np.mean(
            [
                bool(leaves_by_id[vec_id] & leaves_by_id[vec_id + 1500])
                for vec_id in range(1500)
            ]
        )
        >= 0.98
    )


def test_forest_adds_trees_to_meet_miss_rate_for_loose_clusters_larger_than_trial_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(spill_forest, "VECTORS_PER_TRIAL", 500)
    rng = np.random.default_rng(24)
    points = make_vectors_at_cosine(
        np.repeat(rng.standard_normal((2, 32)), 1000, axis=0), 0.92, rng
    ).astype(np.float32)
    with stored_steps(spark) as materialize:
        vectors_df = materialize(make_vectors(spark, enumerate(points.tolist())))
        leaves_by_id = (
            spill_forest.build_forest(vectors_df, 0.9, 200, 0.01, materialize)
            .toArrow()
            .to_pandas()
            .groupby("vec_id")
            .node
        )
    leaves_by_id, edges = leaves_by_id.apply(set).tolist(), np.nonzero(
        np.triu(l2_normalize(points) @ l2_normalize(points).T >= 0.9, 1)
    )
    assert (
        np.mean(
            [
                leaves_by_id[src].isdisjoint(leaves_by_id[dst])
                for src, dst in zip(*edges)
            ]
        )
        <= 0.015
    )


def test_apply_in_passes_keeps_nodes_intact_and_bounds_rows_per_pass(spark):
    members_df = spark.range(12_000).selectExpr(
        "id % 1000 AS vec_id", "xxhash64(id DIV 20) AS node"
    )
    pass_sizes = []

    def count_by_node(pass_df):
        pass_sizes.append(pass_df.count())
        return pass_df.groupBy("node").count()

    with stored_steps(spark) as materialize:
        assert [
            size
            for _, size in spill_forest.apply_in_passes(
                members_df, 12, count_by_node, materialize
            ).collect()
        ] == [20] * 600
    assert max(pass_sizes) < 1.25 * spill_forest.COPIES_PER_PASS * 1000


def assert_high_recall(results: list, points: np.ndarray, query_ids: range) -> None:
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(np.float64) - points[query_id], axis=1)
        distances[query_id] = np.inf
        query_results = sorted(row for row in results if row.query_id == query_id)
        assert [row["rank"] for row in query_results] == list(range(1, 11))
        assert query_results == sorted(
            query_results, key=lambda row: (row.score, row.vec_id)
        )
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in query_results}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert len(results) == 10 * len(query_ids)
    assert hits >= 0.93 * len(results)


def test_recall_across_shards_and_blocks_with_many_duplicates(spark):
    points = np.random.default_rng(16).standard_normal((3000, 32)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = with_conflicting_columns(
        make_vectors(spark, enumerate(points.tolist()))
    )
    results = find_nearest_neighbours(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, leaf_size=16, shard_size=700
    ).collect()
    assert_high_recall(results, points, range(0, 3000, 4))


def test_clustered_queries_probe_few_cells_and_duplicates_do_not_skew_cell_sizes(
    spark, monkeypatch
):
    rng = np.random.default_rng(22)
    original_tiles = neighbours._tiles
    metrics = {}
    points = np.repeat(
        rng.standard_normal((400, 32)), 20, axis=0
    ) + 0.05 * rng.standard_normal((8000, 32))
    points = np.vstack([points, np.tile(points[0], (4000, 1))]).astype(np.float32)

    def spy_tiles(probes_df, assigned_df, *args):
        metrics.update(
            visits=probes_df.count(),
            sizes=[size for _, size in assigned_df.groupBy("cell").count().collect()],
        )
        return original_tiles(probes_df, assigned_df, *args)

    monkeypatch.setattr(neighbours, "_tiles", spy_tiles)
    vectors_df = make_vectors(spark, enumerate(points.tolist()))
    results = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"),
        vectors_df,
        shard_size=150,
        sample_size=4000,
    ).collect()
    assert_high_recall(results, points, range(0, 12_000, 20))
    assert (
        metrics["visits"] / 600 < len(metrics["sizes"]) / 10
        and max(metrics["sizes"]) < 300
    )


def test_searches_vector_dimensions_missing_from_sample(spark):
    vectors_df = make_vectors(
        spark, [(vec_id, [vec_id + 1.0] * (1 + vec_id // 2)) for vec_id in range(12)]
    )
    result_df = find_nearest_neighbours(vectors_df, vectors_df, sample_size=1).select(
        "query_id", "vec_id"
    )
    assert sorted(result_df.collect()) == [(vec_id, vec_id ^ 1) for vec_id in range(12)]


def test_embedding_neighbours_query_meets_recall_target(spark, sample_dir):
    embeddings = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    results = queries.embedding_neighbours(spark, sample_dir).collect()
    assert_high_recall(
        results,
        np.array([row.embedding for row in embeddings]),
        range(0, len(embeddings), 100),
    )


def test_search_forest_returns_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(17)
    points = np.repeat(
        rng.standard_normal((200, 32)), 40, axis=0
    ) + 0.2 * rng.standard_normal((8000, 32))
    forest = SearchForest(points, trees=16, leaf_size=64)
    assert (
        len(forest.candidates(points[0], forest.leaves_needed(points, 10, 0.98), 10))
        < len(points) / 8
    )


@pytest.mark.parametrize(
    "offset", [0.0, 1e9], ids=["near the origin", "where products lose every digit"]
)
def test_reranking_is_exact_and_limited_to_per_query_candidates(offset):
    rng = np.random.default_rng(23)
    points = offset + rng.integers(0, 3, (500, 8))
    candidates = [np.sort(rng.choice(500, 7 * i, replace=False)) for i in range(70)]
    results = find_top_k(points, points[:70], candidates, 10)
    for query, indices, (top_indices, scores) in zip(
        points[:70], candidates, results, strict=True
    ):
        assert (
            list(zip(scores, top_indices))
            == sorted(zip(np.linalg.norm(points[indices] - query, axis=1), indices))[
                :10
            ]
        )


def test_search_handles_small_input_with_invalid_duplicate_and_tied_vectors(spark):
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (1, [1.0, -2.0]),
        (None, [1.0, 0.0]),
        (4, [5.0]),
    ]
    vectors_df = make_vectors(spark, [*rows, *enumerate(INVALID_VECTORS, 10)])
    assert sorted(
        find_nearest_neighbours(vectors_df.where("vec_id > 2"), vectors_df).collect()
    ) == [(3, 1, 1, 2.0), (3, 2, 2, 2.0)]
