"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_documents_with_ids,
    reference_components,
    with_conflicting_columns,
    words,
)
from weekledger.llm import frames, jaccard, queries
from weekledger.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from weekledger.llm.shingles import BandAssignments


def reference_shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    )


def brute_force_similar_pairs(
    sets: list[frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    similarities = (
        ((i, j), Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])))
        for i, j in combinations(range(len(sets)), 2)
        if not sets[i].isdisjoint(sets[j])
    )
    return {
        pair: float(score)
        for pair, score in similarities
        if score >= Fraction(str(threshold))
    }


def make_near_duplicate_texts() -> list[str | None]:
    """Generate texts of varying length with edited, truncated and uppercased copies above and below the threshold."""
    rng, texts = Random(2), EDGE_CASE_TEXTS * 2
    for size in (1, 3, 5, 8, 9, 12, 14, 19, 24, 33, 44, 54, 70, 104, 150, 254, 400):
        base = words(rng, size)
        texts += [" ".join(base), "\n".join(base).upper()]
        texts += [
            " ".join(base[: size - round((size - 4) * fraction)])
            for fraction in (0.1, 0.2, 0.22, 0.36, 0.5)
        ]
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(1, 1 + size // 30)):
                pos = rng.randrange(size)
                edited[pos : pos + rng.randint(0, 1)] = words(rng, 1)
            texts.append(" ".join(edited))
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 70))) for _ in range(90)]
    base = words(rng, 21)
    texts += [" ".join(base), " ".join(base[:12])]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.55, 2)])
def test_jaccard_join_matches_brute_force_on_distinct_shingle_sets(
    spark, threshold, width, monkeypatch
):
    monkeypatch.setattr(jaccard, "DOCS_PER_BLOCK", 16)
    texts = make_near_duplicate_texts()
    sets = [reference_shingles(text, width) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    edges = brute_force_similar_pairs(sets, threshold)
    degrees = Counter(node for edge in edges for node in edge)
    expected = {
        (i, j): score
        for (i, j), score in edges.items()
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    }
    members, pairs = jaccard.jaccard_join(
        make_documents(spark, texts).repartition(5), threshold, width
    )
    assert sorted(members.collect()) == [
        (i, len(shingles), canonical_ids[i], degrees[i])
        for i, shingles in enumerate(sets)
    ]
    assert sorted(pairs.collect()) == sorted(
        (*pair, score) for pair, score in expected.items()
    )
    assert threshold in expected.values()


def test_groups_are_transitive_with_large_cluster_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCS_PER_BLOCK", 64)
    monkeypatch.setattr(frames, "MOST_BROADCAST_ITEMS", 0)
    rng = Random(3)
    base = words(rng, 120)
    long_doc = words(rng, 60_000)
    cluster = [
        " ".join(word if rng.random() > 0.025 else words(rng, 1)[0] for word in base)
        for _ in range(200)
    ]
    texts = [
        *make_near_duplicate_texts(),
        *cluster,
        *["the same words"] * 300,
        " ".join(long_doc),
        " ".join(long_doc[9000:]),
    ]
    sets = [reference_shingles(text, 5) for text in texts]
    roots = reference_components(
        range(len(texts)), brute_force_similar_pairs(sets, 0.8)
    )
    groups_df = jaccard.find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert sorted(groups_df.collect()) == [
        (i, len(shingles), roots[i]) for i, shingles in enumerate(sets)
    ]


def test_near_duplicates_skip_pairwise_verification_despite_dissimilar_bucket_leaders(
    spark, monkeypatch
):
    rng = Random(19)
    original_verify = jaccard._CandidateSearch.verify
    unclustered_ids = set()
    base = words(rng, 300)
    dissimilar = [
        base[:start] + words(rng, 60) + base[start + 60 :] for start in (0, 30)
    ]
    near_duplicates = [
        base[:pos] + words(rng, 1) + base[pos + 1 :] for pos in range(300)
    ]

    def verify_spy(search, probe_df, *args):
        unclustered_ids.update(
            row.doc_id for row in probe_df.where("part = 0").collect()
        )
        return original_verify(search, probe_df, *args)

    monkeypatch.setattr(jaccard._CandidateSearch, "verify", verify_spy)
    groups_df = jaccard.find_near_duplicate_groups(
        make_documents(spark, map(" ".join, dissimilar + near_duplicates))
    )
    assert Counter(row.component_id for row in groups_df.collect()) == {
        0: 1,
        1: 1,
        2: 300,
    }
    assert len(unclustered_ids) < 20


def test_band_assignments_cover_smaller_candidate_set_sizes():
    sizes = np.arange(1, 3000)
    assignments = BandAssignments.of(sizes, Fraction(4, 5))
    home_band = assignments.band[assignments.home]
    index_by_row_band = {
        (row, band): i
        for i, (row, band) in enumerate(zip(assignments.row, assignments.band))
    }
    assert (assignments.n_segments > assignments.reach).all()
    for size in sizes.tolist():
        for smaller_size in range(-(-4 * size // 5), size + 1, 7):
            max_distance = size + smaller_size - 2 * -(-4 * (size + smaller_size) // 9)
            probe, indexed = (
                index_by_row_band[n - 1, home_band[smaller_size - 1]]
                for n in (size, smaller_size)
            )
            assert max_distance <= min(
                assignments.reach_down[probe],
                assignments.reach[probe],
                assignments.reach[indexed],
            )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (5, "x y"),
        (-3, "X  Y"),
        (None, "z"),
        (7, "q"),
        (7, "q"),
        (8, "a"),
        (8, "x y"),
        (9, None),
        (10, None),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (-3, "X  Y"),
        (7, "q"),
        (9, None),
        (10, None),
    ]


def test_near_duplicate_query_matches_sql(spark, larger_sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{larger_sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_table(
        queries.near_duplicate_documents(spark, larger_sample_dir).toArrow(), expected
    )
