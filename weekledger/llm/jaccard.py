"""Exact Jaccard similarity join on documents' word shingles, using the pigeonhole filter in ``segment_index``.

Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct
n-grams of ``width`` words. Shorter documents yield one shingle, and null or blank texts match nothing.
Shingles are compared by 64-bit hashes. Null ids are dropped, rows are deduplicated by id, and other
columns are ignored.

Documents with identical sets are represented by the one with the smallest id. The remaining candidates are verified in
tiles of bounded size, so a large group of near duplicates is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from weekledger.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    intersection_sizes,
)
from weekledger.llm.components import connected_components, local_connected_components
from weekledger.llm.frames import (
    MaterializeFn,
    broadcast_if_small,
    explode_range,
    select_ids_and_texts,
    salted_join,
    deduplicate_by_id,
    stored_steps,
)
from weekledger.llm.segment_index import (
    build_candidate_cells,
    count_shared_segments,
    band_assignment_ids,
)
from weekledger.llm.shingles import BandAssignments, compute_shingle_sets
from weekledger.llm.texts import map_slices
from weekledger.session import materialize

SHINGLES_PER_BLOCK = 400_000
DOCS_PER_BLOCK = 256

_SUMMARY_SCHEMA = "doc_id long, n_shingles long, sum_a long, sum_b long, stays array<struct<stay: long, spare: long>>"


class JaccardJoinResult(NamedTuple):
    """The matching pairs of distinct shingle sets, and the documents that share each set.

    ``members`` has ``doc_id``, ``n_shingles``, ``representative`` (the smallest id with the same set) and ``n_links``.
    ``pairs`` has ``smaller_id``, ``larger_id`` and ``similarity`` for every matching pair of representatives.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> JaccardJoinResult:
    """Find all pairs of distinct shingle sets with similarity of at least ``threshold``, and each set's documents."""

    def build_pairs(
        left_ids: np.ndarray, right_ids: np.ndarray, similarity: np.ndarray
    ) -> dict:
        return {
            "smaller_id": np.minimum(left_ids, right_ids),
            "larger_id": np.maximum(left_ids, right_ids),
            "similarity": similarity,
        }

    with stored_steps(docs.sparkSession) as save:
        search = _CandidateSearch(docs, threshold, width, save)
        cells = search.cells.join(
            search.members.select("doc_id", "n_shingles"), "doc_id"
        ).withColumn("part", lit(0))
        schema = "smaller_id long, larger_id long, similarity double"
        matches = search.verify(
            cells.where("probes"), cells.where("listed"), build_pairs, schema
        )
        links = materialize(matches.distinct(), "pairs")
        return JaccardJoinResult(
            materialize(search.count_links(links), "members"), links
        )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) per document.

    The members of each candidate cell are first compared with its leader. Two members that match the same leader are
    already connected and need no comparison, so a group of very similar documents takes linear time.
    """

    def build_spanning_edges(
        left_ids: np.ndarray, right_ids: np.ndarray, _: np.ndarray
    ) -> dict:
        return dict(
            zip(("doc_id", "leader"), local_connected_components(left_ids, right_ids))
        )

    with stored_steps(docs.sparkSession) as save:
        search = _CandidateSearch(docs, threshold, width, save)
        leader_comparisons = save(search.compare_with_leaders())
        cells = save(_mark_largest_stars(leader_comparisons, save))
        in_largest_star = col("settled")
        # Per cell, part 0 compares probes outside the star with all indexed members, and part 1 the star with the rest.
        probe_df = cells.where("probes").withColumn("part", in_largest_star.cast("int"))
        indexed_df = cells.where("listed").withColumn(
            "part", explode(sequence(lit(0), (~in_largest_star).cast("int")))
        )
        links = search.verify(
            probe_df, indexed_df, build_spanning_edges, "doc_id long, leader long"
        )
        roots = connected_components(
            links.union(leader_comparisons.where("near").select("doc_id", "leader")),
            save,
        )
        group_roots = save(
            search.groups.join(roots, col("representative") == col("id")).select(
                "id", "root", "size"
            )
        )
        members = search.members.select(
            "doc_id", "n_shingles", col("representative").alias("id")
        )
        labelled_df = salted_join(members, group_roots, ["id"], "doc_id", "left")
        component_id = coalesce("root", "id").alias("component_id")
        return materialize(
            labelled_df.select("doc_id", "n_shingles", component_id), "near_duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicates = (
        find_near_duplicate_groups(docs, threshold, width)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates, duplicates.count()),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


class _CandidateSearch:
    """Materializes the stages that group documents into candidate cells, and verifies the candidates."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, save: MaterializeFn
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self.save = save
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = select_ids_and_texts(deduplicate_by_id(docs, "doc_id", "text"))
        summaries = save(_summarize_shingle_sets(texts, width, self.threshold))
        checksum_cols = ["sum_a", "sum_b"]
        min_doc_id = F.min("doc_id").alias("representative")
        size = count("*").alias("size")
        self.groups = save(summaries.groupBy(*checksum_cols).agg(min_doc_id, size))
        representative = when(col("n_shingles") > 0, col("representative")).otherwise(
            col("doc_id")
        )
        self.members = save(
            salted_join(summaries, self.groups, checksum_cols, "doc_id").withColumn(
                "representative", representative
            )
        )

        distinct_df = self.members.where("doc_id = representative")
        shared_counts = count_shared_segments(
            texts,
            summaries.agg(F.sum("n_shingles")).first()[0] or 0,
            width,
            self.threshold,
        )
        band_assignments = distinct_df.select("doc_id", inline("stays")).join(
            shared_counts, "stay"
        )
        candidate_ids = save(
            band_assignments.where("n_shared > spare").select("doc_id").distinct()
        )
        self.sets = save(
            _build_shingles_df(
                texts.join(
                    broadcast_if_small(candidate_ids, candidate_ids.count()), "doc_id"
                ),
                width,
            )
        )
        self.cells = save(build_candidate_cells(self.sets, self.threshold, save))

    def count_links(self, links: DataFrame) -> DataFrame:
        """Return the members with ``n_links``, the number of other documents with an identical or matching set."""
        directed_edges = links.select("smaller_id", "larger_id").union(
            links.select("larger_id", "smaller_id")
        )
        neighbour_sizes = self.groups.select(
            col("representative").alias("partner"), "size"
        )
        grouped_neighbours = (
            directed_edges.toDF("representative", "partner")
            .join(neighbour_sizes, "partner")
            .groupBy("representative")
        )
        totals = self.save(
            grouped_neighbours.agg(F.sum("size").alias("others")).join(
                self.groups, "representative"
            )
        )
        n_duplicates = when(col("n_shingles") > 0, col("size") - 1).otherwise(0)
        members = self.members.select(
            "doc_id", "n_shingles", "representative", n_duplicates.alias("copies")
        )
        n_links = col("copies") + coalesce("others", lit(0))
        members_with_totals = salted_join(
            members, totals, ["representative"], "doc_id", "left"
        )
        return members_with_totals.select(
            "doc_id", "n_shingles", "representative", n_links.alias("n_links")
        )

    def compare_with_leaders(self) -> DataFrame:
        """Return the cells with each member's ``n_shingles`` and ``near``, true for the leader and its matches."""
        sizes = self.cells.groupBy("leader").agg(count("*").alias("size"))
        leaders = self.save(sizes.join(self.sets.toDF("leader", "theirs"), "leader"))
        pairs = salted_join(self.cells, leaders, ["leader"], "doc_id").join(
            self.sets, "doc_id"
        )
        overlap = F.size(array_intersect("shingles", "theirs")).cast("long")
        n_shingles = F.size("shingles").cast("long")
        is_match = _linked(overlap, n_shingles + F.size("theirs"), self.threshold)
        return pairs.select(
            *self.cells.columns, n_shingles.alias("n_shingles"), is_match.alias("near")
        )

    def verify(
        self,
        probe_df: DataFrame,
        indexed_df: DataFrame,
        build_output: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Compare probe and indexed blocks per ``leader`` and ``part``, calling ``build_output`` once per tile."""
        cell_keys = ["leader", "part"]
        threshold = self.threshold
        side = col("side")
        member_cols = [*cell_keys, "doc_id", "n_shingles"]
        candidates = probe_df.select(*member_cols, lit(0).alias("side")).union(
            indexed_df.select(*member_cols, lit(1))
        )
        block_fraction = greatest(
            col("n_shingles") / SHINGLES_PER_BLOCK, lit(1 / DOCS_PER_BLOCK)
        )
        n_blocks = array(
            *(
                ceil(F.sum(when(side == side_id, least(block_fraction, lit(1)))))
                for side_id in (0, 1)
            )
        )
        block_counts = candidates.groupBy(*cell_keys).agg(
            n_blocks.alias("n_blocks"), count("*").alias("size")
        )
        block_counts = self.save(
            block_counts.where("n_blocks[0] > 0 AND n_blocks[1] > 0")
        )

        block = pmod(xxhash64("doc_id"), col("n_blocks")[side])
        assignments = salted_join(candidates, block_counts, cell_keys, "doc_id").join(
            self.sets, "doc_id"
        )
        assignments = assignments.withColumn(
            "other", explode_range(col("n_blocks")[1 - side])
        )
        tile_row, tile_column = (
            when(side == side_id, block).otherwise(col("other")) for side_id in (0, 1)
        )
        tiles = assignments.select(
            *cell_keys,
            tile_row.alias("row"),
            tile_column.alias("column"),
            "side",
            "doc_id",
            "shingles",
        )

        def compare_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            sets = RaggedArray.from_arrow(tile["shingles"])
            left, right = (
                np.flatnonzero(tile["side"].to_numpy() == side_id) for side_id in (0, 1)
            )
            overlap = intersection_sizes(sets.take(left), sets.take(right))
            size_sum = sets.lengths[left, None] + sets.lengths[right]
            matches = np.nonzero(
                _linked(overlap, size_sum, threshold) & (ids[left, None] != ids[right])
            )
            similarity = overlap[matches] / (size_sum[matches] - overlap[matches])
            return pa.table(
                build_output(ids[left[matches[0]]], ids[right[matches[1]]], similarity)
            )

        return tiles.groupBy(*cell_keys, "row", "column").applyInArrow(
            compare_tile, schema
        )


def _mark_largest_stars(cells: DataFrame, save: MaterializeFn) -> DataFrame:
    """Add a ``settled`` flag for each cell's largest star: the largest group of members linked to the same hub.

    Each member has up to two candidate hubs: the cell's leader, and the smallest id among all leaders it matches. The
    second covers cells of near duplicates whose leader happens to be an unrelated document.
    """
    matched_leader = when(col("near"), col("leader"))
    cells_with_hubs = cells.withColumn(
        "hubs",
        array_distinct(
            array(
                matched_leader, F.min(matched_leader).over(Window.partitionBy("doc_id"))
            )
        ),
    )
    star_sizes = (
        cells_with_hubs.select("leader", explode("hubs").alias("hub"))
        .groupBy("leader", "hub")
        .count()
    )
    top_hub = max_by("hub", when(col("hub").isNotNull(), col("count")))
    largest_stars = save(
        star_sizes.groupBy("leader").agg(
            top_hub.alias("hub"), F.sum("count").alias("size")
        )
    )
    in_largest_star = coalesce(array_contains("hubs", col("hub")), lit(False))
    return salted_join(cells_with_hubs, largest_stars, ["leader"], "doc_id").select(
        *cells.columns, in_largest_star.alias("settled")
    )


def _linked(overlap, size_sum, threshold: Fraction):
    """Check whether Jaccard similarity meets the threshold, using integer arithmetic on Columns or NumPy arrays."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _summarize_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, two checksums and, per band, the largest shared-segment count that rules out a match."""

    def summarize_batch(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], width)
        band_assignments = BandAssignments.of(sets.lengths, threshold)
        pruning_bounds = band_assignments.n_segments - band_assignments.reach - 1
        band_structs = pa.StructArray.from_arrays(
            [band_assignment_ids(sets, band_assignments), pruning_bounds],
            ["stay", "spare"],
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "sum_a": sets.sums().view(np.int64),
            "sum_b": RaggedArray(mix64(sets.values), sets.offsets)
            .sums()
            .view(np.int64),
            "stays": RaggedArray(
                band_structs,
                lengths_to_offsets(
                    np.bincount(band_assignments.row, minlength=len(batch))
                ),
            ).to_arrow(),
        }

    return map_slices(texts, "text", summarize_batch, _SUMMARY_SCHEMA)


def _build_shingles_df(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        values, offsets = compute_shingle_sets(batch["text"], width)
        return {
            "doc_id": batch["doc_id"],
            "shingles": RaggedArray(values.view(np.int64), offsets).to_arrow(),
        }

    return map_slices(texts, "text", shingle_batch, "doc_id long, shingles array<long>")
