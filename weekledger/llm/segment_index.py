"""Candidate generation for the Jaccard join, using an inverted index of segments and their one-deletion neighbourhoods.

If two sets differ in at most h shingles, their per-segment differences sum to at most h. A set can probe each segment
in two steps: step 1 finds sets with an identical segment, and step 2 finds those with one shingle added or removed. Any
set not found by h + 1 probe steps differs by more than h. Each set uses the h + 1 steps with the shortest posting
lists.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    lit,
    when,
)

from weekledger.llm.arrays import RaggedArray, mix64, run_offsets, run_start_mask
from weekledger.llm.frames import MaterializeFn, salted_join
from weekledger.llm.shingles import Segments, BandAssignments, compute_shingle_sets
from weekledger.llm.texts import map_slices, text_bytes
from weekledger.operators.skew import get_shuffle_partitions

_SHINGLES_PER_BUCKET = 2_000_000
_SHINGLES_PER_SLICE = 100_000
_POSTING_DTYPE = np.dtype([("key", "<u4"), ("stay", "<i8")])
_INDEX_ENTRY_SCHEMA = "doc_id long, band int, segment int, home boolean, skips int, whole boolean, key long"


def band_assignment_ids(sets: RaggedArray, assignments: BandAssignments) -> np.ndarray:
    """Return an id for each band assignment. Identical sets get the same id within a band."""
    return mix64(
        sets.sums()[assignments.row] + assignments.band.astype(np.uint64)
    ).view(np.int64)


def count_shared_segments(
    texts: DataFrame, n_shingles: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``n_shared`` per band assignment (``stay``): an upper bound on the segments it shares with different sets.

    Most sets have more than h unique segments. Their cheapest probes cost nothing and return no candidates, so they
    need no deletion neighbourhoods and can be left out of the full index. Postings are packed by bucket for the
    shuffle, with truncated keys; key collisions can only increase a count.
    """
    n_buckets = max(
        4 * get_shuffle_partitions(texts), n_shingles // _SHINGLES_PER_BUCKET
    )

    def build_postings(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], width)
        sets = sets.take(np.unique(sets.sums(), return_index=True)[1])
        assignments = BandAssignments.of(sets.lengths, threshold)
        segments = Segments.of(sets, assignments)
        order = np.argsort(segments.key)
        keys = segments.key[order]
        assignment_ids = band_assignment_ids(sets, assignments)[segments.stay[order]]
        # Salt repeated keys to spread hot ones. Keep one unsalted posting per key to match other batches.
        is_first = run_start_mask(keys)
        is_repeated = ~(is_first & np.roll(is_first, -1))
        salted_keys = mix64(keys[is_repeated] + keys.sum())
        keys = np.concatenate([keys[is_first], salted_keys])
        assignment_ids = np.concatenate(
            [
                np.where(is_repeated, 0, assignment_ids)[is_first],
                assignment_ids[is_repeated],
            ]
        )
        buckets = (
            (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        ).view(np.int64)
        order = np.argsort(buckets, kind="stable")
        postings = np.empty(len(keys), _POSTING_DTYPE)
        postings["key"], postings["stay"] = keys[order], assignment_ids[order]
        bounds = run_offsets(buckets[order])
        return {
            "bucket": buckets[order[bounds[:-1]]],
            "postings": RaggedArray(postings, bounds).to_binary(),
        }

    def find_shared_postings(group: pa.Table) -> pa.Table:
        postings = text_bytes(group["postings"]).values.view(_POSTING_DTYPE)
        postings = _filter_repeated_keys(postings[np.argsort(postings["key"])])
        postings = postings[np.lexsort((postings["stay"], postings["key"]))]
        postings = _filter_repeated_keys(
            postings[run_start_mask(postings["key"], postings["stay"])]
        )
        return pa.table({"stay": postings["stay"].copy()})

    # Salts depend on the rows in a batch, so sort first to make task retries produce identical shuffle output.
    sorted_texts = texts.sortWithinPartitions("doc_id").select("text")
    buckets = map_slices(
        sorted_texts, "text", build_postings, "bucket long, postings binary"
    ).groupBy("bucket")
    return (
        buckets.applyInArrow(find_shared_postings, "stay long")
        .groupBy("stay")
        .agg(count("*").alias("n_shared"))
    )


def build_candidate_cells(
    sets: DataFrame, threshold: Fraction, materialize_fn: MaterializeFn
) -> DataFrame:
    """Group materialized rows of ``doc_id`` and ``shingles`` into candidate cells.

    Returns ``leader``, ``doc_id``, ``probes`` and ``listed``. Posting lists with the same smallest document id (the
    leader) form one cell. Any two similar sets share a cell in which one probes a posting list that contains the other.
    Candidate pairs are never enumerated.
    """
    entries = _build_index_entries(sets, threshold)
    is_home, is_whole = col("home"), col("whole")
    key_stats = entries.groupBy("key").agg(
        count("*").alias("size"),
        count_if(is_home & is_whole).alias("n_whole"),
        count_if(is_home & ~is_whole).alias("n_reduced"),
        F.min(when(is_home, col("doc_id"))).alias("leader"),
        bool_or(is_whole).alias("has_whole"),
    )
    key_stats = materialize_fn(
        key_stats.where("size > 1 AND has_whole AND leader IS NOT NULL").drop(
            "has_whole"
        )
    )
    matches = materialize_fn(salted_join(entries, key_stats, ["key"], "doc_id"))
    probes = materialize_fn(_select_cheapest_probes(matches))
    probed_keys = materialize_fn(probes.select("key", "whole", "size").distinct())
    postings = matches.where(is_home).select("key", "whole", "leader", "doc_id")
    probed_postings = salted_join(postings, probed_keys, ["key", "whole"], "doc_id")
    roles = probes.select("leader", "doc_id", lit(True).alias("probes")).union(
        probed_postings.select("leader", "doc_id", lit(False))
    )
    return roles.groupBy("leader", "doc_id").agg(
        bool_or("probes").alias("probes"), bool_or(~col("probes")).alias("listed")
    )


def _filter_repeated_keys(postings: np.ndarray) -> np.ndarray:
    is_first = run_start_mask(postings["key"])
    return postings[~(is_first & np.roll(is_first, -1))]


def _build_index_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an index entry for each full segment and each of its one-deletion variants.

    ``skips`` is the number of probe steps that the band assignment can skip.
    """

    def build_entries(batch: pa.RecordBatch) -> dict:
        values, offsets = RaggedArray.from_arrow(batch["shingles"])
        assignments = BandAssignments.of(np.diff(offsets), threshold)
        segments = Segments.of(
            RaggedArray(values.view(np.uint64), offsets), assignments
        )
        deletion_segment_idx = segments.terms.rows
        segment_idx = np.concatenate(
            [np.arange(len(segments.key)), deletion_segment_idx]
        )
        assignment_idx = segments.stay[segment_idx]
        return {
            "doc_id": batch["doc_id"].take(assignments.row[assignment_idx]),
            "band": assignments.band.astype(np.int32)[assignment_idx],
            "segment": segments.number.astype(np.int32)[segment_idx],
            "home": assignments.home[assignment_idx],
            "skips": (2 * assignments.n_segments - assignments.reach_down - 1).astype(
                np.int32
            )[assignment_idx],
            "whole": np.arange(len(segment_idx)) < len(segments.key),
            "key": np.concatenate(
                [
                    segments.key,
                    segments.key[deletion_segment_idx] - segments.terms.values,
                ]
            ).view(np.int64),
        }

    return map_slices(
        sets, "shingles", build_entries, _INDEX_ENTRY_SCHEMA, _SHINGLES_PER_SLICE
    )


def _select_cheapest_probes(matches: DataFrame) -> DataFrame:
    """Select the posting lists (by ``key`` and ``whole``) each band assignment probes, skipping its costliest steps.

    Step 2 is ranked as at least as costly as step 1 of the same segment, so it is never selected without step 1.
    """
    is_whole, step = col("whole"), col("step")
    steps = matches.withColumn(
        "step", explode(when(is_whole, lit([1, 2])).otherwise(lit([2])))
    )
    n_candidates = (
        when(step == 1, col("n_whole") - col("home").cast("long"))
        .when(is_whole, col("n_reduced"))
        .otherwise(col("n_whole"))
    )
    probes = steps.withColumns(
        {"found": n_candidates, "whole": (step == 1) | ~is_whole}
    ).where("found > 0")
    segment_window = Window.partitionBy("doc_id", "band", "segment")
    step1_cost, step2_cost = (
        F.sum(when(step == number, col("found")).otherwise(0)).over(segment_window)
        for number in (1, 2)
    )
    probe_costs = probes.repartition("doc_id", "band").withColumns(
        {"first": step1_cost, "second": step2_cost}
    )
    # A step 2 with no candidates has no row, so the step 1 row is ranked as both. Step 2 is skipped just before step 1.
    steps_to_rank = when(col("second") == 0, lit([1, 2])).otherwise(array(step))
    probe_costs = probe_costs.withColumn("rank_as", explode(steps_to_rank))
    cost = when(col("rank_as") == 1, col("first")).otherwise(
        greatest("first", "second")
    )
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        cost.desc(), desc("rank_as"), "segment"
    )
    selected = probe_costs.withColumn(
        "rank", dense_rank().over(cost_desc_window)
    ).where("rank > skips AND rank_as = step")
    return selected.select("doc_id", "key", "whole", "leader", "size")
