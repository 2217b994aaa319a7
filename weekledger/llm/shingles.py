"""Shingle sets and their segments for the pigeonhole filter in ``jaccard``.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (VLDB 2015).
Set sizes are grouped into bands, and each band partitions the shingle hash space into its own number of segments.
Two sets are compared in the home band of the smaller one, so the larger one may also be assigned to lower bands.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weekledger.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from weekledger.llm.texts import Words

# The maximum set size in each band. Bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique(np.floor(1.5 ** np.arange(56)).astype(np.int64))
# Use more segments than the pigeonhole principle requires, so that a set can skip high-frequency segments.
_SEGMENT_SLACK_FACTOR = 1.2


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's sorted, distinct ``width``-word shingle hashes. Shorter non-blank texts yield one shingle."""
    words = Words(texts, fold_case=True)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return RaggedArray(
        words.phrase_hashes(starts, starts + np.repeat(widths, counts)),
        lengths_to_offsets(counts),
    ).distinct()


class BandAssignments(NamedTuple):
    """One entry per set and band in which that set could match a similar set.

    ``home`` marks the band that contains the set's own size. ``reach`` is the maximum symmetric difference, in shingles,
    from any similar set in the band. ``reach_down`` is the same bound for similar sets of equal or smaller size.
    """

    row: np.ndarray
    band: np.ndarray
    home: np.ndarray
    n_segments: np.ndarray
    reach: np.ndarray
    reach_down: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, threshold: Fraction) -> BandAssignments:
        numerator, denominator = threshold.as_integer_ratio()
        min_band, home_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [-(-sizes * numerator // denominator), sizes]
        )
        counts = np.where(sizes > 0, home_band - min_band + 1, 0)
        row = np.repeat(np.arange(len(sizes)), counts)
        band = concat_ranges(min_band, counts)
        size = sizes[row]
        upper_bound = _BAND_UPPER_BOUNDS[band]
        capped_size = np.minimum(size, upper_bound)
        return cls(
            row=row,
            band=band,
            home=band == home_band[row],
            n_segments=(
                _SEGMENT_SLACK_FACTOR
                * (upper_bound * (denominator - numerator) // numerator)
            ).astype(np.int64)
            + 3,
            reach=capped_size * (denominator - numerator) // numerator,
            reach_down=(size + capped_size)
            * (denominator - numerator)
            // (denominator + numerator),
        )


class Segments(NamedTuple):
    """One entry per segment of each band assignment. ``stay`` is the assignment index and ``number`` the segment index.

    ``key`` hashes the band, segment index and content. It is additive over the per-shingle ``terms``, so subtracting a
    term gives the key of the segment without that shingle.
    """

    stay: np.ndarray
    number: np.ndarray
    key: np.ndarray
    terms: RaggedArray

    @classmethod
    def of(cls, sets: RaggedArray, assignments: BandAssignments) -> Segments:
        shingles = sets.take(assignments.row)
        offsets = lengths_to_offsets(assignments.n_segments)
        high_bits = (shingles.values >> np.uint64(32)).view(np.int64)
        shingle_segments = (
            high_bits * np.repeat(assignments.n_segments, shingles.lengths) >> 32
        )
        sizes = np.bincount(
            shingle_segments + np.repeat(offsets[:-1], shingles.lengths),
            minlength=offsets[-1],
        )
        # Each set's hashes are sorted, so the hashes in a segment are contiguous.
        terms = RaggedArray(mix64(shingles.values), lengths_to_offsets(sizes))
        assignment_idx = np.repeat(
            np.arange(len(assignments.row)), assignments.n_segments
        )
        segment_idx = np.arange(offsets[-1]) - offsets[assignment_idx]
        return cls(
            assignment_idx,
            segment_idx,
            terms.sums()
            + mix64((assignments.band[assignment_idx] << 32) + segment_idx),
            terms,
        )
