"""Adjacency checks for the pieces of a BPE vocabulary.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own
text. A lattice search restricted to such pairs therefore has exactly one path, which matches the tokenizer's output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from weekledger.llm.arrays import mix64

NO_PIECE = -1

_CACHE_BITS = 20


class BpeMerges(NamedTuple):
    """The merge stages that build each piece from its characters, and a lookup table of mergeable pairs.

    The stages of piece ``i`` start at ``first_stage[i]``, which is negative if BPE never produces the piece. Each stage
    stores its first and last part and the score of the next merge. ``pairs`` holds the sorted keys of mergeable pairs.
    """

    first_stage: np.ndarray
    first_part: np.ndarray
    last_part: np.ndarray
    next_score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str], scores: Sequence[float]) -> BpeMerges:
        piece_to_id = {piece: idx for idx, piece in enumerate(pieces)}
        piece_to_score = dict(zip(pieces, scores))
        first_stage, stages, pair_to_score = [], [], {}
        for piece in pieces:
            stage_offset, parts = len(stages), list(piece)
            while True:
                merge_scores = [
                    piece_to_score.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-math.inf)
                stages.append(
                    (piece_to_id[parts[0]], piece_to_id[parts[-1]], best_score)
                )
                if best_score == -math.inf:
                    break
                idx = merge_scores.index(best_score)
                pair_to_score[
                    piece_to_id[parts[idx]] * len(pieces) + piece_to_id[parts[idx + 1]]
                ] = best_score
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            first_stage.append(stage_offset if len(parts) == 1 else -1)
        return cls(
            np.array(first_stage),
            *map(np.array, zip(*stages)),
            *map(np.array, zip(*sorted(pair_to_score.items()))),
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces without merging across their boundary. Ties merge leftmost first."""
        result = (right == NO_PIECE) | (self.first_stage[right] >= 0)
        rows = np.flatnonzero(result & (left != NO_PIECE) & (right != NO_PIECE))
        left_stage = self.first_stage[left[rows]]
        right_stage = self.first_stage[right[rows]]
        while len(rows):
            pair_keys = (
                self.last_part[left_stage] * len(self.first_stage)
                + self.first_part[right_stage]
            )
            pair_idx = np.minimum(
                np.searchsorted(self.pairs, pair_keys), len(self.pairs) - 1
            )
            boundary_score = np.where(
                self.pairs[pair_idx] == pair_keys, self.pair_scores[pair_idx], -np.inf
            )
            left_score = self.next_score[left_stage]
            right_score = self.next_score[right_stage]
            merged = (boundary_score > left_score) & (boundary_score >= right_score)
            result[rows[merged]] = False
            active = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            rows = rows[active]
            left_stage = (left_stage + left_first)[active]
            right_stage = (right_stage + ~left_first)[active]
        return result


def make_cached_adjacency_check(
    merges: BpeMerges | None,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Wrap ``merges.stay_apart`` in a fixed-size cache. If ``merges`` is None, any two pieces may be adjacent."""
    if merges is None:
        return lambda left, right: np.ones(len(left), dtype=bool)
    cache_keys = np.zeros(1 << _CACHE_BITS, dtype=np.int64)
    cache_values = np.zeros(1 << _CACHE_BITS, dtype=bool)

    def check_adjacency(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = (left.astype(np.int64) + 2 << 32) + right
        slots = (mix64(pair_keys) >> np.uint64(64 - _CACHE_BITS)).view(np.int64)
        result = cache_values[slots]
        misses = np.flatnonzero(cache_keys[slots] != pair_keys)
        if len(misses):
            _, unique_idx, inverse_idx = np.unique(
                pair_keys[misses], return_index=True, return_inverse=True
            )
            result[misses] = merges.stay_apart(
                left[misses[unique_idx]], right[misses[unique_idx]]
            )[inverse_idx]
            cache_keys[slots[misses]], cache_values[slots[misses]] = (
                pair_keys[misses],
                result[misses],
            )
        return result

    return check_adjacency
