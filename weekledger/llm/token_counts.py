"""Count SentencePiece tokens by dynamic programming over a trie of pre-tokens.

Each task inserts the distinct pre-tokens of its batch into a trie. The unigram forward score and token count of a
prefix are computed once at its node, no matter how many pre-tokens share it. A text's count is the sum of the counts
at the terminal nodes of its pre-tokens. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekledger.llm.arrays import RaggedArray
from weekledger.llm.frames import valid_utf8_text
from weekledger.llm.merges import NO_PIECE, make_cached_adjacency_check
from weekledger.llm.sentence_pieces import encode_words
from weekledger.llm.texts import BATCH_BYTES, code_points, sliced_udf
from weekledger.llm.vocabulary import (
    Vocabulary,
    pretokenize_with_prefix_space,
    utf8_lengths,
)

MAX_TRIE_DEPTH = 4096

_NUM_CODE_POINTS = 0x110000
_NO_MATCH, _ROOT = 0, 1


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of ids that ``sentence_pieces.encode`` returns for the whole text.

    All rows are preserved, and null or empty texts count as zero. Pre-tokens over ``MAX_TRIE_DEPTH`` characters, such as
    encoded files, would form long unshared branches, so they use the encoder's lattice to get the same count faster.
    """
    trie = _PieceTrie.of(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pretokens = pretokenize_with_prefix_space(texts)
        words = code_points(pretokens.distinct)
        short_idx = np.flatnonzero(words.lengths <= MAX_TRIE_DEPTH)
        long_idx = np.flatnonzero(words.lengths > MAX_TRIE_DEPTH)
        counts = np.zeros(len(pretokens.distinct), dtype=np.int64)
        counts[short_idx] = _count_tokens_per_word(
            words.take(short_idx), trie, vocabulary
        )
        counts[long_idx] = encode_words(words.take(long_idx), vocabulary).lengths
        return pa.array(pretokens.totals(counts))

    return docs.withColumn(
        "n_tokens",
        sliced_udf(count_batch_tokens, "long", BATCH_BYTES)(valid_utf8_text()),
    )


class _TrieLevel(NamedTuple):
    """One trie level: each node's parent and code point, plus the words ending at this depth and their terminal nodes."""

    parents: np.ndarray
    points: np.ndarray
    words: np.ndarray
    terminals: np.ndarray


def _iter_trie_levels(words: RaggedArray) -> Iterator[_TrieLevel]:
    lengths = words.lengths
    active = np.flatnonzero(lengths)
    nodes, depth = np.zeros_like(active), 0
    while len(active):
        edges, nodes = np.unique(
            nodes * _NUM_CODE_POINTS + words.values[words.offsets[active] + depth],
            return_inverse=True,
        )
        depth += 1
        is_terminal = lengths[active] == depth
        yield _TrieLevel(
            *np.divmod(edges, _NUM_CODE_POINTS), active[is_terminal], nodes[is_terminal]
        )
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]


class _PieceTrie(NamedTuple):
    """A trie of vocabulary pieces. Stores each state's incoming edge, in sorted order, and the piece it matches."""

    edges: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _PieceTrie:
        edges = [np.array([-2, -1])]
        pieces = [np.full(2, NO_PIECE)]
        first_parent, n_parents = _ROOT, 1
        for level in _iter_trie_levels(vocabulary.pieces):
            edges.append(
                (first_parent + level.parents) * _NUM_CODE_POINTS + level.points
            )
            pieces.append(np.full(len(level.points), NO_PIECE))
            pieces[-1][level.terminals] = level.words
            first_parent = first_parent + n_parents
            n_parents = len(level.points)
        return cls(np.concatenate(edges), np.concatenate(pieces, dtype=np.int32))

    def advance(self, states: np.ndarray, codepoints: np.ndarray) -> None:
        """Advance each row of ``states`` in place by that row's code point."""
        rows, columns = np.nonzero(states)
        edge_keys = (
            states[rows, columns].astype(np.int64) * _NUM_CODE_POINTS + codepoints[rows]
        )
        next_states = np.searchsorted(self.edges, edge_keys)
        states[rows, columns] = np.where(
            self.edges.take(next_states, mode="clip") == edge_keys,
            next_states,
            _NO_MATCH,
        )


def _count_tokens_per_word(
    words: RaggedArray, trie: _PieceTrie, vocabulary: Vocabulary
) -> np.ndarray:
    """Count the tokens in each word, one trie level at a time.

    Each node has one column per ancestor at which its last piece could start. The tables hold the vocabulary trie state
    for the characters since that ancestor, and the ancestor's forward score, token count and last piece.
    """
    max_piece_len = vocabulary.longest
    unknown_score = vocabulary.unknown_score
    can_follow = make_cached_adjacency_check(vocabulary.merges)
    result = np.zeros(len(words.lengths), dtype=np.int64)
    tables = [
        np.array([[initial]])
        for initial in (np.int32(_ROOT), 0.0, np.int32(0), np.int32(NO_PIECE))
    ]
    for level in _iter_trie_levels(words):
        states, scores, counts, prev_pieces = tables = [
            table[level.parents, -max_piece_len:] for table in tables
        ]
        trie.advance(states, level.points)
        pieces = trie.pieces[states]
        is_valid = pieces != NO_PIECE
        is_valid[is_valid.copy()] = can_follow(prev_pieces[is_valid], pieces[is_valid])
        path_scores = np.where(is_valid, vocabulary.scores[pieces], -np.inf)
        path_scores[pieces[:, -1] == NO_PIECE, -1] = unknown_score
        path_scores += scores
        best_idx = np.arange(len(path_scores)), path_scores.argmax(axis=1)
        node_counts = counts[best_idx] + 1
        is_byte_fallback = pieces[best_idx] == NO_PIECE
        node_counts[is_byte_fallback] += (
            utf8_lengths(level.points[is_byte_fallback]) - 1
        )
        result[level.words] = node_counts[level.terminals]
        new_columns = (
            np.full_like(node_counts, _ROOT),
            path_scores[best_idx],
            node_counts,
            pieces[best_idx],
        )
        tables = [np.column_stack(pair) for pair in zip(tables, new_columns)]
    return result
