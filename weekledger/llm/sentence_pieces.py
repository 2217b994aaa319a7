"""SentencePiece encoding (by suffix-array matching) and decoding.

Each task concatenates the distinct pre-tokens of its batch and builds a suffix array. A binary search finds the range
of occurrences of each vocabulary piece. The occurrences form the edges of a lattice, which are sorted by position and
relaxed to find the best path. No shuffle is needed.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from weekledger.llm.arrays import (
    RaggedArray,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from weekledger.llm.frames import valid_utf8_text
from weekledger.llm.merges import NO_PIECE, make_cached_adjacency_check
from weekledger.llm.texts import BATCH_BYTES, code_points, sliced_udf, text_bytes
from weekledger.llm.vocabulary import (
    Vocabulary,
    pretokenize_with_prefix_space,
    utf8_lengths,
)

_CHARACTERS_PER_INDEX = 1 << 19
_IDS_PER_SLICE = 1 << 18
_SMALL_BATCH_WORDS = 4


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``piece_ids``: the SentencePiece token ids of each full text.

    Out-of-vocabulary characters and literal U+2581 use byte fallback, so ``decode`` restores every text exactly. An
    empty text gives an empty array and a null text gives null. Every input row is returned.
    """

    def encode_texts(texts: pa.Array) -> pa.Array:
        pretokens = pretokenize_with_prefix_space(texts)
        return pretokens.expand(
            encode_words(code_points(pretokens.distinct), vocabulary)
        ).to_arrow(texts.is_null())

    return docs.withColumn(
        "piece_ids",
        sliced_udf(encode_texts, "array<int>", BATCH_BYTES)(valid_utf8_text()),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``: the text decoded from ``piece_ids``, or null if the array is null.

    Control ids produce no text. Null ids, out-of-vocabulary ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocab_size = len(vocabulary.spellings)
    piece_bytes = pa.concat_arrays(
        [vocabulary.spellings, pa.array(["�".encode()], pa.large_binary())]
    )

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(vocab_size).to_numpy()
        data, piece_offsets = text_bytes(
            piece_bytes.take(np.where((ids < 0) | (ids > vocab_size), vocab_size, ids))
        )
        text_offsets = piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            text.decode(errors="replace").removeprefix(" ")
            for text in RaggedArray(data, text_offsets).to_binary().tolist()
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    return df.withColumn(
        "decoded", sliced_udf(decode_lists, "string", _IDS_PER_SLICE)("piece_ids")
    )


def encode_words(words: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    """Encode non-empty words from code points to piece ids, in chunks that bound the size of each suffix array."""
    word_lists = words.to_arrow()
    chunks = (
        RaggedArray.from_arrow(word_lists[chunk_slice])
        for chunk_slice in bounded_slices(words.lengths, _CHARACTERS_PER_INDEX)
    )
    encoded_chunks = [
        _find_best_paths(chunk, vocabulary).to_arrow() for chunk in chunks
    ]
    return RaggedArray.from_arrow(
        pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
    )


def _find_best_paths(words: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    # Shift code points up by one to reserve zero as a word terminator that no piece matches.
    text = np.insert(words.values + 1, words.offsets[1:], 0)
    bounds = words.offsets + np.arange(len(words.offsets))
    depth = concat_ranges(np.zeros_like(words.lengths), words.lengths + 1).astype(
        np.min_scalar_type(words.lengths.max())
    )

    # Append a sentinel entry, indexed by NO_PIECE, for any single out-of-vocabulary character.
    lengths = np.append(vocabulary.pieces.lengths, 1).astype(np.int32)
    starts, pieces = _find_piece_matches(text, vocabulary)
    is_unknown = text != 0
    is_unknown[starts[lengths[pieces] == 1]] = False
    starts = np.concatenate([starts, np.flatnonzero(is_unknown)], dtype=np.int32)
    pieces = np.concatenate(
        [pieces, np.full(is_unknown.sum(), NO_PIECE)], dtype=np.int32
    )

    order = np.argsort(depth[starts], kind="stable")
    last_piece = _relax_edges(starts[order], pieces[order], depth, lengths, vocabulary)

    on_best_path = np.zeros(len(text), dtype=bool)
    ends = bounds[1:] - 1
    while len(ends := ends[depth[ends] > 0]):
        on_best_path[ends] = True
        ends = ends - lengths[last_piece[ends]]

    ends = np.flatnonzero(on_best_path)
    is_fallback = last_piece[ends] == NO_PIECE
    fallback_code_points = text[ends[is_fallback] - 1] - 1
    counts = np.ones(len(ends), dtype=np.int64)
    counts[is_fallback] = utf8_lengths(fallback_code_points)
    ids = np.repeat(vocabulary.ids.take(last_piece[ends], mode="clip"), counts)
    fallback_bytes = np.frombuffer(
        fallback_code_points.astype("<i4").tobytes().decode("utf-32-le").encode(),
        np.uint8,
    )
    ids[np.repeat(is_fallback, counts)] = vocabulary.byte_ids[fallback_bytes]
    return RaggedArray(ids, lengths_to_offsets(counts)[np.searchsorted(ends, bounds)])


def _relax_edges(
    starts: np.ndarray,
    pieces: np.ndarray,
    depth: np.ndarray,
    lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Return the last piece on the best path to each position. Edges must be sorted by depth (offset within the word).

    Edges at the same depth have distinct end positions, so they are relaxed in one vectorized step. Once only a few
    long words are left, the remaining edges are relaxed one at a time.
    """
    scores = np.append(vocabulary.scores, vocabulary.unknown_score)
    best_scores = np.where(depth == 0, 0.0, -np.inf)
    last_piece = np.full(len(depth), NO_PIECE, dtype=np.int32)
    can_follow = make_cached_adjacency_check(vocabulary.merges)
    depth_offsets = lengths_to_offsets(
        np.bincount(depth[starts])[
            : np.count_nonzero(np.bincount(depth) > _SMALL_BATCH_WORDS)
        ]
    ).tolist()
    for low, high in pairwise(depth_offsets):
        start, piece = starts[low:high], pieces[low:high]
        end = start + lengths[piece]
        score = best_scores[start] + scores[piece]
        improved = (score > best_scores[end]) & can_follow(last_piece[start], piece)
        best_scores[end[improved]], last_piece[end[improved]] = (
            score[improved],
            piece[improved],
        )

    can_follow_scalar = cache(
        lambda left, right: can_follow(np.array([left]), np.array([right]))[0]
    )
    best_scores, last_piece_view, lengths, scores = map(
        memoryview, (best_scores, last_piece, lengths, scores)
    )
    for start, piece in zip(
        starts[depth_offsets[-1] :].data, pieces[depth_offsets[-1] :].data
    ):
        end = start + lengths[piece]
        score = best_scores[start] + scores[piece]
        if score > best_scores[end] and can_follow_scalar(
            last_piece_view[start], piece
        ):
            best_scores[end], last_piece_view[end] = score, piece
    return last_piece


def _build_suffix_array(text: np.ndarray, min_prefix_length: int) -> np.ndarray:
    """Sort suffix positions by at least their first ``min_prefix_length`` symbols, using prefix doubling."""
    keys = np.cumsum(np.bincount(text) > 0)[text] - 1
    prefix_length = 1
    while prefix_length < min_prefix_length:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
        next_keys = keys[prefix_length:]
        keys = keys * (keys.max() + 1)
        keys[: len(next_keys)] += next_keys
        prefix_length *= 2
    return np.argsort(keys).astype(np.int32)


def _find_piece_matches(
    text: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and piece index of every match, binary searching all pieces at once, symbol by symbol."""
    suffixes = _build_suffix_array(text, vocabulary.longest)

    def find_lower_bound(
        symbols: np.ndarray, low: np.ndarray, high: np.ndarray, offset: int
    ) -> np.ndarray:
        while (searching := low < high).any():
            mid = (low + high) // 2
            below = searching & (
                text.take(suffixes.take(mid, mode="clip") + offset, mode="clip")
                < symbols
            )
            low = np.where(below, mid + 1, low)
            high = np.where(below, high, mid)
        return low

    lengths = vocabulary.pieces.lengths
    low = np.zeros_like(lengths)
    high = np.full_like(lengths, len(text))
    for offset in range(vocabulary.longest):
        active = np.flatnonzero((lengths > offset) & (low < high))
        symbols = (
            vocabulary.pieces.values[vocabulary.pieces.offsets[active] + offset] + 1
        )
        low[active] = find_lower_bound(symbols, low[active], high[active], offset)
        high[active] = find_lower_bound(symbols + 1, low[active], high[active], offset)
    return suffixes[concat_ranges(low, high - low)], np.repeat(
        np.arange(len(lengths), dtype=np.int32), high - low
    )
