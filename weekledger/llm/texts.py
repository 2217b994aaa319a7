"""Helpers for processing Arrow text batches in Spark tasks as bytes, words and distinct pre-tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from weekledger.llm.arrays import (
    RaggedArray,
    bounded_slices,
    to_contiguous_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_HASH_BASE = 0xD1342543DE82EF95
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the user has configured a size.

    A batch and its result are copied several times, off-heap and in the worker, so the default size costs hundreds of
    megabytes per task.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(BATCH_BYTES))


def _iter_slices(column: pa.Array, limit: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return bounded_slices(length_func(column).fill_null(0).to_numpy(), limit)


def sliced_udf(
    func: Callable[..., pa.Array], result_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on row slices holding about ``limit`` bytes of the first column.

    The UDF is marked nondeterministic only to stop the optimizer from inlining it into filters and evaluating it twice.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = list(_iter_slices(columns[0], limit)) or [slice(0, 0)]
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, result_type).asNondeterministic()


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over row slices holding about ``limit`` bytes or items of ``column`` and return its output columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch[column], limit):
                yield pa.record_batch(func(batch[row_slice]))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = to_contiguous_array(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the code points of each text. The input must be valid UTF-8."""
    data = text_bytes(texts)
    codepoints = np.frombuffer(
        data.values.tobytes().decode().encode("utf-32-le"), np.int32
    )
    return RaggedArray(
        codepoints, lengths_to_offsets(data.values & 0xC0 != 0x80)[data.offsets]
    )


class Words:
    """The words in a batch of texts, split on ASCII whitespace, each with a 64-bit hash.

    ``starts`` and ``ends`` are byte offsets into ``data``. Text ``i`` spans words ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self.data = text_bytes(texts)
        data, text_offsets = self.data
        in_word = np.zeros(len(data) + 2, dtype=bool)
        in_word[1:-1] = (data != _SPACE) & (data - np.uint8(9) > 4)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word[1:] > continues_word)
        self.ends = np.flatnonzero(in_word[:-1] > continues_word)
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        if fold_case:
            data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        self.hashes = _hash_byte_ranges(data, self.starts, self.ends - self.starts)

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range of words in constant time, using the prefix sums of a polynomial rolling hash."""

        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.hashes), base, dtype=np.uint64))

        prefix_sums = np.cumulative_sum(
            self.hashes * powers(_HASH_BASE), include_initial=True
        )
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts])
            * powers(pow(_HASH_BASE, -1, 1 << 64))[starts]
        )


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_idx] - 1) // 8
    range_idx = np.repeat(long_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    chunks = (
        uint64_view[starts[range_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - chunk_offsets, 8)]
    )
    hashes[long_idx] += RaggedArray(
        mix64(chunks ^ mix64(chunk_offsets)), lengths_to_offsets(n_extra_chunks)
    ).sums()
    return mix64(hashes)


def pretoken_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces known to follow non-whitespace. No token crosses the boundary before such a space."""
    is_start = np.zeros(len(data) + 1, dtype=bool)
    is_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] > _SPACE)
    after_multibyte = np.flatnonzero(is_start[1:] & (data >= 0x80)) + 1
    is_start[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_start


class Pretokens(NamedTuple):
    """Texts split before spaces and dictionary-encoded: the distinct pre-tokens and each text's sequence of indices."""

    distinct: pa.Array
    numbers: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Pretokens:
        data, text_offsets = text_bytes(texts)
        is_start = pretoken_starts(data)
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        encoded = RaggedArray(data, boundaries).to_binary().dictionary_encode()
        return cls(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
            ),
        )

    @classmethod
    def joined(cls, batches: Sequence[Pretokens]) -> Pretokens:
        """Concatenate batches in order, merging their dictionaries."""
        merged = pa.concat_arrays(
            [batch.distinct for batch in batches]
        ).dictionary_encode()
        index_maps = np.split(
            merged.indices.to_numpy(),
            np.cumsum([len(batch.distinct) for batch in batches]),
        )
        indices = np.concatenate(
            [
                index_map[batch.numbers.values]
                for index_map, batch in zip(index_maps, batches)
            ]
        )
        lengths = np.concatenate([batch.numbers.lengths for batch in batches])
        return cls(merged.dictionary, RaggedArray(indices, lengths_to_offsets(lengths)))

    def totals(self, counts: np.ndarray) -> np.ndarray:
        """Return the total count for each text, given the count for each distinct pre-token."""
        return RaggedArray(counts[self.numbers.values], self.numbers.offsets).sums()

    def expand(
        self, tokens: RaggedArray, text_slice: slice = slice(None)
    ) -> RaggedArray:
        """Return the tokens of the selected texts, given the tokens of each distinct pre-token."""
        indices = RaggedArray.from_arrow(self.numbers.to_arrow()[text_slice])
        values, offsets = tokens.take(indices.values)
        return RaggedArray(values, offsets[indices.offsets])
