"""Packing documents into cost-balanced training sequences.

Documents are hash-partitioned by id into pools of bounded size, in one shuffle. Each pool allocates just enough
sequences for its tokens and assigns its documents, longest first, to the lowest-cost sequence with enough capacity.
Padding totals less than one sequence per pool, and the result does not depend on the input partitioning.
"""

from __future__ import annotations

import json
import math
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from tokenizers import Tokenizer

from weekledger.llm.arrays import RaggedArray, bounded_slices, lengths_to_offsets
from weekledger.llm.frames import (
    select_ids_and_texts,
    deduplicate_by_id,
    valid_utf8_text,
)
from weekledger.llm.texts import (
    Pretokens,
    limit_arrow_batch_size,
    pretoken_starts,
    text_bytes,
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, "
    "token_ids binary"
)

_BYTES_PER_ROW = 64
_PRETOKENS_PER_CALL = 2048
_BYTES_PER_CALL = 1 << 16
_TOKENS_PER_BATCH = 1 << 19


class CostModel(NamedTuple):
    """The compute cost of an n-token piece when attention stays within pieces: linear * n + quadratic * n^2.

    The defaults match the ratio in a transformer layer of width d = 1024, which takes 24 d^2 n + 4 d n^2 operations.
    """

    linear: float = 1.0
    quadratic: float = 1 / 6144

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    cost_model: CostModel = CostModel(),
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize full texts with a byte-level BPE, append ``eos_id`` to each, and pack them, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and is placed at ``offset`` in its
    sequence. ``token_ids`` stores them as little-endian uint32 values. A document is split only if it exceeds
    ``capacity`` or the remaining capacity of every sequence. Ties go to the smaller document and sequence id. Sequence
    ids are unique but not consecutive. A null or empty text yields only ``eos_id``. Rows with a null id are dropped,
    the rest are deduplicated by id, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_path)
    )
    texts = select_ids_and_texts(deduplicate_by_id(docs, "doc_id", "text"))
    total_bytes = (
        texts.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW)
        ).first()[0]
        or 1
    )
    pool_id = pmod(xxhash64("doc_id"), lit(math.ceil(total_bytes / pool_bytes)))

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        doc_ids, pretokens = _read_pool(batches)
        pa.default_memory_pool().release_unused()
        tokens = _tokenize(pretokens.distinct, *tokenizer_broadcast.value)
        doc_tokens = pretokens.totals(tokens.lengths) + 1
        pieces = np.array(
            sorted(assign_pieces(doc_tokens.tolist(), capacity, cost_model))
        ).T
        for doc_slice in bounded_slices(doc_tokens, _TOKENS_PER_BATCH):
            piece_start, piece_stop = np.searchsorted(
                pieces[0], [doc_slice.start, doc_slice.stop]
            )
            doc_idx, start, length, sequence_idx, offset = pieces[
                :, piece_start:piece_stop
            ]
            token_ids, doc_offsets = pretokens.expand(tokens, doc_slice)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": (key[0].as_py() << 32) + sequence_idx,
                    "offset": offset,
                    "cost": cost_model.of(length.astype(np.float64)),
                    "token_ids": RaggedArray(
                        np.insert(token_ids, doc_offsets[1:], eos_id),
                        lengths_to_offsets(length),
                    ).to_binary(),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    pools = texts.select(
        pool_id.alias("pool"), "doc_id", valid_utf8_text().alias("text")
    ).groupBy("pool")
    return pools.applyInArrow(pack_pool, PIECE_SCHEMA)


def assign_pieces(
    lengths: list[int], capacity: int, cost_model: CostModel
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset), using the fewest sequences that can hold all tokens.

    Documents are processed longest first, so a sequence that is too full for one waits in a heap, keyed by its used
    capacity, until a shorter one fits.
    """
    doc_heap = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    heapify(doc_heap)
    waiting_heap = [
        (0, sequence_idx, 0.0)
        for sequence_idx in range(math.ceil(sum(lengths) / capacity))
    ]
    eligible_heap = []
    while doc_heap:
        neg_length, doc_idx, start = heappop(doc_heap)
        remaining = -neg_length
        while waiting_heap and waiting_heap[0][0] + remaining <= capacity:
            used, sequence_idx, sequence_cost = heappop(waiting_heap)
            heappush(eligible_heap, (sequence_cost, sequence_idx, used))
        if eligible_heap:
            sequence_cost, sequence_idx, used = heappop(eligible_heap)
        else:
            used, sequence_idx, sequence_cost = heappop(waiting_heap)
        length = min(remaining, capacity - used)
        yield doc_idx, start, length, sequence_idx, used
        if length < remaining:
            heappush(doc_heap, (length - remaining, doc_idx, start + length))
        if used + length < capacity:
            heappush(
                waiting_heap,
                (used + length, sequence_idx, sequence_cost + cost_model.of(length)),
            )


def _load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """Load the tokenizer and return it with each token's byte length, indexed by token id."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_tokens = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or has_unsupported_tokens
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    tokenizer = Tokenizer.from_str(config_json)
    byte_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return tokenizer, np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)],
        dtype=np.int32,
    )


def _read_pool(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, Pretokens]:
    """Return a pool's document ids and pre-tokens, sorted by id, without holding all its texts in memory at once."""
    doc_ids, batch_pretokens = zip(
        *(
            (batch["doc_id"].to_pylist(), Pretokens.of(batch["text"]))
            for batch in batches
        )
    )
    doc_ids, (distinct, pretoken_indices) = np.concatenate(doc_ids), Pretokens.joined(
        batch_pretokens
    )
    order = np.argsort(doc_ids)
    return doc_ids[order], Pretokens(distinct, pretoken_indices.take(order))


def _tokenize(
    pretokens: pa.Array, tokenizer: Tokenizer, byte_lengths: np.ndarray
) -> RaggedArray:
    """Return the token ids of each pre-token.

    Pre-tokens are concatenated wherever the tokenizer would split them anyway, and their boundaries are recovered from
    the token byte lengths. The tokenizer runs single-threaded, since each extra thread would retain its own memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    data, offsets = text_bytes(pretokens)
    is_run_boundary = ~pretoken_starts(data)[offsets]
    is_run_boundary[::_PRETOKENS_PER_CALL] = True
    runs = RaggedArray(data, offsets[is_run_boundary])
    strings = runs.to_binary().cast(pa.string())
    token_ids = array("I")
    for run_slice in bounded_slices(runs.lengths, _BYTES_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            strings[run_slice].to_pylist(), add_special_tokens=False
        ):
            token_ids.fromlist(encoding.ids)
    token_ids = np.asarray(token_ids, dtype="<u4")
    return RaggedArray(
        token_ids, np.searchsorted(lengths_to_offsets(byte_lengths[token_ids]), offsets)
    )
