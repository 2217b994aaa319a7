"""Tests for sequence packing: token coverage, fill rate and cost balancing."""

from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from weekledger.llm import queries
from weekledger.llm.packing import CostModel, assign_pieces, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str
) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for text in texts
    ]


def assert_contiguous_and_get_ends(
    pieces: list, group_col: str, offset_col: str
) -> dict[int, int]:
    ends = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == ends[piece[group_col]] and piece.length > 0
        ends[piece[group_col]] += piece.length
    return ends


def test_every_token_is_packed_exactly_once(spark, tokenizer_file):
    rng = Random(12)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 30_000), "x" * 20_000]
    texts += [generate_text(rng, rng.randrange(300)) for _ in range(200)]
    parts = [
        "a",
        "é",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        " ",
        " ",
        "\x1c",
        "'s",
        "1",
        ".",
        "—",
        "<|endoftext|>",
    ]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(500)]
    docs = with_conflicting_columns(make_documents(spark, texts))
    packed = pack_documents(docs, tokenizer_file, 1, capacity=256, pool_bytes=150_000)
    pieces = packed.collect()
    expected = reference_token_ids(texts, tokenizer_file)
    assert assert_contiguous_and_get_ends(pieces, "doc_id", "start") == dict(
        enumerate(map(len, expected))
    )
    for piece in pieces:
        assert (
            piece.token_ids
            == expected[piece.doc_id][
                piece.start : piece.start + piece.length
            ].tobytes()
        )
    sequence_lengths = assert_contiguous_and_get_ends(
        pieces, "sequence_id", "offset"
    ).values()
    assert max(sequence_lengths) == 256 and sum(sequence_lengths) > 0.99 * 256 * len(
        sequence_lengths
    )
    assert_same_rows(
        pack_documents(
            docs.repartition(3), tokenizer_file, 1, capacity=256, pool_bytes=150_000
        ),
        packed,
    )


def test_packing_query_returns_piece_checksums_and_minimizes_sequence_count(
    spark, sample_dir, tokenizer_file
):
    expected = reference_token_ids(
        collect_column_by_id(
            queries.read_table(spark, sample_dir, "documents"), "text"
        ),
        tokenizer_file,
    )
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            crc32(ids[piece.start : piece.start + piece.length]),
            len(ids),
        )
    assert len(assert_contiguous_and_get_ends(pieces, "sequence_id", "offset")) == -(
        -sum(map(len, expected)) // 2048
    )


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    def get_sequence_ids(cost_model: CostModel) -> list[int]:
        return [
            sequence_id
            for _, _, _, sequence_id, _ in assign_pieces([10, 6, 5, 2], 20, cost_model)
        ]

    assert get_sequence_ids(CostModel(linear=1, quadratic=0)) == [0, 1, 1, 0]
    assert get_sequence_ids(CostModel(linear=1, quadratic=1)) == [0, 1, 1, 1]


def test_balances_costs_better_than_sequential_packing():
    rng = Random(13)
    cost_model = CostModel(quadratic=1 / 512)
    lengths = [min(int(rng.lognormvariate(5, 0.8)) + 1, 900) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for _, _, length, sequence_id, _ in assign_pieces(lengths, 2048, cost_model):
        balanced_costs[sequence_id] += cost_model.of(length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    for start, length in zip(boundaries, np.diff(boundaries)):
        sequential_costs[start // 2048] += cost_model.of(length)
    assert max(balanced_costs.values()) < 0.9 * max(sequential_costs.values())
    assert np.std(list(balanced_costs.values())) < 0.6 * np.std(
        list(sequential_costs.values())
    )


def test_packing_deduplicates_doc_ids_and_drops_null_ids(spark, tokenizer_file):
    docs = make_documents_with_ids(
        spark, [(1, "the"), (1, "the"), (1, None), (None, "the"), (2, None)]
    )
    assert sorted(
        pack_documents(docs, tokenizer_file, 1).select("doc_id", "length").collect()
    ) == [(1, 2), (2, 1)]
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(docs, queries.get_tokenizer_path("word_bpe_49k.json"), 1)
