"""Tests for encoding, decoding and token counting, using SentencePiece as the reference."""

from pathlib import Path
from random import Random

import pytest
import sentencepiece
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.weeks import create_dataframe, get_physical_plan
from weekledger.llm import queries
from weekledger.llm.sentence_pieces import decode, encode
from weekledger.llm.token_counts import MAX_TRIE_DEPTH, count_tokens
from weekledger.llm.vocabulary import load_vocabulary

# Appending this protobuf field to a serialized model sets its type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


def test_ids_and_counts_match_sentencepiece_and_text_round_trips(
    spark, vocabulary, model_file
):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = Random(6)
    texts = [*EDGE_CASE_TEXTS, " " * 40, "=" * 70, "ab" * (MAX_TRIE_DEPTH // 3)]
    texts += ["".join(words(rng, 3000)), generate_text(rng, 9000)]
    texts += [
        "".join(rng.choices("ab eth\n.é漢🧬", k=rng.randrange(60))) for _ in range(200)
    ]
    texts += [
        model.decode(rng.choices(range(259, len(model)), k=200)).replace(" ", "", 80)
        for _ in range(200)
    ]
    texts += [
        "".join(rng.choice(" -=.a*\n") * rng.randrange(40) for _ in range(20))
        for _ in range(100)
    ]
    texts = [text and text.replace("▁", "") for text in texts]
    docs = with_conflicting_columns(make_documents(spark, texts))
    result = count_tokens(decode(encode(docs, vocabulary), vocabulary), vocabulary)
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(result)
    expected = [
        (None, None, 0) if text is None else (ids := model.encode(text), text, len(ids))
        for text in texts
    ]
    assert (
        result.orderBy("doc_id").select("piece_ids", "decoded", "n_tokens").collect()
        == expected
    )


def test_ids_and_counts_match_sentencepiece_in_unigram_mode(
    spark, vocabulary, model_file
):
    """Use short texts because SentencePiece accumulates scores in single precision."""
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes() + UNIGRAM_TRAINER_SPEC
    )
    rng = Random(7)
    texts = ["The quick brown fox jumps over the lazy dog.", "Größere Übungen"]
    texts += [generate_text(rng, 12) for _ in range(200)]
    unigram_vocab = vocabulary._replace(merges=None)
    result = count_tokens(
        encode(make_documents(spark, texts), unigram_vocab), unigram_vocab
    ).orderBy("doc_id")
    assert result.select("piece_ids", "n_tokens").collect() == [
        (ids, len(ids)) for ids in model.encode(texts)
    ]


def test_round_trip_preserves_literal_whitespace_marker(spark, vocabulary):
    assert (
        collect_column_by_id(
            decode(
                encode(make_documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
            ),
            "decoded",
        )
        == EDGE_CASE_TEXTS
    )


def test_decode_handles_sentencepiece_ids_and_invalid_ids(
    spark, vocabulary, model_file
):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids_with_bos_eos = model.encode("Hello,  wörld 🧬", add_bos=True, add_eos=True)
    id_lists = [ids_with_bos_eos, [-1, None, 99_999, 0, model["<0xFF>"]], [], None]
    df = create_dataframe(
        spark, list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    assert collect_column_by_id(decode(df, vocabulary), "decoded") == [
        "Hello,  wörld 🧬",
        "�" * 5,
        "",
        None,
    ]


def test_preserves_all_rows_and_replaces_invalid_utf8(spark, vocabulary):
    docs = make_documents_with_ids(spark, [(None, "the"), (1, "the"), (1, "the")])
    assert collect_column_by_id(count_tokens(docs, vocabulary), "n_tokens") == [1, 1, 1]
    assert count_tokens(
        decode(encode(docs.limit(0), vocabulary), vocabulary), vocabulary
    ).isEmpty()
    # Synthetic text containing a byte that is never valid in UTF-8.
    invalid_df = docs.withColumn("text", unhex(lit("61FF")).cast("string"))
    assert (
        collect_column_by_id(
            decode(encode(invalid_df, vocabulary), vocabulary), "decoded"
        )
        == ["a�"] * 3
    )


def test_piece_and_token_count_queries_are_consistent(spark, sample_dir):
    pieces = queries.document_pieces(spark, sample_dir)
    assert pieces.where("NOT round_trip").isEmpty()
    counts = queries.document_token_counts(spark, sample_dir)
    assert collect_column_by_id(pieces, "n_pieces") == collect_column_by_id(
        counts, "n_tokens"
    )
