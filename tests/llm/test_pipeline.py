"""End-to-end pipeline test with injected dirty documents, and empty-input tests for every query."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.weeks import create_dataframe
from weekledger.llm import queries
from weekledger.session import materialize


def test_stages_handle_dirty_documents_and_preserve_clean_documents(spark, tmp_path):
    rng = Random(18)
    clean = {doc_id: generate_text(rng, 200) for doc_id in range(30)}
    passage = " ".join(clean[2].split()[40:100])
    prefix = generate_text(rng, 150)
    suffix = generate_text(rng, 150)
    # The token below is a fake credential.
    dirty = {
        30: clean[0].upper(),
        31: f"{clean[1]} anon",
        32: f"{prefix} {passage} {suffix}",
        33: passage,
        34: f'{clean[3][:90]} token = "{"0a1b2c3d" * 5}"',
        35: "12 + 34",
        36: None,
        None: generate_text(rng, 100),
    }
    texts = clean | dirty
    rows = [
        (doc_id, text, "en" if doc_id != 5 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = with_conflicting_columns(create_dataframe(spark, rows + rows[:2], schema))

    dirty_ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        dirty_ids_by_stage[name] = {row.doc_id for row in docs.collect()} - set(clean)
    assert list(dirty_ids_by_stage.values()) == [
        {30, 31, 32, 33, 34, None},
        {32, 33, 34},
        {32, 34},
        {32, 34},
    ]
    expected = clean | {
        32: f"{prefix} {suffix}",
        34: f'{clean[3][:90]} token = "[SECRET]"',
    }
    remaining = sorted(docs.select("doc_id", "text", "n_chars").collect())
    assert remaining == [(doc_id, text, len(text)) for doc_id, text in expected.items()]

    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    token_buffers = dict.fromkeys(expected, b"")
    for piece in sorted(corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()):
        token_buffers[piece.doc_id] += piece.token_ids
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for doc_id, buffer in token_buffers.items()
    }
    assert decoded == expected


@pytest.fixture(scope="module")
def no_corpus(spark, sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name in ("documents", "labels", "embeddings"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_documents,
        queries.document_token_counts,
        queries.document_pieces,
        queries.document_secrets,
        queries.document_languages,
        queries.near_duplicate_embeddings,
        queries.document_quality,
        queries.packed_sequences,
        queries.embedding_neighbours,
        queries.documents_without_repeats,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []
