"""Predefined queries that apply each operator, with its default settings, to the tables in a data directory.

Each query takes ``(spark, data_dir)``. The ``TOKENIZER_DIR`` environment variable locates the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from weekledger.llm.embedding_dedup import find_near_duplicate_vectors
from weekledger.llm.jaccard import find_near_duplicate_groups
from weekledger.llm.language import identify_language, train_dictionaries
from weekledger.llm.neighbours import find_nearest_neighbours
from weekledger.llm.packing import pack_documents
from weekledger.llm.quality import score_quality, train_quality_model
from weekledger.llm.repeats import remove_repeats
from weekledger.llm.secret_scan import (
    build_training_samples,
    find_secrets,
    train_randomness_model,
)
from weekledger.llm.sentence_pieces import decode, encode
from weekledger.llm.token_counts import count_tokens
from weekledger.llm.vocabulary import load_vocabulary
from weekledger.sources.storage import escape_glob

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
MIN_QUALITY_SCORE = 0.3


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group (Jaccard similarity >= 0.8)."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token count."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens"
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL))
    round_tripped = decode(
        encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return round_tripped.select(
        "doc_id",
        coalesce(array_size("piece_ids"), lit(0)).cast("long").alias("n_pieces"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
        "piece_ids",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets: counts by kind, a digest of the pattern-matched spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        docs, train_randomness_model(build_training_samples(docs))
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin. A quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    return identify_language(
        docs, train_dictionaries(docs.where("NOT held_out"))
    ).select(
        "doc_id",
        "held_out",
        "lang_pred",
        col("lang_margin").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group (cosine similarity >= 0.9), and whether it is kept to represent the group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = train_quality_model(
        docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out)
    )
    score = col("quality_score")
    predicted = (score >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning each piece with a checksum in place of its token ids."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours, among all vectors, of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.where(col("vec_id") % 100 == 0), vectors)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report what was removed."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_repeated_words", "n_removed_words", "removed", "text"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer and settings, and add the CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "token_ids",
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
