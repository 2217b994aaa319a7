"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema and update ``n_chars`` when the text changes. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weekledger.llm.jaccard import drop_near_duplicates
from weekledger.llm.language import drop_rejected, train_dictionaries
from weekledger.llm.queries import pack_with_checksums, read_table
from weekledger.llm.repeats import drop_repeats
from weekledger.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    train_randomness_model,
)
from weekledger.session import new_scratch_path, temp_scratch_dir, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the documents' language labels and drop texts that clearly match none of those languages.

    Null texts and texts without letters are dropped. A null label or id does not cause a document to be dropped.
    """
    return drop_rejected(docs, train_dictionaries(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Drop null ids and deduplicate rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage of 50 or more words, and drop documents emptied as a result."""
    return _recompute_n_chars(drop_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets without dropping any rows."""
    return _recompute_n_chars(
        redact_secrets(docs, train_randomness_model(build_training_samples(docs)))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into 2048-token sequences. Return one row per piece, with its token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes to shared storage for the next to read. Only the final result is kept, at ``output`` if given.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with temp_scratch_dir(spark, "pipeline") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return store(
            last_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "sequences"),
        )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the pieces, as Parquet")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    run(spark, args.data, args.output)


if __name__ == "__main__":
    main()
