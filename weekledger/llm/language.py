"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most common words. A text is compressed with every
dictionary, and the language with the smallest output is predicted. Prediction is a projection and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from weekledger.llm.frames import valid_utf8_text, with_struct_fields
from weekledger.llm.texts import sliced_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 6
# Compress long texts in blocks, or back-references within the text would outweigh dictionary matches.
_BLOCK_BYTES = 4096
# Zstandard leaves a block uncompressed unless it saves a few bytes, so all dictionaries would tie on short texts.
_COMPRESSIBLE_PADDING = bytes(24)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}]{1,32}"
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "lang_margin": pa.float64(), "lang_rejected": pa.bool_()}
)


def train_dictionaries(
    labelled_docs: DataFrame, sample_docs: int = 500, dictionary_bytes: int = 65_536
) -> dict[str, bytes]:
    """Build a compression dictionary per language from rows of ``doc_id``, ``text`` and ``lang``.

    About ``sample_docs`` texts per language are sampled by hash. Each dictionary holds the words with the highest
    document frequency, up to ``dictionary_bytes``, with the most frequent last, where back-references are cheapest.
    Rows with a null language or no letters are ignored. Languages are ordered by descending document count.
    """
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("doc_id", "text", "lang")
    lang_counts = valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}
    doc_count = create_map(*(lit(value) for row in lang_counts for value in row))[
        col("lang")
    ]
    sampled = (
        valid_docs.where(pmod(xxhash64("doc_id", "text"), doc_count) < sample_docs)
        .select("lang", "text")
        .distinct()
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    doc_frequencies = (
        sampled.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    ranked_words = doc_frequencies.withColumn(
        "reach", F.sum(octet_length("word") + 1).over(frequency_window)
    )
    content = array_join(
        sort_array(collect_list(struct("reach", "word")), asc=False)["word"], " "
    )
    dictionary_rows = (
        ranked_words.where(col("reach") < dictionary_bytes)
        .groupBy("lang")
        .agg(content)
        .collect()
    )
    docs_per_lang = dict(lang_counts)
    dictionary_rows.sort(key=lambda row: (-docs_per_lang[row.lang], row.lang))
    return {language: f" {text} ".encode() for language, text in dictionary_rows}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected``, using the full text as the only input.

    Case, digits, ASCII punctuation and duplicate words are ignored. The margin, from 0 to 1, is the fraction of bytes
    that the best dictionary saves over the runner-up, which may be the no-dictionary baseline; ties go to the language
    listed first. A text with a margin below ``min_margin`` is flagged as rejected but keeps its prediction. A text that
    is null or has no letters is 'und' and rejected. If ``dictionaries`` is empty, all other texts are also 'und', but
    not rejected. Every input row is returned.
    """
    return with_struct_fields(
        docs, _predict_language(dictionaries, min_margin), _PREDICTION_TYPE.names
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.where(~_predict_language(dictionaries, min_margin)["lang_rejected"])


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    languages = list(dictionaries)
    contents = list(dictionaries.values())

    def predict_text(
        text: str | None, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        has_letter = any(map(str.isalpha, text or ""))
        if not (has_letter and languages):
            return UNDETERMINED, 0.0, not has_letter
        words = b" %b " % b" ".join(
            dict.fromkeys(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
        )
        blocks = [
            words[start : start + _BLOCK_BYTES] + _COMPRESSIBLE_PADDING
            for start in range(0, len(words), _BLOCK_BYTES)
        ]
        compressed_sizes = [
            sum(len(compressor.compress(block)) for block in blocks)
            for compressor in compressors
        ]
        best_idx = min(range(len(languages)), key=compressed_sizes.__getitem__)
        best_size = compressed_sizes.pop(best_idx)
        margin = max(0.0, 1 - best_size / min(compressed_sizes))
        return languages[best_idx], margin, margin < min_margin

    def predict_batch(texts: pa.Array) -> pa.Array:
        compressors = [_make_compressor(content) for content in [*contents, b""]]
        return pa.array(
            [predict_text(text, compressors) for text in texts.to_pylist()],
            _PREDICTION_TYPE,
        )

    return sliced_udf(
        predict_batch, "lang_pred string, lang_margin double, lang_rejected boolean"
    )(valid_utf8_text())


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with a raw-content dictionary and the smallest header that the format allows."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
