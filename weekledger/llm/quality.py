"""A quality classifier: regularised quadratic discriminant analysis of text features.

Good and bad documents are each modelled as a Gaussian over twelve transformed features. Spark aggregates the moments of
all labelled rows. The class covariances are shrunk and factorised once, and the score is the sigmoid of the difference
between the two log-densities. Scoring is a projection and needs no shuffle.
"""

from __future__ import annotations

import string
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from weekledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from weekledger.llm.frames import deduplicate_by_id
from weekledger.llm.texts import Words, sliced_udf

FEATURE_NAMES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "long_words",
    "repeated_words",
    "doubled_words",
    "repeated_phrases",
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION)))
_PHRASE_WORDS = 3


class Gaussian(NamedTuple):
    """A class-conditional Gaussian: mean, inverse Cholesky factor of the covariance, and log(prior / sqrt(det(cov)))."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


class QualityModel(NamedTuple):
    bad: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.bad.log_density(features) - self.good.log_density(features)
            )
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.02
) -> QualityModel:
    """Fit the model on all documents that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, and then towards the overall variances
    by ``shrinkage``, which must be positive. Other and null labels are ignored, duplicate labels are dropped, and a
    document with both labels counts in both classes. If either class is empty, every text's score is the smoothed
    fraction of good labels.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    counts, means, covariances = _compute_class_moments(docs, labels)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(means[0], np.zeros_like(covariances[0]), log_prior)
                for log_prior in log_priors
            )
        )
    class_fractions = counts / counts.sum()
    pooled_cov = np.tensordot(class_fractions, covariances, 1)
    variances = np.diag(pooled_cov) + class_fractions.prod() * np.square(
        means[1] - means[0]
    )
    shrinkage_target = np.diag(np.where(variances > 1e-9, variances, 1.0))

    def fit_gaussian(label: int) -> Gaussian:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        cholesky = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * shrinkage_target
        )
        return Gaussian(
            means[label],
            np.linalg.inv(cholesky),
            log_priors[label] - np.log(np.diag(cholesky)).sum(),
        )

    return QualityModel(fit_gaussian(0), fit_gaussian(1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1, using the full text as the only input.

    A null text is scored as an empty string. Every input row is returned.
    """
    score_udf = sliced_udf(
        lambda texts: pa.array(model.scores(extract_text_features(texts))), "double"
    )
    return docs.withColumn("quality_score", score_udf(col("text").cast("string")))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` values per text, applying log1p to sizes and a square root to ratios."""
    words = Words(texts, fold_case=True)
    word_lengths = words.ends - words.starts

    def count_chars(charset: str) -> np.ndarray:
        in_charset = np.isin(np.arange(256), list(charset.encode()))
        return np.diff(
            np.searchsorted(
                np.flatnonzero(in_charset[words.data.values]), words.data.offsets
            )
        )

    def sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.sqrt(count / np.maximum(total, 1))

    def sqrt_word_ratio(mask: np.ndarray) -> np.ndarray:
        return sqrt_ratio(RaggedArray(mask, words.offsets).sums(), words.counts)

    def sqrt_duplicate_ratio(hashes: RaggedArray) -> np.ndarray:
        return sqrt_ratio(hashes.lengths - hashes.distinct().lengths, hashes.lengths)

    equals_previous = words.hashes == np.roll(words.hashes, 1)
    equals_previous[words.offsets[:-1][words.counts > 0]] = False
    n_phrases = np.maximum(words.counts - _PHRASE_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], n_phrases)
    charsets = (string.ascii_uppercase, string.digits, _SENTENCE_PUNCTUATION, _SYMBOLS)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(words.data.lengths / np.maximum(words.counts, 1)),
            np.log1p(words.counts / (count_chars("\n") + 1)),
            *(
                sqrt_ratio(count_chars(charset), words.data.lengths)
                for charset in charsets
            ),
            sqrt_word_ratio(word_lengths <= 3),
            sqrt_word_ratio(word_lengths >= 15),
            sqrt_duplicate_ratio(RaggedArray(words.hashes, words.offsets)),
            sqrt_word_ratio(equals_previous),
            sqrt_duplicate_ratio(
                RaggedArray(
                    words.phrase_hashes(starts, starts + _PHRASE_WORDS),
                    lengths_to_offsets(n_phrases),
                )
            ),
        ]
    )


def _compute_class_moments(
    docs: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of each class. The label join shuffles features rather than texts."""
    n_features = len(FEATURE_NAMES)

    def extract_feature_arrays(texts: pa.Array) -> pa.Array:
        return RaggedArray(
            extract_text_features(texts).ravel(), n_features * np.arange(len(texts) + 1)
        ).to_arrow()

    features_col = sliced_udf(extract_feature_arrays, "array<double>")(
        col("text").cast("string")
    )
    doc_features = deduplicate_by_id(docs, "doc_id", "text").select(
        "doc_id", features_col.alias("x")
    )
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    first_moments_sql = ", ".join(f"avg(x[{i}])" for i in range(n_features))
    second_moments_sql = ", ".join(
        f"avg(x[{i}] * x[{j}])"
        for i, j in combinations_with_replacement(range(n_features), 2)
    )
    by_class = doc_features.join(valid_labels, "doc_id").groupBy("quality")
    moments = by_class.agg(
        F.count("*"),
        expr(f"array({first_moments_sql})"),
        expr(f"array({second_moments_sql})"),
    )

    counts = np.zeros(2)
    means = np.zeros((2, n_features))
    covariances = np.zeros((2, n_features, n_features))
    rows, columns = np.triu_indices(n_features)
    for label, count, mean, second_moments in moments.collect():
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances
