"""Secret detection and redaction using only built-in Spark functions.

Regular expressions detect secrets with a known format. The rest are detected by two character-level Markov chains, one
trained on random strings and one on ordinary identifiers: a long token is a secret if it is much more likely under the
first. The scan is a projection, so it needs no shuffle.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    floor,
    get,
    greatest,
    initcap,
    inline,
    instr,
    left,
    lit,
    log2,
    lower,
    md5,
    nullifzero,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from weekledger.functions.vectors import vector_literal, vector_mean

# Secret kinds, in tie-break order for spans with the same start, followed by their patterns.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20,}"

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_CLASS_WEIGHT = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random strings to ordinary identifiers, one for each character transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio of the token's bigrams.

        The token must consist of two or more characters allowed by ``LONG_TOKEN_PATTERN``.
        """
        lookup_table = vector_literal(round(ratio, 4) for ratio in self.log_ratios)
        ratios = _evaluate_once(
            lookup_table,
            lambda table: transform(
                _bigram_indices(token), lambda bigram: table[bigram]
            ),
        )
        return vector_mean(ratios)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on rows of ``token`` and ``is_random``. Only bigram counts are collected to the driver.

    Rows with nulls are ignored. If either label has no samples, the model detects nothing.
    """
    bigrams = samples.select(
        "is_random", explode(_bigram_indices(col("token"))).alias("step")
    ).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    return RandomnessModel(
        tuple(
            map(
                operator.sub,
                _transition_log_probs(counts[True]),
                _transition_log_probs(counts[False]),
            )
        )
    )


def build_training_samples(
    docs: DataFrame, sample_docs: int = 400, max_phrases: int = 10_000
) -> DataFrame:
    """Build labelled samples for ``train_randomness_model``.

    Takes at most ``max_phrases`` three-word phrases from about ``sample_docs`` documents. Each phrase yields an
    ordinary identifier in a common naming style, and a random string: its digest in a common encoding.
    """
    sampled_df = docs.where(
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < sample_docs
    )
    matches = regexp_extract_all(
        lower("text"), lit(r"\b[a-z]{1,40} [a-z]{1,40} [a-z]{1,40}\b"), 0
    )
    phrase = col("phrase")
    phrase_hash = xxhash64("phrase")
    phrases = (
        sampled_df.select(explode(matches).alias("phrase"))
        .distinct()
        .orderBy(phrase_hash, phrase)
        .limit(max_phrases)
    )

    joined = [translate(phrase, " ", separator) for separator in ("", "_", "-", "/")]
    numbered = concat_ws("_", joined[1], pmod(F.hash(phrase), lit(3000)))
    identifiers = [
        *joined,
        translate(initcap(phrase), " ", ""),
        upper(joined[1]),
        numbered,
    ]
    digest = md5(phrase)
    base64 = left(F.base64(unhex(sha2(phrase, 256))), lit(40))
    alnum = translate(base64, "+/", "")
    random_tokens = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        alnum,
        lower(alnum),
        upper(alnum),
    ]
    labelled = (
        struct(
            array(*variants)[pmod(phrase_hash, lit(len(variants)))].alias("token"),
            lit(label).alias("is_random"),
        )
        for variants, label in ((identifiers, False), (random_tokens, True))
    )
    return phrases.select(inline(array(*labelled)))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``secrets``: the ``(kind, start, end, value_start)`` spans in the full text, sorted by start, then kind.

    Positions are zero-based code point offsets with an exclusive end. Matches of the same kind are leftmost and
    non-overlapping; matches of different kinds may overlap. An assignment's span starts at its name, and
    ``value_start`` is where the secret itself starts. A long token containing a letter is 'random' if its score exceeds
    ``min_score``. Null and empty texts have no spans. Every input row is returned.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(coalesce("text", lit("")), model, min_score)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_score: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``mask``. Overlapping secrets share one mask.

    Assignment names, all other text and null texts are unchanged. Every input row is returned.
    """
    text = col("text")

    def apply_masks(spans: Column) -> Column:
        prev_max_ends = concat(array(lit(0)), _prefix_scan(spans["end"], greatest))

        def build_fragment(prev_end: Column, start: Column) -> Column:
            gap = substr(text, prev_end + 1, start - prev_end)
            tail = when(start.isNull(), substr(text, prev_end + 1))
            return tail.when(start >= prev_end, concat(gap, lit(mask)))

        return array_join(zip_with(prev_max_ends, spans["start"], build_fragment), "")

    secrets = _find_secret_spans(coalesce(text, lit("")), model, min_score)
    value_spans = transform(
        secrets,
        lambda span: struct(span.value_start.alias("start"), span.end.alias("end")),
    )
    redacted = _evaluate_once(
        sort_array(value_spans),
        lambda spans: when(size(spans) > 0, apply_masks(spans)).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _transition_log_probs(counts: Counter) -> list[float]:
    """Return transition log-probabilities, smoothed with a character-class chain to handle unseen words."""
    pairs = list(product(_ALPHABET, repeat=2))
    outgoing_counts = Counter()
    class_counts = Counter(product(_CHAR_CLASSES, repeat=2))
    for bigram, (first, second) in enumerate(pairs):
        outgoing_counts[first] += counts[bigram]
        class_counts[_CHAR_TO_CLASS[first], _CHAR_TO_CLASS[second]] += counts[bigram]

    def estimate_prob(bigram: int, first: str, second: str) -> float:
        source = _CHAR_TO_CLASS[first]
        target = _CHAR_TO_CLASS[second]
        class_prob = (
            class_counts[source, target]
            / sum(class_counts[source, char_class] for char_class in _CHAR_CLASSES)
            / len(target)
        )
        return _CLASS_WEIGHT * class_prob + (1 - _CLASS_WEIGHT) * (
            counts[bigram] + class_prob
        ) / (outgoing_counts[first] + 1)

    return [math.log(estimate_prob(bigram, *pair)) for bigram, pair in enumerate(pairs)]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of positive numbers. Stride doubling is O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return _evaluate_once(
        values,
        lambda initial: aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, scan_step
        ),
    )


def _bigram_indices(token: Column) -> Column:
    """Return the index of each character bigram, or null if either character is outside the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(next_codes, lambda code, i: codes[i] * len(_ALPHABET) + code)

    return _evaluate_once(
        transform(
            split(token, ""), lambda char: nullifzero(instr(lit(_ALPHABET), char)) - 1
        ),
        encode_bigrams,
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans that match ``pattern``, tagged with the index of ``kind``.

    ``secret_length`` returns the number of trailing characters of a match that are secret, or null to drop the match.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("kind"),
            end.alias("end"),
            (end - secret_length(match)).alias("value_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            operator.add,
        )
        spans = F.filter(
            zip_with(matches, ends, build_span),
            lambda span: span.value_start.isNotNull(),
        )
        return when(
            exists(matches, lambda match: secret_length(match).isNotNull()), spans
        ).otherwise(array())

    return _evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _find_secret_spans(
    text: Column, model: RandomnessModel, min_score: float
) -> Column:
    def get_assigned_value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(length >= MIN_ASSIGNED_VALUE_LENGTH, length)

    def get_random_token_length(token: Column) -> Column:
        return when(
            token.rlike("[A-Za-z]") & (model.score(token) > min_score), F.length(token)
        )

    def with_kind_name(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "value_start")),
        )

    spans = concat(
        _find_pattern_spans(
            text, "assign", ASSIGNMENT_PATTERN, get_assigned_value_length
        ),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans(text, "hex", HEX_PATTERN, F.length),
        _find_pattern_spans(
            text, "random", LONG_TOKEN_PATTERN, get_random_token_length
        ),
    )
    return transform(sort_array(spans), with_kind_name)
