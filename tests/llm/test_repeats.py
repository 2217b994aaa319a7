"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import re
from collections import Counter
from itertools import groupby
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
    words,
)
from weekledger.llm import frames, queries, repeats

RESULT_COLUMNS = ["text", "n_words", "n_repeated_words", "n_removed_words", "removed"]
WORD_AND_SPACE = re.compile(r"([^\x20\x09-\x0d]+)[\x20\x09-\x0d]*")


def brute_force_remove_repeats(texts: list[str | None], length: int) -> list[tuple]:
    doc_matches = [list(WORD_AND_SPACE.finditer(text or "")) for text in texts]
    doc_tokens = [[match[1] for match in matches] for matches in doc_matches]
    doc_windows = [
        [" ".join(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
        for tokens in doc_tokens
    ]
    counts = Counter(window for windows in doc_windows for window in windows)
    seen = set()
    results = []
    for text, matches, windows in zip(texts, doc_matches, doc_windows):
        repeated, removed = set(), set()
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated.update(range(start, start + length))
            if window in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(matches)), removed.__contains__)
            if is_removed
        ]
        if removed:
            text = text[: matches[0].start()] + "".join(
                m[0] for i, m in enumerate(matches) if i not in removed
            )
        results.append(
            (
                text,
                len(matches),
                len(repeated),
                len(removed),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return results


def make_overlapping_texts() -> list[str | None]:
    """Generate random texts that share excerpts near the minimum repeat length, plus texts with internal repeats."""
    rng = Random(4)
    passages = [words(rng, size) for size in (49, 50, 51, 70, 200)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(passages[3]),
        "  " + "\n".join(passages[3]) + " é",
        "la " * 300,
        "a b c " * 80,
    ]
    for _ in range(120):
        parts = []
        for passage in rng.choices(passages, k=rng.randint(1, 3)):
            start = rng.randrange(max(len(passage) - 55, 1))
            parts += (
                words(rng, rng.randrange(40))
                + passage[start : start + rng.randint(48, 120)]
            )
        texts.append(" ".join(parts))
    texts += [" ".join(rng.choices("ab", [12, 1], k=150)) for _ in range(20)]
    long_doc = words(rng, 40_000)
    return [
        *texts,
        " ".join(long_doc),
        " ".join(long_doc[-70:]),
        " ".join(passages[4]).upper(),
    ]


@pytest.mark.parametrize(
    ("length", "anchor", "crowd"), [(50, 18, 20_000), (50, 18, 12), (9, 2, 500)]
)
def test_removes_all_but_first_occurrence(spark, length, anchor, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "SUFFIXES_PER_SORT", crowd)
    monkeypatch.setattr(frames, "MOST_BROADCAST_ITEMS", crowd)
    texts = make_overlapping_texts()
    cleaned_df = repeats.remove_repeats(
        with_conflicting_columns(make_documents(spark, texts)), length, anchor
    )
    assert cleaned_df.orderBy("doc_id").select(
        *RESULT_COLUMNS
    ).collect() == brute_force_remove_repeats(texts, length)


def test_repeat_removal_query_matches_brute_force(spark, sample_dir):
    texts = collect_column_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    cleaned_df = queries.documents_without_repeats(spark, sample_dir)
    assert cleaned_df.orderBy("doc_id").select(
        *RESULT_COLUMNS
    ).collect() == brute_force_remove_repeats(texts, 50)


def test_drops_fully_repeated_documents_and_keeps_already_empty_documents(spark):
    passage = " ".join(words(Random(5), 60))
    rows = [
        (1, passage),
        (1, passage),
        (2, passage),
        (3, f"{passage} own"),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    cleaned_df = repeats.drop_repeats(docs)
    assert cleaned_df.columns == docs.columns
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == [
        (1, passage),
        (3, "own"),
        (4, None),
        (5, ""),
    ]
