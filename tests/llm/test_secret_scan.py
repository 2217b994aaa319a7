"""Tests for secret scanning against Python regexes and held-out tokens. All keys and passwords here are fake."""

import hashlib
import re
import string
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.weeks import get_physical_plan
from weekledger.llm import queries
from weekledger.llm.secret_scan import (
    build_training_samples,
    find_secrets,
    redact_secrets,
    train_randomness_model,
)

# Each rule is (secret kind, regex, capture group, minimum length of that group).
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        build_training_samples(queries.read_table(spark, sample_dir, "documents"))
    )


def reference_secret_spans(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in spans]


def test_secrets_query_reports_all_regex_matches_with_code_point_offsets(
    spark, tmp_path
):
    rng = Random(8)
    parts = [
        "token",
        "Api_Key",
        "apikey'",
        "PASSWD",
        "toKen",
        " = ",
        ":",
        "=",
        '"',
        " ",
        "\n",
        "😀é",
        "abc",
        "AKIA",
    ]
    parts += ["0123456789ab", "ABCD1234", "secret=", "f" * 11]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "é token: abcdef " * 3000,
        "0" * 100_000,
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.document_secrets(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        expected = reference_secret_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected) for kind, *_ in RULES
        )


def test_randomness_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(9)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ] + ["0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 60)))
        for _ in range(300)
    ]
    terms = "get set user account buffer size maximum window manager request handler default config value json".split()
    phrases = [rng.sample(terms, 5) for _ in range(60)]
    identifiers = [
        separator.join(phrase)
        for phrase in phrases
        for separator in ("_", "-", "/", "")
    ]
    identifiers += ["".join(map(str.title, phrase)) for phrase in phrases] + [
        "-" * 40,
        "1234567890" * 2,
    ]
    identifiers += ["_".join(phrase).upper() for phrase in phrases]
    doc_spans = collect_column_by_id(
        find_secrets(make_documents(spark, keys + identifiers), model), "secrets"
    )
    flagged = [any(span.kind == "random" for span in spans) for spans in doc_spans]
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.01 * len(identifiers)


def test_redaction_replaces_only_secrets(spark, model):
    cases = {
        f'😀 token = "{"0a1b2c3d" * 5}" and AKIA{"Q7" * 8}.': '😀 token = "[SECRET]" and [SECRET].',
        f"password: x.{'e' * 30}.y then {'f' * 24}": "password: [SECRET] then [SECRET]",
        "use q8ZrT2xLm9Vb4KpW7nYc3HdJ now, secret: short": "use [SECRET] now, secret: short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = with_conflicting_columns(make_documents(spark, cases))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_column_by_id(redacted_df, "text") == list(cases.values())
    assert not any(
        collect_column_by_id(
            find_secrets(make_documents(spark, cases.values()), model), "secrets"
        )
    )


def test_regex_rules_work_without_training_data_and_preserve_all_rows(spark):
    untrained_model = train_randomness_model(
        build_training_samples(make_documents_with_ids(spark, []))
    )
    docs = make_documents_with_ids(
        spark, [(None, "token=q8ZrT2xLm9Vb4KpW7nYc3HdJ")] * 2
    )
    assert (
        collect_column_by_id(find_secrets(docs, untrained_model), "secrets")
        == [[("assign", 0, 30, 6)]] * 2
    )
