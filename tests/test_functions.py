"""Test column expressions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import date, datetime, timezone

import pytest

from tests.weeks import create_dataframe
from weekledger.functions import casts, instants
from weekledger.operators.feed import decode_messages

THIRD_OF_FEBRUARY = date(2024, 2, 3)


def expect_nulls(*inputs: str | None) -> dict:
    return dict.fromkeys(inputs)


def test_commit_times_increase_when_clock_stalls_or_moves_backwards():
    noon = datetime(2025, 3, 4, 12, 0, 0, 7999, timezone.utc)
    assert (
        instants.next_commit_time(instants.BEFORE_ALL_COMMITS, noon)
        == "20250304120000007"
    )
    assert instants.next_commit_time("20250304120000007", noon) == "20250304120000008"
    assert instants.next_commit_time("20251231235959999", noon) == "20260101000000000"


@pytest.mark.parametrize(
    "instant",
    ["", "20250304", "2025030410411153x", "20250304104111539\n", 20250304104111539],
)
def test_rejects_malformed_instants(instant):
    with pytest.raises(ValueError, match="17 digits"):
        instants.validate_instant(instant)


def decode(spark, *payloads: str) -> list:
    rows = [
        (message_id, 1, datetime(2025, 1, 1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = create_dataframe(
        spark,
        rows,
        "message_id bigint, store bigint, sent_at timestamp_ntz, payload string",
    )
    return sorted(decode_messages(messages_df).collect())


def test_payload_must_be_exactly_one_standard_json_object(spark):
    valid = '{"op":"D","sale_date":"2024-02-03"}'
    suffixes = [
        ",}",
        ',"a":NaN}',
        ',"a":01}',
        ",a:1}",
        "}}",
        "} {}",
        "},{}",
        "}]}",
        '},{"_seal":"1"}]}',
        ',"a":"\n"}',
    ]
    statuses = [
        row.status
        for row in decode(
            spark, f" {valid}\n", *(valid[:-1] + suffix for suffix in suffixes)
        )
    ]
    assert statuses == ["ok", *["bad_json"] * len(suffixes)]


def test_measure_type_mismatch_does_not_affect_other_fields(spark):
    fields = '"cpi":{"op":"D"},"holiday_flag":1.0,"temperature":"7","fuel_price":[1,[2]],"sales_amount":2e2'
    (row,) = decode(spark, f'{{{fields},"op":"U","sale_date":"2024-02-03"}}')
    assert (row.status, row.op, row.sale_date, row.sale_month) == (
        "ok",
        "U",
        THIRD_OF_FEBRUARY,
        202402,
    )
    assert (
        row.sales_amount,
        row.holiday_flag,
        row.temperature,
        row.fuel_price,
        row.cpi,
    ) == (200.0, *[None] * 4)


def test_unknown_fields_allow_very_long_numbers_and_deeply_nested_arrays(spark):
    values = ("9" * 1200, "[" * 1200 + "]" * 1200, "[" * 100_000 + "]" * 100_000)
    rows = decode(
        spark,
        *(f'{{"other":{value},"op":"D","sale_date":"2024-02-03"}}' for value in values),
    )
    assert [row.status for row in rows] == ["ok"] * 3
