"""Tests for column expressions, checked against hand-computed values."""

from __future__ import annotations

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from seatcast.functions import payloads
from seatcast.functions.columns import double_array
from seatcast.functions.dates import parse_short_date, utc_date, week_start
from seatcast.functions.numbers import format_ratio, nan_to_null
from seatcast.functions.text import zero_pad


@pytest.fixture
def apply(frame):
    """Return a helper that applies a column function to values and collects the results."""

    def apply_to_values(column_fn, data_type: str, values) -> list:
        df = frame(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply_to_values


def test_parse_short_date_parses_valid_dates(apply):
    cases = {
        "9/30/20": date(2020, 9, 30),
        "01/05/99": date(2099, 1, 5),
        "2/29/00": date(2000, 2, 29),
    }
    assert apply(parse_short_date, "string", cases) == list(cases.values())


def test_parse_short_date_returns_null_for_invalid_input(apply):
    inputs = [
        None,
        "",
        "2/29/21",
        "13/1/20",
        "0/1/20",
        "1/0/20",
        "1/1/2020",
        "1/1/2",
        "001/1/20",
    ]
    inputs += [
        " 1/1/20",
        "1/1/20 ",
        "1/1/20\n",
        "+1/1/20",
        "1-1-20",
        "2020-01-01",
        "١/١/٢٠",
    ]
    inputs += ["1/1 /20", "1/1T/20", "1//1/20", "1/1/1/20", "1-1/20", "soon"]
    assert apply(parse_short_date, "string", inputs) == [None] * len(inputs)


def test_date_and_week_boundaries_use_utc(apply):
    sunday_night = datetime(2024, 3, 10, 23, 59, 59, 999999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    timestamps = [sunday_night, datetime(2024, 3, 11, tzinfo=UTC), pre_epoch]
    dates = [date(2024, 3, 10), date(2024, 3, 11), date(1969, 12, 31)]
    assert apply(utc_date, "timestamp", timestamps) == dates
    assert apply(week_start, "date", dates[:2]) == [date(2024, 3, 4), date(2024, 3, 11)]


def test_zero_pad_does_not_truncate(apply):
    padded = apply(lambda number: zero_pad(number, 2), "bigint", [0, 7, 123, None])
    assert padded == ["00", "07", "123", None]


def test_nan_becomes_null(apply):
    assert apply(nan_to_null, "double", [math.nan, None, 0.0]) == [None, None, 0.0]


def test_format_ratio_rounds_exact_value_half_to_even(apply):
    cases = {
        (1, 8): "0.12",
        (3, 8): "0.38",
        (123, 200): "0.62",
        (0, 3): "0.00",
        (1, 0): None,
    }
    assert apply(
        lambda pair: format_ratio(pair[0], pair[1], 2), "array<bigint>", cases
    ) == list(cases.values())


def test_double_array_handles_special_characters_in_column_names(frame):
    df = frame("a int, b double", [(1, 2.5)]).toDF("a.b", "tick ` blank")
    actual = df.select(double_array(["tick ` blank", "a.b"]), double_array([])).first()
    assert tuple(actual) == ([2.5, 1.0], [])


def test_payload_must_be_single_valid_json_object(apply):
    # All payloads, including the malformed ones, are synthetic.
    valid = ['{"k": 1}', " {}\n", '{"other": {"k": [1, {}]}}']
    malformed = [
        None,
        "",
        "[]",
        "null",
        "7",
        '{"k": 1',
        '{"k": 1} x',
        "{'k': 1}",
        '{"k": NaN}',
    ]
    malformed += [
        '[{"k": 1}]',
        '{"k": 1},{"k": 2}',
        "{}{}",
        '{"k": 1},null]',
        '{"k": 01}',
    ]

    def is_malformed(payload):
        return payloads.parse_variant_fields(payload, ["k"]).isNull()

    actual = apply(is_malformed, "string", valid + malformed)
    assert actual == [False] * len(valid) + [True] * len(malformed)


def test_extracts_only_json_numbers_and_plain_decimal_strings(apply):
    valid = {
        "12": 12,
        "-0.5": -0.5,
        "1e3": 1000,
        '"007"': 7,
        '"-2.25"': -2.25,
        '1, "K": 2': 2,
    }
    invalid = [
        '"1e3"',
        '" 7"',
        '"2,500+"',
        '""',
        '"NaN"',
        '"1d"',
        '"0x1p3"',
        "null",
        "true",
        "[1]",
    ]
    invalid += ['"1;2"', '".5"', '"5."', '"+5"']
    inputs = [f'{{"k": 9, "K": {value}}}' for value in (*valid, *invalid)]
    expected = [*valid.values(), *[None] * len(invalid)]

    def extract_by_key(payload):
        return payloads.extract_numbers(payload, ["K"])[0]

    def extract_from_entries(payload):
        return F.try_element_at(
            payloads.extract_numeric_entries(payload, ["k"]), F.lit("K")
        )

    assert apply(extract_by_key, "string", inputs) == expected
    assert apply(extract_from_entries, "string", inputs) == expected


def test_extract_numbers_preserves_requested_key_order_for_wide_payloads(apply):
    wide_json = json.dumps({f"K{index}": index for index in range(20_000)})
    duplicate_key_json = wide_json[:-1] + ', "K7": "7.0"}'
    key_indices = range(20_006, -1, -7)
    keys = [f"K{index}" for index in key_indices]
    actual = apply(
        lambda payload: payloads.extract_numbers(payload, keys),
        "string",
        [wide_json, duplicate_key_json],
    )
    assert actual == [[index if index < 20_000 else None for index in key_indices]] * 2
