"""Test column expressions against hand-computed results. The malformed inputs are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from rillworks.functions import encoding, parsing, text, times


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    df = spark.createDataFrame(
        [(value,) for value in cases], f"given {data_type}"
    ).select(expression(F.col("given")))
    assert dict(zip(cases, (row[0] for row in df.collect()))) == cases


def test_split_tokens_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb\u00a0c": ["a\tb\u00a0c"],
        None: [],
    }
    assert_expression_results(spark, text.split_tokens, cases)


@pytest.mark.parametrize("delimiter", [",", ".", "|", "\\", "_", "d", "é", "→"])
def test_delimiters_are_literal(spark, delimiter):
    assert_expression_results(
        spark,
        lambda col: text.split_tokens(col, delimiter),
        {delimiter.join("a1") + delimiter: ["a", "1"]},
    )


def test_words_are_lowercased_using_unicode_rules(spark):
    assert_expression_results(
        spark, text.words, {"  Dog, ÉTÉ  ΟΔΟΣ I ": ["dog,", "été", "οδος", "i"], "": []}
    )
    assert_expression_results(
        spark, text.bare_words, {"Dog,(cat)\t42": ["dog", "cat", "42"]}
    )


def test_escapes_line_breaks_and_backslashes(spark):
    assert_expression_results(
        spark, text.escape_line_breaks, {"a\nb\r": "a\\nb\\r", "a\\nb": "a\\\\nb"}
    )


def test_parses_and_validates_readings(spark):
    number_cases = {
        "007_b_x": 7,
        "+05__x": 5,
        "-9223372036854775808_a": -(2**63),
        "9223372036854775808_a": None,
    }
    assert_expression_results(
        spark, parsing.reading_number, number_cases | {"0" * 30 + "1_a": 1}
    )
    assert_expression_results(
        spark, parsing.reading_tag, {"007_b_x": "b", "+05__x": ""}
    )
    bad_number_cases = dict.fromkeys(
        ["", " 5_a", "5.0_a", "5\n_a", "5\n", "５_a", "_a"], "bad_number"
    )
    assert_expression_results(
        spark,
        parsing.reading_fault,
        {"5_a": None, None: "null_value", "5": "no_tag", "5__": "no_tag"}
        | bad_number_cases,
    )


def test_parses_and_validates_edge_lines(spark):
    assert_expression_results(
        spark,
        lambda line: F.array(*parsing.parse_edge_ids(line)),
        {"+7 \t003 extra": [7, 3], "1 2x": [None, None]},
    )
    expected_errors = (
        dict.fromkeys(["1 2", "", " \t", "#x"])
        | dict.fromkeys(["1", "1  ", "1,2"], "too_few_fields")
        | dict.fromkeys(
            [" 1 2", " 1", "1 2x", " # a", "1 9223372036854775808"], "bad_id"
        )
    )
    assert_expression_results(spark, parsing.edge_line_fault, expected_errors)


def test_parses_and_validates_name_lines(spark):
    assert_expression_results(
        spark,
        lambda line: F.struct(*parsing.parse_name_fields(line)),
        {"05,ab,x": (5, "ab"), "5,,x": (5, "")},
    )
    expected_errors = {
        "5, a": None,
        "": "too_few_fields",
        "5,,": "too_few_fields",
        " 5,ab": "bad_id",
        "id,name": "bad_id",
    }
    assert_expression_results(spark, parsing.name_line_fault, expected_errors)


def test_longs_round_trip_as_eight_big_endian_bytes(spark):
    payloads = {
        number: number.to_bytes(8, "big", signed=True)
        for number in (0, 300, -1, 2**63 - 1, -(2**63))
    }
    assert_expression_results(spark, encoding.long_to_bytes, payloads, "bigint")
    assert_expression_results(
        spark,
        encoding.bytes_to_long,
        {payload: number for number, payload in payloads.items()},
        "binary",
    )


def test_formats_timestamps_as_12_hour_utc(spark):
    cases = {
        datetime(2025, 3, 15, 0, 4, 5, 999_999, UTC): "15-03-2025 12:04:05",
        datetime(2025, 3, 15, 13, 0, 0, tzinfo=UTC): "15-03-2025 01:00:00",
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC): "31-12-1969 11:59:59",
        None: None,
    }
    assert_expression_results(spark, times.utc_clock_text, cases, "timestamp")


def test_floor_div_rounds_toward_negative_infinity(spark):
    cases = {1999: 1, -1: -1, -1000: -1, 2**62 + 999: (2**62 + 999) // 1000}
    assert_expression_results(
        spark, lambda number: times.floor_div(number, 1000), cases, "bigint"
    )
