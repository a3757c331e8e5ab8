"""Tests for scalar expressions.

The session time zone has a DST gap from 02:00 to 03:00 on 10 March 2024.
"""

from __future__ import annotations

import sys
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import lit

from tellerhouse.functions import money, temporal, text
from tellerhouse.model import LONG, TIMESTAMP
from tests.support.rows import evaluate


def assert_expression_results(spark, expression, cases: dict, **options):
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), **options))) == cases
    )


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(text.WHITE_SPACE) == expected


def test_strip_preserves_inner_whitespace_nulls_and_empty_strings(strained):
    padded = f"{text.WHITE_SPACE}а\t б{text.WHITE_SPACE}"
    assert_expression_results(
        strained, text.strip("value"), {padded: "а\t б", "\t": "", "": "", None: None}
    )
    assert_expression_results(
        strained, text.strip_to_null("value"), {" 007 ": "007", "\t": None}
    )


def test_normalize_key_casts_numbers_to_strings(strained):
    assert_expression_results(
        strained, text.normalize_key("value"), {7: "7", None: None}, kind=LONG
    )


def test_full_name_keeps_both_spaces(strained):
    name = text.full_name(lit("A"), "value", lit(None).cast("string"))
    assert_expression_results(strained, name, {"B": "A B ", None: "A  "})


def test_length_limits_count_characters_not_bytes(strained):
    df = strained.sql("SELECT explode(array('ЖЖЖЖЖ', 'ЖЖЖЖЖЖ', NULL)) AS terminal_type")
    results = [row[0] for row in df.select(text.too_long("terminal_type")).collect()]
    assert results == [False, True, False]


def test_parse_decimal_comma_is_exact_and_rejects_invalid_amounts(strained):
    valid_cases = {
        "1046,40": "1046.40",
        "12.5": "12.50",
        "007": "7",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "1,00499999999999999999999999999999999999999999": "1.00",
        "9999999999999999,99": "9999999999999999.99",
    }
    invalid_inputs = [
        "9999999999999999,995",
        "1 000,0",
        "1.000,0",
        "1e3",
        "+1",
        ",5",
        "5,",
        "NaN",
        "٣",
        "1\n",
    ]
    cases = {raw: Decimal(value) for raw, value in valid_cases.items()} | dict.fromkeys(
        invalid_inputs
    )
    assert_expression_results(strained, money.parse_decimal_comma("value"), cases)


def test_parse_timestamp_rejects_invalid_values_and_formats(strained):
    invalid_inputs = [
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01",
        "2024-3-1 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "0000-01-01 00:00:00",
        "9999-12-31 23:59:59.5",
    ]
    valid_cases = {
        "2024-03-10 02:30:00.4999999": datetime(2024, 3, 10, 2, 30, 0, 499999)
    }
    assert_expression_results(
        strained,
        temporal.parse_timestamp("value"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_round_to_second_rounds_half_up_regardless_of_time_zone(strained):
    cases = {
        datetime(2024, 3, 10, 2, 30, 0, 499999): datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 1, 59, 59, 500000): datetime(2024, 3, 10, 2),
        datetime(1899, 12, 31, 23, 59, 59, 500000): datetime(1900, 1, 1),
        None: None,
    }
    assert_expression_results(
        strained, temporal.round_to_second("value"), cases, kind=TIMESTAMP
    )


def test_time_slots_and_formatting_ignore_session_time_zone(strained):
    timestamp = datetime(2024, 3, 10, 2, 39, 59, 999999)
    width = timedelta(minutes=20)
    start = temporal.slot_start(temporal.time_slot("value", width), width)
    assert_expression_results(
        strained, start, {timestamp: datetime(2024, 3, 10, 2, 20)}, kind=TIMESTAMP
    )
    assert_expression_results(
        strained,
        temporal.format_timestamp("value"),
        {timestamp: "2024-03-10 02:39:59"},
        kind=TIMESTAMP,
    )
    microseconds = temporal.duration_micros(timestamp - datetime.min)
    assert_expression_results(
        strained,
        temporal.to_ordinal_micros("value"),
        {timestamp: microseconds},
        kind=TIMESTAMP,
    )


def test_excel_serial_to_date_truncates_fractional_days(strained):
    cases = {
        "45351.75": date(2024, 2, 29),
        "0": date(1899, 12, 30),
        "4e6": None,
        "1e30": None,
    }
    assert_expression_results(strained, temporal.excel_serial_to_date("value"), cases)
