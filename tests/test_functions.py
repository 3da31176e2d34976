"""Tests for the scalar functions, using Python's arithmetic, formatting and date handling as the reference."""

import math
from datetime import date, datetime, time

import numpy as np
import pytest

from tests.builders import INF, NAN, table
from wattfleet.functions import ranges, registers, times, values
from wattfleet.functions.sql import literal

TODAY = date(2024, 1, 20)

VALID_RANGES = {
    "today": (date(2024, 1, 20), date(2024, 1, 20)),
    "today-20": (date(2023, 12, 31), date(2023, 12, 31)),
    "today+0012": (date(2024, 2, 1), date(2024, 2, 1)),
    "yesterday": (date(2024, 1, 19), date(2024, 1, 19)),
    "dbfyesterday": (date(2024, 1, 18), date(2024, 1, 18)),
    "last_week": (date(2024, 1, 13), date(2024, 1, 20)),
    "2023": (date(2023, 1, 1), date(2023, 12, 31)),
    "2024-02": (date(2024, 2, 1), date(2024, 2, 29)),
    "2024-02-29": (date(2024, 2, 29), date(2024, 2, 29)),
    "2023-12-05,2024-02": (date(2023, 12, 5), date(2024, 2, 29)),
    "2024,2023": (date(2024, 1, 1), date(2023, 12, 31)),
    "9999": (date(9999, 1, 1), date(9999, 12, 31)),
}
INVALID_RANGES = [
    *("Today", "today-", "today-12345", "today\n", "last week", "yesterday,today"),
    *(
        "2023-02-29",
        "2024-13",
        "2024-00",
        "2024-1-5",
        "0000",
        " 2024",
        "2024,",
        "2022,2023,2024",
        "2024,2024-02-30",
    ),
]


def evaluate_expression(spark, expression: str, data_type: str, inputs) -> list:
    indexed_df = table(spark, f"place INT, x {data_type}", enumerate(inputs))
    return (
        indexed_df.selectExpr("place", f"{expression} AS result")
        .toArrow()
        .sort_by("place")["result"]
        .to_pylist()
    )


def test_format_three_decimals_rounds_exact_binary_value(spark):
    rng = np.random.default_rng(0)
    near_ties = np.concatenate(
        [(rng.integers(0, 10**digits, 400) + 0.5) / 1000 for digits in range(17)]
    )
    exact_ties = np.concatenate(
        [rng.integers(0, 2**bits, 200) / 16 for bits in (4, 20, 45, 47, 53)]
    )
    edge_cases = [
        0.0,
        0.0005,
        0.9995,
        5e-324,
        2.0**42,
        2.0**53,
        2.0**63,
        1e18,
        1e22,
        1e23,
        3.4028234663852886e38,
        1.7e308,
    ]
    magnitudes = np.concatenate(
        [near_ties, exact_ties, 10 ** rng.uniform(-8, 40, 1500), edge_cases]
    )
    numbers = np.concatenate(
        [
            magnitudes,
            -magnitudes,
            np.nextafter(magnitudes, 0),
            np.nextafter(magnitudes, INF),
        ]
    ).tolist()
    formatted = evaluate_expression(
        spark,
        values.format_three_decimals("x"),
        "DOUBLE",
        [*numbers, None, NAN, INF, -INF],
    )
    assert formatted == [
        *(f"{number:.3f}" for number in numbers),
        None,
        None,
        None,
        None,
    ]


def test_number_parses_only_plain_decimals(spark):
    inputs = [
        "01",
        "-2.50",
        "",
        "nan",
        "---",
        "231,5",
        "1.",
        ".5",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "1d",
        "١",
        None,
    ]
    assert (
        evaluate_expression(spark, values.number("x"), "STRING", inputs)
        == [1.0, -2.5] + [None] * 13
    )


def test_row_hashes_depend_on_value_and_column_position(spark):
    pairs = [[None, 1.0], [NAN, 1.0], [-INF, 1.0], [1.0, None], [0.0, 1.0], [-0.0, 1.0]]
    first_hash, second_hash = values.row_hashes(["x[0]", "x[1]"])
    hashes = evaluate_expression(
        spark, f"array({first_hash}, {second_hash})", "ARRAY<DOUBLE>", pairs
    )
    assert [hashes.index(row_hash) for row_hash in hashes] == [0, 0, 0, 3, 4, 4]


def test_decodes_float32_bit_patterns_to_double_exactly(spark):
    special_patterns = [
        0,
        1 << 31,
        1,
        0x007FFFFF,
        0x00800000,
        0x7F7FFFFF,
        0x7F800000,
        0xFF800000,
        0x7FC00000,
    ]
    bits = np.concatenate(
        [special_patterns, np.random.default_rng(0).integers(0, 2**32, 3000)]
    ).astype(np.uint32)
    decoded = evaluate_expression(
        spark, registers.decode_ieee_float("x"), "BIGINT", bits.tolist()
    )
    expected = [
        number if math.isfinite(number) else None
        for number in bits.view(np.float32).tolist()
    ]
    assert list(map(repr, decoded)) == list(map(repr, expected))


def test_parse_day_first_timestamp_returns_null_for_invalid_input(spark):
    valid = {
        "3/2/2024 7:5:9": datetime(2024, 2, 3, 7, 5, 9),
        "10/03/2024 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "29/02/2023 1:00:00",
        "1/13/2024 1:00:00",
        "1/1/24 1:00:00",
        "0/0/0 0:00:00",
        "1/1/0000 1:00:00",
    ]
    invalid += [
        "1/1/2024 24:00:00",
        "1/1/2024 1:00:60",
        "1/1/2024 1:00",
        "1/1/2024 1:00:00.5",
        "2024-01-01 1:00:00",
    ]
    parse_expr = times.parse_day_first_timestamp(
        "split_part(x, ' ', 1)", "split_part(x, ' ', 2)"
    )
    assert evaluate_expression(spark, parse_expr, "STRING", [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 1)
    expressions = [
        times.from_epoch_seconds(times.epoch_seconds("x")),
        times.second_of_day("x"),
        times.format_timestamp("x", "$3/$2/$1;$4"),
        times.in_clock_window("x", time(2, 30), time(2, 31)),
    ]
    [actual] = evaluate_expression(
        spark, f"struct({', '.join(expressions)})", "TIMESTAMP_NTZ", [dst_gap_ts]
    )
    assert list(actual.values()) == [dst_gap_ts, 9001, "10/03/2024;02:30:01", True]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\ a\n∑ \\n"
    assert evaluate_expression(spark, literal(text), "INT", [0]) == [text]


@pytest.mark.parametrize("text", VALID_RANGES)
def test_parse_range_resolves_valid_input(text):
    assert ranges.parse_range(text, TODAY) == VALID_RANGES[text]


@pytest.mark.parametrize("text", INVALID_RANGES)
def test_parse_range_rejects_invalid_input(text):
    with pytest.raises(ValueError, match="no year, month or day"):
        ranges.parse_range(text, TODAY)


def test_day_range_sql_matches_parse_range(spark):
    actual = evaluate_expression(
        spark,
        ranges.day_range_sql("x", literal(TODAY)),
        "STRING",
        [*VALID_RANGES, *INVALID_RANGES],
    )
    assert [day_range and tuple(day_range.values()) for day_range in actual] == [
        *VALID_RANGES.values()
    ] + [None] * len(INVALID_RANGES)
