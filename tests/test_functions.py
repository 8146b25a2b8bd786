import math
import random
from datetime import UTC, date, datetime

import pytest

from fraudlens.functions import clock
from fraudlens.functions.literals import text_literal
from fraudlens.functions.numbers import compare_ratios, finite
from fraudlens.functions.text import (
    WHITE_SPACE,
    decimal_text,
    format_fixed_point,
    parse_integer,
    trim_whitespace,
)
from tests.support import make_df, collect_rows


def evaluate(spark, sql, data_type, values):
    return [
        row["y"]
        for row in collect_rows(
            make_df(spark, f"x {data_type}", [(x,) for x in values]).selectExpr(
                f"{sql} AS y"
            )
        )
    ]


def check(spark, sql, data_type, cases):
    assert dict(zip(cases, evaluate(spark, sql, data_type, cases))) == cases


def test_trim_removes_all_unicode_whitespace(spark):
    padding = "".join(map(chr, WHITE_SPACE))
    assert padding.isspace()
    joiner = "\N{ZERO WIDTH JOINER}"
    check(
        spark,
        trim_whitespace("x"),
        "string",
        {f"{padding}a b{padding}": "a b", padding: "", joiner: joiner, None: None},
    )


def test_parses_integer_strings(spark):
    valid_cases = {
        " 44 ": 44,
        "+52": 52,
        "-3": -3,
        "007": 7,
        "1_46": 146,
        "\t5\n": 5,
        "0" * 30 + "1": 1,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    invalid_cases = dict.fromkeys(
        ["", "n/a", "33.5", "29.", "1e3", "1__0", "_1", "1_", "4 2", "٤٢", "-", None]
    )
    check(
        spark,
        parse_integer("x"),
        "string",
        valid_cases | boundary_cases | invalid_cases | {"29.0": None},
    )
    check(
        spark,
        parse_integer("x", zero_fraction=True),
        "string",
        valid_cases | invalid_cases | {"29.00": 29},
    )


def test_parses_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["", "$5", "1,200.50", "NaN", "Infinity", "1d", "0x10", "."]
    )
    check(
        spark,
        decimal_text("x"),
        "string",
        {" 12.50 ": 12.5, "-4": -4.0, "1e+3": 1000.0, ".5": 0.5} | invalid_cases,
    )


@pytest.mark.parametrize("decimals", [1, 2, 4])
def test_format_fixed_point_rounds_exact_binary_value(spark, decimals):
    rng = random.Random(decimals)
    values = [k * 5 / 10 ** (decimals + 1) for k in range(3000)] + [
        k / 32 for k in range(100)
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-8, 25) for _ in range(3000)]
    values += [
        -0.0,
        0.99999,
        1e15 + 0.75,
        1e18,
        2.0**63,
        1e23,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
    ]
    assert evaluate(spark, format_fixed_point("x", decimals), "double", values) == [
        f"{x:.{decimals}f}" for x in values
    ]


def test_non_finite_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -1e308]
    assert evaluate(spark, finite("x"), "double", values) == [None] * 4 + [-1e308]


def test_compare_ratios_avoids_floating_point_error(spark):
    assert 4 / 5 - 3 / 4 > 0.05
    scale = 10**17
    cases = {
        (4, 5, 3, 4): 0,
        (4 * scale + 1, 5 * scale, 3, 4): 1,
        (4 * scale - 1, 5 * scale, 3, 4): -1,
        (1, 0, 1, 2): None,
    }
    cases[9 * 10**18, 9 * 10**18, 1, 9 * 10**18] = 1
    sql = compare_ratios(("x[0]", "x[1]"), 0.05, ("x[2]", "x[3]"))
    check(spark, sql, "array<bigint>", cases)


def test_text_literal_round_trips_through_sql_parser(spark):
    text = "it's a \\ ${spark.app.name} \n é"
    assert spark.sql(f"SELECT {text_literal(text)}").first()[0] == text


def test_parses_iso_timestamps(spark):
    valid_inputs = [
        "2024-07-03T10:00:00",
        "2024-07-03 10:00:00.25Z",
        "2024-02-29T23:59:59.123456-03:30",
    ]
    valid_inputs += [
        "1969-12-31T00:00:00+23:59",
        "0001-01-02T00:00:00",
        "2024-07-03T10:00:00.123456789",
    ]
    invalid_inputs = [
        "2025-02-29T00:00:00",
        "2025-01-01",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "1720000000",
    ]
    invalid_inputs += [
        "2025-01-01T00:00:00+0100",
        " 2025-01-01T00:00:00",
        "2025-01-01T00:00:00\n",
        "last night",
    ]
    cases = {
        text: clock.to_micros(datetime.fromisoformat(text)) / 1e6
        for text in valid_inputs
    }
    check(
        spark,
        clock.iso_epoch_seconds("x"),
        "string",
        cases | dict.fromkeys(invalid_inputs),
    )


def test_periods_use_utc_regardless_of_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Kathmandu")
    sunday_night = datetime(2025, 3, 9, 23, 50, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    check(
        spark,
        clock.week_start("x"),
        "timestamp",
        {sunday_night: date(2025, 3, 3), before_epoch: date(1969, 12, 29)},
    )
    check(
        spark,
        clock.truncate("x", clock.HOUR),
        "timestamp",
        {sunday_night: sunday_night.replace(minute=0)},
    )
    check(
        spark,
        clock.assume_utc("x"),
        "timestamp_ntz",
        {sunday_night.replace(tzinfo=None): sunday_night},
    )


def test_report_ranges_expand_to_full_periods():
    week_range = clock.expand_to_full_periods(
        datetime(2025, 3, 5, 7), datetime(2025, 3, 17), clock.WEEK
    )
    assert week_range == (datetime(2025, 3, 3), datetime(2025, 3, 17))
    assert clock.expand_to_full_periods(
        None, datetime(2025, 3, 5, 7, 1), clock.HOUR
    ) == (None, datetime(2025, 3, 5, 8))
