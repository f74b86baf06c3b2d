"""Edge-case tests for scalar SQL expressions."""

import math
from datetime import datetime

import numpy as np
import pytest

from seriesforge.functions import clock, levels, numbers
from seriesforge.session import create_local_df


def evaluate_expression(spark, expression, values, sql_type):
    df = create_local_df(spark, [[value] for value in values], f"v {sql_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"7": 7.0, "-0.5": -0.5, ".5": 0.5, "+3.": 3.0, "1e3": 1000.0}
    invalid = [
        "",
        None,
        "NaN",
        "n/a",
        "Infinity",
        "1e999",
        "1f",
        "0x10",
        " 1",
        "1\n",
        "--",
    ]
    parsed = evaluate_expression(
        spark, numbers.parse_number("v", "double"), [*valid, *invalid], "string"
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_number_preserves_bigint_precision(spark):
    cases = {"3": 3, "3.0": 3, "-4e1": -40, "3.5": None, "Monday": None, "9" * 20: None}
    cases[str(2**53 + 1)] = 2**53 + 1
    parsed = evaluate_expression(
        spark, numbers.parse_number("v", "bigint"), cases, "string"
    )
    assert parsed == [*cases.values()]


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_csv_time_accepts_only_valid_timestamps(spark):
    cases = {
        "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
        "2024-03-10 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        **dict.fromkeys(
            ["2023-02-29 10:00", "2024-01-01 24:00", "2024-01-01", "2024-1-1 10:00"]
        ),
        **dict.fromkeys(["2024-01-01T10:00", "2024-01-01 10:00:60", "now", "", None]),
    }
    assert evaluate_expression(spark, clock.parse_csv_time("v"), cases, "string") == [
        *cases.values()
    ]


def test_time_arithmetic_ignores_dst_gap_in_session_timezone(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250)
    exprs = (
        clock.truncate_to_hour("v"),
        clock.to_local_time("v"),
        clock.epoch_micros("v"),
    )
    round_trip_expr = clock.from_epoch(clock.epoch_seconds("v"))
    (row,) = evaluate_expression(
        spark,
        f"struct({', '.join((*exprs, round_trip_expr))})",
        [timestamp],
        "timestamp_ntz",
    )
    assert tuple(row) == (
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 7, 30, 0, 250),
        1_710_037_800_000_250,
        datetime(2024, 3, 10, 2, 30),
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_relative_change_from_zero(spark):
    pairs = [[4, 2], [2, 0], [-2, 0], [0, 0], [0, 4], [1, None], [None, 0]]
    changes = evaluate_expression(
        spark, numbers.relative_change("v[0]", "v[1]"), pairs, "array<bigint>"
    )
    assert changes == [1.0, math.inf, -math.inf, None, -1.0, None, None]


def test_category_rounds_half_to_even(spark):
    values = [-3.0, 0.5, 1.5, 2.5, 3.5, 4.5, 4.51, 1e30, None]
    assert evaluate_expression(spark, levels.category("v"), values, "double") == [
        *["Good", "Good", "Fair", "Fair", "Poor", "Poor", "Hazardous", "Hazardous"],
        None,
    ]


def test_unknown_levels_map_to_offline_status_and_null_guide_label(spark):
    labels_expr = f"array({levels.level_text('v', 'status')}, {levels.level_text('v', 'guide_label')})"
    assert evaluate_expression(spark, labels_expr, [2, 0, 6, None], "bigint") == [
        ["Fair", "Moderate"],
        *[["Offline", None]] * 3,
    ]


def test_hashed_normal_is_standard_normal_and_independent_of_partitioning(spark):
    sample_expr = numbers.hashed_normal(42, "id div 25", "id % 25")
    first, second = (
        spark.range(20_000)
        .repartition(num_partitions)
        .selectExpr("id", f"{sample_expr} AS z")
        .toPandas()
        for num_partitions in (1, 7)
    )
    samples = first.sort_values("id").z.to_numpy()
    np.testing.assert_array_equal(samples, second.sort_values("id").z)
    assert abs(samples.mean()) < 0.02
    assert samples.std() == pytest.approx(1, abs=0.02)
    assert (abs(samples) < 1).mean() == pytest.approx(0.683, abs=0.01)
    assert abs(np.corrcoef(samples[1:], samples[:-1])[0, 1]) < 0.02
