"""Task count scales with input size, keeping task size bounded and results unchanged."""

import re

from seriesforge.operators import chunks, clock_windows
from seriesforge.plans import features, features_sql, profiling
from tests.support import (
    assert_same_rows,
    dataset_path,
    get_physical_plan,
    read_landed,
    run_duckdb_query,
)

DATA = dataset_path("sf0.001")
TASK_ROWS = 100


def assert_small_tasks(df):
    """Assert that window shuffles have enough partitions and that Spark cannot coalesce them."""
    plan = get_physical_plan(df)
    partition_counts = [
        int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    ]
    assert "REPARTITION_BY_COL" not in plan
    assert max(partition_counts) * TASK_ROWS >= len(read_landed(DATA, "readings"))


def test_rolling_windows_run_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(chunks, "_TASK_ROWS", TASK_ROWS)
    df = features.pollutant_rolling_stats(spark, DATA)
    assert_small_tasks(df)
    assert_same_rows(df, run_duckdb_query(DATA, features_sql.ROLLING_POLLUTANTS))


def test_time_windows_run_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(chunks, "_TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(clock_windows, "MAX_FRAME_ROWS", 20)
    df = features.clock_window_features(spark, DATA)
    assert "Union" in get_physical_plan(df)
    assert_small_tasks(df)
    assert_same_rows(df, run_duckdb_query(DATA, features_sql.CLOCK_WINDOWS))


def test_station_quartiles_and_capped_windows_run_in_tasks_of_bounded_size(
    spark, monkeypatch
):
    monkeypatch.setattr(chunks, "_TASK_ROWS", TASK_ROWS)
    assert_small_tasks(profiling.station_quartiles(spark, DATA))
    df = features.capped_rolling_features(spark, DATA)
    assert_small_tasks(df)
    assert_same_rows(df, run_duckdb_query(DATA, features_sql.CAPPED_ROLLING_POLLUTANTS))
