"""Tests that hourly totals are aggregated and written in one shuffle with balanced partitions."""

from collections import Counter
from datetime import timedelta

import pytest

from seriesforge.storage import keyed_table
from seriesforge.storage.keyed_table import KeyedTable
from seriesforge.streaming.readings import HourlyMeans
from seriesforge.streaming.results_sql import HOURLY_MEANS
from tests.support import (
    START,
    assert_same_rows,
    write_table_file,
    get_physical_plan,
    run_duckdb_query,
)


def make_reading(station_id, hour, aqi=1):
    """Build a synthetic reading ``hour`` hours after ``START``. All readings share the same ID."""
    ts = None if hour is None else START + timedelta(hours=hour)
    return {"reading_id": 1, "station_id": station_id, "ts": ts, "aqi": aqi}


THREE_DAY_READINGS = [
    make_reading(station, hour, hour % 5) for station in range(20) for hour in range(72)
]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that ingests a batch and checks the means against the reference SQL.

    The function returns the DataFrame that was written, or None if there was no write.
    """
    data_dir = str(tmp_path / "landed")
    written_dfs = []
    original_write = KeyedTable._write

    def spy_write(table, df, sizes):
        written_dfs.append(df)
        return original_write(table, df, sizes)

    def ingest_batch(rows):
        write_table_file(data_dir, "readings", rows)
        means_df = HourlyMeans(spark, data_dir, str(tmp_path / "job")).catch_up()
        assert_same_rows(means_df, run_duckdb_query(data_dir, HOURLY_MEANS))
        return written_dfs.pop() if written_dfs else None

    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    return ingest_batch


def test_aggregates_and_writes_new_and_existing_rows_in_one_shuffle(feed):
    for batch in (THREE_DAY_READINGS, [make_reading(0, 30.5), make_reading(99, 31)]):
        plan = get_physical_plan(feed(batch))
        assert plan.count(") Exchange") == 1
        assert plan.index(") Exchange") < plan.index("partial_sum")


def test_splits_large_date_partition_into_bounded_tasks(feed, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MAX_COMBINED_ROWS", 300)
    written_df = feed(
        THREE_DAY_READINGS + [make_reading(station, 30) for station in range(20, 1_580)]
    )
    partition_sizes = Counter(written_df.selectExpr("spark_partition_id()").collect())
    assert len(partition_sizes) == 10
    assert max(partition_sizes.values()) < 400


def test_pre_aggregates_skewed_hour_before_write_shuffle(spark, feed, monkeypatch):
    shuffled_row_counts = []
    original_combine = KeyedTable._combined_by_file

    def spy_combine(table, df, *args):
        shuffled_row_counts.append(df.count())
        return original_combine(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_combined_by_file", spy_combine)
    feed(
        THREE_DAY_READINGS
        + [make_reading(3, 30 + i / 2_000, i % 3) for i in range(2_000)]
    )
    assert shuffled_row_counts == [len(THREE_DAY_READINGS)]


def test_null_keys_duplicates_and_empty_batches_match_reference_sql(feed):
    edge_cases = [
        make_reading(None, 1),
        make_reading(None, 1.5, 4),
        make_reading(1, 2, None),
        *[make_reading(1, 3)] * 2,
    ]
    for batch in (
        [],
        [make_reading(1, None)],
        edge_cases,
        [*edge_cases, make_reading(1, 2, 5)],
        [make_reading(2, 50)] * 9,
    ):
        feed(batch)
