"""Long-series features built from overlapping chunks take two scans and match unchunked results."""

from datetime import datetime, timedelta

import pytest

from seriesforge.columns import MEASURES
from seriesforge.operators import chunks as chunks_module
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.series import (
    DAY_ROWS,
    build_complete_features,
    build_reading_series,
)
from seriesforge.operators.windows import lag, lead, with_window_columns
from seriesforge.plans import features, features_sql
from seriesforge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    with_read_counter,
    write_table_file,
    get_physical_plan,
    run_duckdb_query,
)

pytestmark = pytest.mark.usefixtures("as_if_huge")

START = datetime(2024, 3, 9)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write synthetic readings with unaligned timestamps, gaps, duplicates, revisions and null keys."""
    rows = []
    for station_id, length in {1: 60, 2: 6_000, 3: 1, 4: 700, None: 80}.items():
        for i in range(length):
            ts = START + i * timedelta(seconds=61, microseconds=7)
            row = dict.fromkeys(MEASURES, 1) | {
                "reading_id": len(rows),
                "station_id": station_id,
            }
            row |= {"ts": None if i % 97 == 96 else ts, "aqi": i * i % 11}
            row |= {"o3": None if i % 401 == 400 else 1}
            rows += [row] * (1 + (i % 5 == 0))
            if i % 7 == 0:
                rows.append(row | {"reading_id": len(rows), "aqi": i % 13})
    return write_table_file(tmp_path_factory.mktemp("long"), "readings", rows)


def test_readings_are_scanned_once_to_plan_and_once_to_build(spark, data):
    readings_df = read_table(spark, data, "readings")
    read_counter = spark.sparkContext.accumulator(0)
    build_complete_features(with_read_counter(readings_df, read_counter))
    assert read_counter.value == readings_df.count()
    plan = get_physical_plan(build_complete_features(readings_df))
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1


@pytest.mark.parametrize("share", [1, 0.5])
def test_overlapping_chunk_features_match_unchunked_features(
    spark, data, monkeypatch, share
):
    # The minimum chunk size is one row here, so samples per chunk equals the sampling fraction.
    monkeypatch.setattr(chunks_module, "_DENSE_SAMPLES_PER_CHUNK", share)
    _, chunks = build_reading_series(
        read_table(spark, data, "readings"), ["aqi"], DAY_ROWS
    )
    assert {start[0] for start, _ in chunks.margins} == {2, 4}
    features_df = features.build_feature_file(spark, data)
    expected = run_duckdb_query(data, features_sql.COMPLETE_FEATURES)
    assert_same_rows(features_df.filter("station_id IS NOT NULL"), expected)
    # Readings with a null station_id form their own series, which the reference SQL excludes.
    assert features_df.filter("station_id IS NULL").count() == 80 - (2 * DAY_ROWS - 1)


def test_windows_are_correct_with_too_few_distinct_keys_to_overlap(spark):
    df = spark.range(6_000).selectExpr("1L AS s", "id div 60 AS t")
    chunks = ChunkBoundaries.plan_overlapping(df, "s", ["t"], DAY_ROWS)
    assert chunks.cuts and not chunks.margins
    series_df = chunks.gather(df, lambda chunked_df: chunked_df.distinct())
    actual = (
        with_window_columns(series_df, chunks, {"later": lead("t", DAY_ROWS)})
        .sort("t")
        .collect()
    )
    assert [row.later for row in actual] == [*range(DAY_ROWS, 100), *[None] * DAY_ROWS]


def test_rejects_window_frame_larger_than_overlap(spark, data):
    series_df, chunks = build_reading_series(
        read_table(spark, data, "readings"), ["aqi"], overlap=2
    )
    with pytest.raises(ValueError, match="only 2 rows"):
        with_window_columns(series_df, chunks, {"before": lag("aqi", 3)})


@pytest.mark.parametrize("rows", [[], [{"reading_id": 1, "station_id": 1}]])
def test_features_are_empty_without_timestamped_readings(spark, tmp_path, rows):
    assert (
        features.build_feature_file(
            spark, write_table_file(tmp_path, "readings", rows)
        ).count()
        == 0
    )
