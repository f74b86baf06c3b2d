"""Chunked windows match unchunked pandas results for any boundaries, and chunks stay balanced."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from seriesforge.operators.chunks import CHUNK, ChunkBoundaries
from seriesforge.operators.clock_windows import compute_time_window_features
from seriesforge.operators.joins import join_as_of, join_per_station
from seriesforge.operators.series import build_reading_series, with_aqi_changes
from seriesforge.operators.windows import (
    RunningAggregate,
    lag,
    last_non_null,
    lead,
    rolling,
    strict_rolling,
    with_window_columns,
    with_row_index,
    with_running_aggregates,
)
from seriesforge.session import create_local_df
from tests.support import assert_same_rows, to_sorted_pandas, get_physical_plan

START = datetime(2024, 3, 9)
READINGS_SCHEMA = (
    "reading_id bigint, station_id bigint, ts timestamp_ntz, aqi bigint, pm25 double"
)
CHUNK_BOUNDARIES = {
    "none": (),
    "long chunks": ((1, 100), (1, 200)),
    "chunks shorter than the frames": (
        *((1, t) for t in (1, 2, 50, 51, 53, 60, 299)),
        (2, 4),
    ),
    "empty chunks": ((1, -5), (1, 500), (1, 600), (3, 0), (9, 1)),
    "a hundred cuts": tuple((1, t) for t in range(2, 300, 3)),
}


@pytest.fixture(scope="module")
def series():
    lengths = {1: 300, 2: 10, 3: 1}
    pdf = pd.DataFrame(
        [(s, t) for s, n in lengths.items() for t in range(n)], columns=["s", "t"]
    )
    pdf["v"] = np.random.default_rng(1).normal(size=len(pdf))
    pdf.loc[[0, 7, 100, *range(180, 230)], "v"] = None
    return pdf


def to_spark_df(spark, pdf):
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    return create_local_df(spark, rows, "s bigint, t bigint, v double").repartition(3)


@pytest.mark.parametrize("cuts", CHUNK_BOUNDARIES.values(), ids=CHUNK_BOUNDARIES)
def test_chunked_window_columns_match_pandas(spark, series, cuts):
    columns = {
        "before": lag("v", 3),
        "after": lead("v", 24),
        "mean": strict_rolling("mean", "v", 12),
        "strict_peak": strict_rolling("max", "v", 24),
        "peak": rolling("max", "v", 24),
        "known": last_non_null("v", 30),
    }
    chunks = ChunkBoundaries("s", ("t",), cuts)
    actual = to_sorted_pandas(
        with_window_columns(to_spark_df(spark, series), chunks, columns), "s", "t"
    )
    values = series.groupby("s").v
    expected = series.assign(
        before=values.shift(3),
        after=values.shift(-24),
        mean=values.transform(lambda v: v.rolling(12).mean()),
        strict_peak=values.transform(lambda v: v.rolling(24).max()),
        peak=values.transform(lambda v: v.rolling(24, min_periods=1).max()),
        known=values.transform(lambda v: v.ffill(limit=29).shift()),
    )
    pd.testing.assert_frame_equal(actual, expected)


@pytest.mark.parametrize("cuts", CHUNK_BOUNDARIES.values(), ids=CHUNK_BOUNDARIES)
def test_chunked_running_aggregates_match_pandas(spark, series, cuts):
    columns = {
        "total": RunningAggregate("sum", "v"),
        "lowest_later": RunningAggregate("min", "v", later=True, include_own=False),
    }
    chunks = ChunkBoundaries("s", ("t",), cuts)
    actual = to_sorted_pandas(
        with_running_aggregates(to_spark_df(spark, series), chunks, columns), "s", "t"
    )
    values = series.groupby("s").v
    expected = series.assign(
        total=values.transform(lambda v: v.expanding().sum()),
        lowest_later=values.transform(
            lambda v: v[::-1].expanding().min().shift()[::-1]
        ),
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_row_index_follows_sort_order_with_skewed_sort_key(spark):
    df = spark.range(150_000).selectExpr("id", "IF(id % 3 = 0, 7, hash(id) % 100) AS t")
    chunks = ChunkBoundaries.plan(df, None, ["t", "id"])
    indexed_df, row_count = with_row_index(df, chunks)
    assert (
        list(to_sorted_pandas(indexed_df, "t", "id").row_index)
        == list(range(row_count))
        == list(range(150_000))
    )
    assert (
        to_sorted_pandas(chunks.assign(df), "id")[CHUNK].value_counts().max() < 15_000
    )


def test_skewed_station_with_bursty_timestamps_is_split_evenly(spark):
    df = spark.range(1_200_000).selectExpr(
        "IF(id % 3 = 0, 0, 1 + id % 500) AS s",
        "IF(id < 1000000, id, id * 1000000) AS t",
    )
    chunks = ChunkBoundaries.plan(df, "s", ["t"])
    chunk_sizes = chunks.assign(df).groupBy("s", CHUNK).count().toPandas()
    assert {station_id for station_id, _ in chunks.cuts} == {0}
    assert not chunks.crowded
    assert chunk_sizes["count"].max() < 60_000


def test_skewed_timestamp_is_deduplicated_before_shuffle(spark):
    readings_df = spark.range(150_000).selectExpr(
        "id AS reading_id",
        "1L AS station_id",
        "TIMESTAMP_NTZ'2024-01-01' + IF(id % 3 = 0, 0, id) * INTERVAL 1 SECOND AS ts",
        "id AS aqi",
    )
    series_df, chunks = build_reading_series(readings_df, ["aqi"])
    assert chunks.crowded
    plan = get_physical_plan(series_df)
    assert plan.index("partial_max_by") < plan.index("hashpartitioning")
    assert series_df.selectExpr("count(*)", "min_by(aqi, ts)").first() == (
        100_001,
        149_997,
    )


@pytest.mark.usefixtures("as_if_huge")
def test_pct_change_forward_fills_nulls_across_chunks(spark):
    aqi_values = [None, 0, 2, 2, *[None] * 9, 4, 0, None, 0, 5]
    rows = [
        (i, 1, START + timedelta(hours=i), aqi, None)
        for i, aqi in enumerate(aqi_values)
    ]
    series_df, chunks = build_reading_series(
        create_local_df(spark, rows, READINGS_SCHEMA), ["aqi"]
    )
    actual = to_sorted_pandas(with_aqi_changes(series_df, chunks), "ts")
    assert chunks.cuts
    np.testing.assert_array_equal(
        actual.aqi_pct_change, pd.Series(aqi_values).ffill().pct_change()
    )
    np.testing.assert_array_equal(actual.aqi_change, pd.Series(aqi_values).diff())


def test_time_windows_match_brute_force_for_dense_and_sparse_stations(spark):
    rng = np.random.default_rng(2)
    minutes_by_station = {
        1: rng.choice(4_320, 2_400, replace=False),
        2: [0, 60, 720, 1_440, 1_441, 4_000],
    }
    rows = [
        (
            0,
            s,
            START + timedelta(minutes=int(m)),
            int(m % 997) if m % 7 else None,
            float(m % 13),
        )
        for s, minute_offsets in minutes_by_station.items()
        for m in sorted(minute_offsets)
    ]
    readings_df = create_local_df(spark, rows, READINGS_SCHEMA)
    actual, source_pdf = (
        to_sorted_pandas(df, "station_id", "ts")
        for df in (compute_time_window_features(readings_df), readings_df)
    )
    for i in [*range(0, 2_400, 17), *range(2_400, 2_406)]:
        station_pdf = source_pdf[source_pdf.station_id == source_pdf.station_id[i]]
        age_hours = (source_pdf.ts[i] - station_pdf.ts) / pd.Timedelta(hours=1)
        last_24h = station_pdf[(age_hours >= 0) & (age_hours < 24)]
        last_12h = station_pdf[(age_hours >= 0) & (age_hours < 12)]
        expected = [
            station_pdf.aqi[age_hours == 1].max(),
            station_pdf.aqi[age_hours == -24].max(),
            len(last_24h),
        ]
        expected += [last_12h.aqi.mean(), last_24h.aqi.max(), last_24h.pm25.mean()]
        np.testing.assert_allclose(actual.iloc[i, 2:].astype(float), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(600).selectExpr("IF(id % 3 = 0, 1, id % 20) AS station_id", "id")
    lookup_df = spark.range(15).selectExpr("id AS station_id", "id * 2 AS doubled")
    assert_same_rows(
        join_per_station(df, lookup_df, how), df.join(lookup_df, "station_id", how)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_as_of_join_returns_entire_latest_row_at_or_before_timestamp(spark):
    history_rows = [
        (1, 10, 1.0),
        (1, 10, 1.0),
        (1, 20, None),
        (1, 30, 3.0),
        (2, 5, 9.0),
    ]
    query_rows = [(1, 9), (1, 10), (1, 10), (1, 25), (1, 99), (3, 50)]
    joined_df = join_as_of(
        create_local_df(spark, query_rows, "station_id bigint, at bigint"),
        "at",
        create_local_df(spark, history_rows, "station_id bigint, t bigint, v double"),
        "t",
        ["v"],
    )
    states = [
        row.state and tuple(row.state)
        for row in joined_df.sort("station_id", "at").collect()
    ]
    assert states == [None, (10, 1.0), (10, 1.0), (20, None), (30, 3.0), None]
