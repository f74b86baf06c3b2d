"""Build per-station time series features and the feature file used for model training.

A series is a station's readings in time order, keeping the last ingested reading per timestamp.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import (
    POLLUTANT_FEATURES,
    POLLUTANTS,
    READING_KEY,
    STATION_ID,
    TARGET,
)
from seriesforge.functions.clock import (
    MICROS_PER_HOUR,
    calendar_parts,
    day_name,
    epoch_micros,
    add_hours,
)
from seriesforge.functions.projection import aggregate, alias_expressions
from seriesforge.functions.weather import interaction_features
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.clock_windows import compute_time_window_features
from seriesforge.operators.correlation import ranked_correlations
from seriesforge.operators.outliers import clip_to_bounds, with_station_iqr_bounds
from seriesforge.operators.series import (
    DAY_ROWS,
    HALF_DAY_ROWS,
    build_complete_features,
    daily_pollutant_windows,
    build_feature_candidates,
    build_reading_series,
    with_aqi_changes,
)
from seriesforge.operators.windows import (
    BoundedWindow,
    RunningAggregate,
    lag,
    lead,
    rolling,
    strict_rolling,
    with_window_columns,
    with_row_index,
    with_running_aggregates,
)
from seriesforge.sources.tables import read_table
from seriesforge.storage.outputs import publish
from seriesforge.workspace import new_folder

_MAX_TIME_SENTINEL = 2**63 - 1


def build_feature_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build complete feature rows from the readings, write them as CSV and read them back.

    A row is complete if its trailing 24-row window has every air quality measure, and its
    calendar, interaction, lag, change, rolling and target columns are all non-null.
    """
    features = build_complete_features(_load_readings(spark, data_dir))
    return publish(features, output or new_folder(spark, "features"), "csv").read()


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining per station after each stage of ``build_feature_file``."""
    readings = _load_readings(spark, data_dir)
    raw_counts = aggregate(
        readings, [STATION_ID], {"raw_rows": "count(*)", "timed_rows": "count(ts)"}
    )
    stage_counts = aggregate(
        build_feature_candidates(readings),
        [STATION_ID],
        {
            "series_rows": "count(*)",
            "window_rows": "count_if(has_window)",
            "feature_rows": "count_if(is_complete)",
        },
    )
    return raw_counts.join(stage_counts, STATION_ID, "left").fillna(0)


def feature_aqi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pollutants by their correlation with AQI over the complete feature rows."""
    features = build_complete_features(_load_readings(spark, data_dir))
    pollutants = {name: name for name in POLLUTANT_FEATURES}
    return ranked_correlations(features, "aqi", pollutants, "pollutant")


def calendar_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute UTC calendar features and the two weather interactions for every raw reading."""
    calendar = calendar_parts("ts")
    weekday = calendar.pop("day_of_week")
    calendar |= {
        "minute": "bigint(minute(ts))",
        "day_of_week": weekday,
        "day_name": day_name(weekday),
    }
    return _load_readings(spark, data_dir).selectExpr(
        "reading_id",
        *READING_KEY,
        *alias_expressions(calendar | interaction_features("pm25")),
    )


def aqi_lags_and_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series row's AQI with its 1-row and 3-row lags and its 24-row lead target."""
    aqi = "double(aqi)"
    columns = {
        "aqi_lag_1": lag(aqi),
        "aqi_lag_3": lag(aqi, 3),
        TARGET: lead(aqi, DAY_ROWS),
    }
    return _compute_window_features(spark, data_dir, ["aqi"], columns)


def aqi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and relative AQI change between consecutive series rows."""
    return with_aqi_changes(
        *build_reading_series(_load_readings(spark, data_dir), ["aqi"])
    )


def aqi_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling AQI mean and maximum; only the live maximum allows partial windows."""
    columns = {
        "aqi_roll_12h": strict_rolling("mean", "aqi", HALF_DAY_ROWS),
        "aqi_roll_max_24h": strict_rolling("max", "aqi", DAY_ROWS),
        "aqi_roll_max_24h_live": rolling("max", "double(aqi)", DAY_ROWS),
    }
    return _compute_window_features(spark, data_dir, ["aqi"], columns).drop("aqi")


def pollutant_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's 24-row rolling mean and maximum, requiring 24 non-null values."""
    return _compute_window_features(
        spark, data_dir, POLLUTANTS, daily_pollutant_windows()
    ).drop(*POLLUTANTS)


def capped_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``pollutant_rolling_stats`` after clipping outliers to each station's IQR bounds."""
    series, chunks = build_reading_series(_load_readings(spark, data_dir), POLLUTANTS)
    columns = daily_pollutant_windows()
    capped = clip_to_bounds(*with_station_iqr_bounds(series, POLLUTANTS))
    return with_window_columns(capped, chunks, columns).selectExpr(
        *READING_KEY, *columns
    )


def clock_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based lag, target and rolling features, robust to gaps and dense sampling."""
    return compute_time_window_features(_load_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series gaps of over an hour, where row-based windows exceed their nominal duration."""
    gaps = _compute_window_features(
        spark, data_dir, [], {"last_before": lag("ts")}
    ).filter(f"ts > {add_hours('last_before', 1)}")
    hours = (
        f"({epoch_micros('ts')} - {epoch_micros('last_before')}) / {MICROS_PER_HOUR}"
    )
    return gaps.selectExpr(
        STATION_ID, "last_before", "ts AS first_after", f"{hours} AS gap_hours"
    )


def reading_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a zero-based chronological index, both globally and per station.

    Null timestamps sort last, and ties are broken by ``reading_id``.
    """
    df = _load_readings(spark, data_dir).selectExpr(
        "reading_id",
        *READING_KEY,
        f"coalesce({epoch_micros('ts')}, {_MAX_TIME_SENTINEL}) AS moment",
    )
    order_by = ["moment", "reading_id"]
    row_count = df.count()
    indexed_df, _ = with_row_index(
        df, ChunkBoundaries.plan(df, None, order_by, row_count)
    )
    chunks = ChunkBoundaries.plan(df, STATION_ID, order_by, row_count)
    return with_running_aggregates(
        indexed_df, chunks, {"position": RunningAggregate("sum", "1")}
    ).selectExpr(
        "reading_id", *READING_KEY, "row_index", "position - 1 AS station_index"
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _compute_window_features(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str],
    columns: Mapping[str, BoundedWindow],
) -> DataFrame:
    return with_window_columns(
        *build_reading_series(_load_readings(spark, data_dir), measures), columns
    )
