"""Build per-station time series from readings and derive features from them.

Offsets and windows are row-based, so a "24-hour" window spans more time if the data has gaps. See
``clock_windows`` for time-based features.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from seriesforge.columns import (
    AIR_MEASURES,
    POLLUTANT_TO_FEATURE,
    FEATURE_ROW_COLUMNS,
    MEASURES,
    STATION_ID,
    TARGET,
    WEATHER_MEASURES,
)
from seriesforge.functions.clock import calendar_parts
from seriesforge.functions.numbers import relative_change
from seriesforge.functions.projection import alias_expressions
from seriesforge.functions.weather import interaction_features
from seriesforge.operators.chunks import CHUNK, ChunkBoundaries
from seriesforge.operators.cleaning import null_cells
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.windows import (
    BoundedWindow,
    RunningAggregate,
    lag,
    last_non_null,
    lead,
    rolling,
    strict_rolling,
    with_window_columns,
    with_running_aggregates,
)

DAY_ROWS = 24
HALF_DAY_ROWS = 12
# The hourly job's lookback, in rows.
LIVE_HISTORY_ROWS = 48


def build_reading_series(
    readings: DataFrame, measures: Sequence[str], overlap: int = 0
) -> tuple[DataFrame, ChunkBoundaries]:
    """Return the latest reading per station and non-null timestamp, and the chunk boundaries.

    With ``overlap``, rows near a chunk boundary are duplicated. Pass the result to
    ``with_window_columns``, which drops the duplicates; its frames must fit within the overlap.
    """
    timestamped = readings.filter("ts IS NOT NULL").select(
        STATION_ID, "ts", "reading_id", *measures
    )
    if overlap:
        chunks = ChunkBoundaries.plan_overlapping(
            timestamped, STATION_ID, ["ts"], overlap
        )
    else:
        chunks = ChunkBoundaries.plan(
            timestamped, STATION_ID, ["ts"], row_count=readings.count()
        )
    deduplicate = partial(
        keep_latest, key=(STATION_ID, CHUNK, "ts"), order=["reading_id"]
    )
    return chunks.gather(timestamped, deduplicate).drop("reading_id"), chunks


def with_derived_inputs(df: DataFrame) -> DataFrame:
    """Add calendar features derived from ``datetime`` and the two interaction features."""
    return df.selectExpr(
        "*", *alias_expressions(calendar_parts("datetime") | interaction_features())
    )


def daily_pollutant_windows() -> dict[str, BoundedWindow]:
    """Return each pollutant's strict 24-row rolling mean and max windows, keyed by feature name."""
    return {
        f"{feature}_rolling_{function}_24h": strict_rolling(
            function, pollutant, DAY_ROWS
        )
        for pollutant, feature in POLLUTANT_TO_FEATURE.items()
        for function in ("mean", "max")
    }


def with_aqi_changes(series: DataFrame, chunks: ChunkBoundaries) -> DataFrame:
    """Add ``aqi_change`` and ``aqi_pct_change``; the latter forward-fills nulls first."""
    non_null_aqi_expr = "IF(aqi IS NULL, NULL, struct(ts, aqi))"
    windowed = with_running_aggregates(
        series,
        chunks,
        {
            "_previous": RunningAggregate("max", "struct(ts, aqi)", include_own=False),
            "_known": RunningAggregate("max", non_null_aqi_expr, include_own=False),
        },
    )
    return windowed.selectExpr(
        "* EXCEPT (_previous, _known)",
        "double(aqi) - _previous.aqi AS aqi_change",
        f"{relative_change('coalesce(aqi, _known.aqi)', '_known.aqi')} AS aqi_pct_change",
    )


def build_feature_candidates(readings: DataFrame) -> DataFrame:
    """Compute all features and two completeness flags for every series row.

    ``has_window``: the row ends a full 24-row window and has 24 following rows. ``is_complete``:
    in addition, that window has no null air measures and the row has no null features.
    """
    series, chunks = build_reading_series(readings, MEASURES, overlap=DAY_ROWS)
    windowed = with_window_columns(
        series,
        chunks,
        {
            "aqi_lag_1": lag("double(aqi)"),
            "aqi_roll_max_24h": rolling("max", "double(aqi)", DAY_ROWS),
            TARGET: lead("double(aqi)", DAY_ROWS),
            "_air_gaps": rolling("sum", null_cells(AIR_MEASURES), DAY_ROWS),
            "_day_start": lag("ts", DAY_ROWS - 1),
            "_next_day": lead("ts", DAY_ROWS),
        },
    )
    features = with_derived_inputs(
        windowed.withColumnsRenamed({"ts": "datetime", **POLLUTANT_TO_FEATURE})
    )
    return features.selectExpr(
        "*",
        "aqi - aqi_lag_1 AS aqi_change",
        f"{relative_change('aqi', 'aqi_lag_1')} AS aqi_pct_change",
        "_day_start IS NOT NULL AND _next_day IS NOT NULL AS has_window",
    ).selectExpr(
        *FEATURE_ROW_COLUMNS,
        "has_window",
        f"has_window AND _air_gaps + {null_cells((*WEATHER_MEASURES, TARGET, 'aqi_pct_change'))} = 0"
        " AS is_complete",
    )


def build_complete_features(readings: DataFrame) -> DataFrame:
    """Build training features. Incomplete rows are dropped but still count in other rows' windows."""
    return (
        build_feature_candidates(readings)
        .filter("is_complete")
        .selectExpr(*FEATURE_ROW_COLUMNS)
    )


def with_live_history_features(df: DataFrame, chunks: ChunkBoundaries) -> DataFrame:
    """Add the hourly job's four history features, using available rows and defaulting to 0."""
    windowed = with_window_columns(
        df,
        chunks,
        {
            "_previous": lag("double(aqi)"),
            "_peak": rolling("max", "double(aqi)", DAY_ROWS),
            "_known": last_non_null("aqi", LIVE_HISTORY_ROWS),
        },
    )
    history_exprs = {
        "aqi_lag_1": "_previous",
        "aqi_roll_max_24h": "_peak",
        "aqi_change": "aqi - _previous",
        "aqi_pct_change": relative_change("aqi", "_known"),
    }
    return windowed.selectExpr(
        "* EXCEPT (_previous, _peak, _known)",
        *alias_expressions(
            {name: f"coalesce({expr}, 0)" for name, expr in history_exprs.items()}
        ),
    )
