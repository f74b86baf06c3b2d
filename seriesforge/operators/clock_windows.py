"""Time-based window features, computed in linear time regardless of reporting frequency.

Most stations use ``RANGE`` frames. These re-aggregate the whole frame for every row, which is
quadratic for a station that reports continuously. For such stations, time is divided into 12-hour
blocks, and each reading is replicated at offsets of +12 and +24 hours. For a timestamp in a block:

* the 12-hour window is the block's readings up to it, plus the block's +12h replicas after it;
* the 24-hour window is those readings, all the block's +12h replicas, and its +24h replicas after it.

Every window is thus one prefix and one suffix of a block. Two more replicas, at +1 and -24 hours,
align the lagged AQI and the target with the timestamps that need them.
"""

from functools import partial

from pyspark.sql import DataFrame

from seriesforge.columns import READING_KEY, STATION_ID
from seriesforge.functions.clock import MICROS_PER_HOUR, epoch_micros, add_hours
from seriesforge.functions.projection import aggregate
from seriesforge.operators.chunks import (
    ChunkBoundaries,
    get_long_series_threshold,
    repartition_by_row_count,
)
from seriesforge.operators.joins import split_apply_by_station
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.windows import RunningAggregate, with_running_aggregates
from seriesforge.workspace import materialise

# Up to this many rows per day, RANGE frames beat replication and the date range bounds series size.
MAX_FRAME_ROWS = 512

_REPLICA_OFFSET_HOURS = (0, 12, 24, 1, -24)
# Window length in hours -> replica offsets included in its prefix and in its suffix.
_WINDOW_PARTS = {12: ("0", "12"), 24: ("0, 12", "12, 24")}
_WINDOW_AGGREGATES = {
    "rows": ("sum", "1", 24),
    "aqi_sum": ("sum", "double(aqi)", 12),
    "aqi_count": ("sum", "int(aqi IS NOT NULL)", 12),
    "aqi_max": ("max", "aqi", 24),
    "pm25_sum": ("sum", "pm25", 24),
    "pm25_count": ("sum", "int(pm25 IS NOT NULL)", 24),
}


def compute_time_window_features(readings: DataFrame) -> DataFrame:
    """Compute the 1-hour AQI lag, 24-hour AQI lead, and 12- and 24-hour aggregates per series row."""
    timed = readings.filter("ts IS NOT NULL").select(
        *READING_KEY, "reading_id", "aqi", "pm25"
    )
    max_daily_rows = min(
        MAX_FRAME_ROWS, get_long_series_threshold(readings.sparkSession)
    )
    daily_counts = aggregate(timed, [STATION_ID, "date(ts)"], {"size": "count(*)"})
    dense_stations = (
        daily_counts.filter(f"size > {max_daily_rows}").select(STATION_ID).distinct()
    )
    return split_apply_by_station(
        timed,
        dense_stations,
        _compute_with_replicas,
        partial(_compute_with_range_frames, readings.count()),
    )


def _compute_with_range_frames(row_count: int, timed: DataFrame) -> DataFrame:
    hour = MICROS_PER_HOUR
    window_spec = f"PARTITION BY {STATION_ID} ORDER BY {epoch_micros('ts')} RANGE"
    over_12h, over_24h = (
        f"OVER ({window_spec} {hours * hour - 1} PRECEDING)" for hours in (12, 24)
    )

    def aqi_at_offset(offset: str) -> str:
        return f"max(aqi) OVER ({window_spec} BETWEEN {offset} AND {offset})"

    partitioned = repartition_by_row_count(timed, [STATION_ID], row_count)
    return keep_latest(partitioned, READING_KEY, ["reading_id"]).selectExpr(
        *READING_KEY,
        f"{aqi_at_offset(f'{hour} PRECEDING')} AS aqi_1h_ago",
        f"{aqi_at_offset(f'{24 * hour} FOLLOWING')} AS aqi_in_24h",
        f"count(*) {over_24h} AS rows_24h",
        f"avg(aqi) {over_12h} AS aqi_mean_12h",
        f"max(aqi) {over_24h} AS aqi_max_24h",
        f"avg(pm25) {over_24h} AS pm25_mean_24h",
    )


def _compute_with_replicas(timed: DataFrame) -> DataFrame:
    series = materialise(keep_latest(timed, READING_KEY, ["reading_id"]))
    chunks = ChunkBoundaries.plan(
        _replicate_at_offsets(series),
        STATION_ID,
        ["ts"],
        len(_REPLICA_OFFSET_HOURS) * series.count(),
    )
    replicas = _replicate_at_offsets(series).selectExpr(
        "*", "2 * unix_date(date(ts)) + hour(ts) div 12 AS block"
    )

    timestamp_aggs = {
        "is_reading": "bool_or(delay = 0)",
        "aqi_1h_ago": "max(IF(delay = 1, aqi, NULL))",
        "aqi_in_24h": "max(IF(delay = -24, aqi, NULL))",
    }
    running_aggs = {}
    for name, (function, expr, hours) in _WINDOW_AGGREGATES.items():
        prefix_offsets, suffix_offsets = _WINDOW_PARTS[hours]
        timestamp_aggs[f"_prefix_{name}"] = (
            f"{function}(IF(delay IN ({prefix_offsets}), {expr}, NULL))"
        )
        timestamp_aggs[f"_suffix_{name}"] = (
            f"{function}(IF(delay IN ({suffix_offsets}), {expr}, NULL))"
        )
        running_aggs[f"prefix_{name}"] = RunningAggregate(function, f"_prefix_{name}")
        running_aggs[f"suffix_{name}"] = RunningAggregate(
            function, f"_suffix_{name}", later=True, include_own=False
        )

    partition_cols = (*chunks.partition, "block")
    partitioned = repartition_by_row_count(
        chunks.assign(replicas), partition_cols, chunks.row_count
    )
    per_timestamp = aggregate(partitioned, [*partition_cols, "ts"], timestamp_aggs)
    return (
        with_running_aggregates(per_timestamp, chunks, running_aggs, within=["block"])
        .filter("is_reading")
        .selectExpr(
            STATION_ID,
            "ts",
            "aqi_1h_ago",
            "aqi_in_24h",
            f"{_window_sum('rows')} AS rows_24h",
            f"try_divide({_window_sum('aqi_sum')}, {_window_sum('aqi_count')}) AS aqi_mean_12h",
            "greatest(prefix_aqi_max, suffix_aqi_max) AS aqi_max_24h",
            f"try_divide({_window_sum('pm25_sum')}, {_window_sum('pm25_count')}) AS pm25_mean_24h",
        )
    )


def _replicate_at_offsets(rows: DataFrame) -> DataFrame:
    replica_exprs = (
        f"struct({offset} AS delay, {add_hours('ts', offset)} AS ts)"
        for offset in _REPLICA_OFFSET_HOURS
    )
    return rows.selectExpr(
        STATION_ID, "aqi", "pm25", f"inline(array({', '.join(replica_exprs)}))"
    )


def _window_sum(name: str) -> str:
    return f"(coalesce(prefix_{name}, 0) + coalesce(suffix_{name}, 0))"
