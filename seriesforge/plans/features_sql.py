"""DuckDB SQL equivalents of the ``features`` plans, using standard windows over entire series."""

from seriesforge.columns import (
    POLLUTANT_TO_FEATURE,
    FEATURE_ROW_COLUMNS,
    POLLUTANT_FEATURES,
)
from seriesforge.plans.profiling_sql import cap_outliers_sql, aqi_correlations_sql
from seriesforge.plans.shared_sql import DERIVED_INPUTS, SERIES, pct_change_sql

_WINDOWS = """
    WINDOW series AS (PARTITION BY station_id ORDER BY ts),
           half_day AS (series ROWS 11 PRECEDING), whole_day AS (series ROWS 23 PRECEDING)"""

_RENAMED_SERIES = f"""(
    SELECT * RENAME ({", ".join(f"{name} AS {feature}" for name, feature in POLLUTANT_TO_FEATURE.items())})
    FROM {SERIES})"""


def _pollutant_windows(series_sql: str) -> str:
    columns = ", ".join(
        f"if(count({name}) OVER whole_day = 24, {agg_func}({name}) OVER whole_day, NULL)"
        f" AS {name}_rolling_{agg_func}_24h"
        for name in POLLUTANT_FEATURES
        for agg_func in ("mean", "max")
    )
    return f"SELECT station_id, ts, {columns} FROM {series_sql} {_WINDOWS}"


COMPLETE_FEATURES = f"""
    SELECT * FROM (
        SELECT {", ".join(FEATURE_ROW_COLUMNS)} FROM (
            SELECT *, ts AS datetime, {DERIVED_INPUTS},
                   lag(aqi::DOUBLE) OVER series AS aqi_lag_1,
                   max(aqi::DOUBLE) OVER whole_day AS aqi_roll_max_24h,
                   aqi - aqi_lag_1 AS aqi_change,
                   {pct_change_sql("aqi", "aqi_lag_1")} AS aqi_pct_change,
                   lead(aqi::DOUBLE, 24) OVER series AS target_aqi_24h
            FROM {_RENAMED_SERIES} {_WINDOWS}
            QUALIFY count(aqi + {" + ".join(POLLUTANT_FEATURES)}) OVER whole_day = 24))
    WHERE COLUMNS(*) IS NOT NULL"""

ROW_COUNTS_BY_STAGE = f"""
    SELECT station_id, count(*) AS raw_rows, count(ts) AS timed_rows,
           count(DISTINCT ts) AS series_rows, greatest(series_rows - 47, 0) AS window_rows,
           coalesce(max(kept), 0) AS feature_rows
    FROM readings
    LEFT JOIN (SELECT station_id, count(*) AS kept FROM ({COMPLETE_FEATURES}) GROUP BY ALL)
         USING (station_id)
    GROUP BY station_id"""

FEATURE_CORRELATIONS = aqi_correlations_sql(COMPLETE_FEATURES)

CALENDAR_AND_INTERACTIONS = """
    SELECT reading_id, station_id, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day,
           hour(ts) AS hour, minute(ts) AS minute, isodow(ts) - 1 AS day_of_week,
           dayname(ts) AS day_name, temp_c * humidity AS temp_humid_interaction,
           wind_speed_kph * pm25 AS wind_pollution_interaction
    FROM readings"""

LAGS_AND_TARGET = f"""
    SELECT station_id, ts, aqi, lag(aqi::DOUBLE) OVER series AS aqi_lag_1,
           lag(aqi::DOUBLE, 3) OVER series AS aqi_lag_3,
           lead(aqi::DOUBLE, 24) OVER series AS target_aqi_24h
    FROM {SERIES} {_WINDOWS}"""

AQI_CHANGES = f"""
    SELECT station_id, ts, aqi, aqi::DOUBLE - lag(aqi) OVER series AS aqi_change,
           {pct_change_sql("filled", "(lag(filled) OVER series)")} AS aqi_pct_change
    FROM (SELECT *,
                 last_value(aqi IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY ts) AS filled
          FROM {SERIES})
    {_WINDOWS}"""

ROLLING_AQI = f"""
    SELECT station_id, ts,
           if(count(aqi) OVER half_day = 12, avg(aqi) OVER half_day, NULL) AS aqi_roll_12h,
           if(count(aqi) OVER whole_day = 24, max(aqi::DOUBLE) OVER whole_day, NULL)
               AS aqi_roll_max_24h,
           max(aqi::DOUBLE) OVER whole_day AS aqi_roll_max_24h_live
    FROM {SERIES} {_WINDOWS}"""

ROLLING_POLLUTANTS = _pollutant_windows(_RENAMED_SERIES)

CAPPED_ROLLING_POLLUTANTS = _pollutant_windows(
    cap_outliers_sql(_RENAMED_SERIES, POLLUTANT_FEATURES, "PARTITION BY station_id")
)

CLOCK_WINDOWS = f"""
    SELECT station_id, ts,
           max(aqi) OVER (series RANGE BETWEEN INTERVAL 1 HOUR PRECEDING
                                           AND INTERVAL 1 HOUR PRECEDING) AS aqi_1h_ago,
           max(aqi) OVER (series RANGE BETWEEN INTERVAL 24 HOUR FOLLOWING
                                           AND INTERVAL 24 HOUR FOLLOWING) AS aqi_in_24h,
           count(*) OVER whole_day AS rows_24h, avg(aqi) OVER half_day AS aqi_mean_12h,
           max(aqi) OVER whole_day AS aqi_max_24h, avg(pm25) OVER whole_day AS pm25_mean_24h
    FROM {SERIES}
    WINDOW series AS (PARTITION BY station_id ORDER BY ts),
           half_day AS (series RANGE INTERVAL '11:59:59.999999' PRECEDING),
           whole_day AS (series RANGE INTERVAL '23:59:59.999999' PRECEDING)"""

SERIES_GAPS = f"""
    SELECT station_id, lag(ts) OVER series AS last_before, ts AS first_after,
           epoch(ts - last_before) / 3600 AS gap_hours
    FROM {SERIES} {_WINDOWS} QUALIFY gap_hours > 1"""

TIME_INDEX = """
    SELECT reading_id, station_id, ts,
           row_number() OVER (ORDER BY ts NULLS LAST, reading_id) - 1 AS row_index,
           row_number() OVER (PARTITION BY station_id ORDER BY ts NULLS LAST, reading_id) - 1
               AS station_index
    FROM readings"""
