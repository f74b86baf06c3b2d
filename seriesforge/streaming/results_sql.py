"""DuckDB reference queries for each streaming job's output after all input is processed."""

from seriesforge.columns import MODEL_INPUTS, MEASURES
from seriesforge.plans.forecast_sql import ISSUED_FORECAST_POINTS
from seriesforge.plans.hourly_sql import (
    ALL_POLL_FEATURES,
    LIVE_HISTORY_COLUMNS,
    LIVE_HISTORY_WINDOWS,
)
from seriesforge.plans.ingest_sql import JOINED_READINGS
from seriesforge.plans.shared_sql import (
    DEDUPLICATED_LIVE_ROWS,
    LIVE_ROWS,
    LATEST_POLLS,
    POLL_AQI,
    SERIES,
    each,
    score_rows_sql,
    status_name,
    upsert_features_sql,
)

POLLED_FEATURE_TABLE = upsert_features_sql(ALL_POLL_FEATURES)

CURRENT_READINGS = f"""
    SELECT station_id, ts, reading_id, {", ".join(MEASURES)}, deliveries
    FROM {SERIES}
    JOIN (SELECT station_id, ts, count(*) AS deliveries FROM readings GROUP BY ALL)
         USING (station_id, ts)"""

HOURLY_MEANS = f"""
    SELECT station_id, date_trunc('hour', ts) AS hour_start, count(*) AS row_count,
           {each("avg({c}) AS {c}", MEASURES)}
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL"""

PAIRED_READINGS = f"SELECT * FROM ({JOINED_READINGS})"

LIVE_FEATURE_TABLE = f"""
    SELECT station_id, datetime, poll_id, aqi, {", ".join(MODEL_INPUTS)} FROM {DEDUPLICATED_LIVE_ROWS}"""

POLL_HISTORY_FEATURES = f"""
    SELECT station_id, datetime, aqi, {LIVE_HISTORY_COLUMNS}
    FROM {DEDUPLICATED_LIVE_ROWS} {LIVE_HISTORY_WINDOWS}"""

STATUS_BOARD = f"""
    SELECT station_id, polled_at, live_aqi, {status_name("live_aqi")} AS status, last_online_at
    FROM {LATEST_POLLS}
    LEFT JOIN (SELECT station_id, max(polled_at) AS last_online_at FROM {POLL_AQI}
               WHERE live_aqi BETWEEN 1 AND 5 GROUP BY ALL) USING (station_id)"""

POLL_SCORES = f"""
    SELECT poll_id, station_id, datetime, aqi, model_version, prediction FROM {score_rows_sql(LIVE_ROWS)}"""

FORECAST_ISSUES = f"""
    SELECT response_id, step, station_id, datetime, state_datetime, raw_aqi, aqi
    FROM {ISSUED_FORECAST_POINTS}"""

HAZARD_ALERTS = f"""
    WITH levels AS (
        SELECT * FROM {POLL_AQI} WHERE live_aqi BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY station_id, polled_at ORDER BY poll_id DESC) = 1),
    runs AS (
        SELECT *, count(*) FILTER (live_aqi < 5) OVER series AS run,
               lead(polled_at) OVER series AS next_at
        FROM levels WINDOW series AS (PARTITION BY station_id ORDER BY polled_at))
    SELECT station_id, min(polled_at) AS started_at, max(polled_at) AS last_hazardous_at,
           count(*) AS polls, last(next_at ORDER BY polled_at) AS cleared_at
    FROM runs WHERE live_aqi = 5 GROUP BY station_id, run"""
