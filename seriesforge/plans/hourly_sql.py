"""DuckDB SQL equivalents of the ``hourly`` plans."""

from seriesforge.columns import MODEL_INPUTS
from seriesforge.plans.shared_sql import (
    DEDUPLICATED_LIVE_ROWS,
    STORED_ROWS,
    pct_change_sql,
)

LIVE_HISTORY_COLUMNS = f"""
    coalesce(lag(aqi::DOUBLE) OVER series, 0) AS aqi_lag_1,
    max(aqi::DOUBLE) OVER (series ROWS 23 PRECEDING) AS aqi_roll_max_24h,
    coalesce(aqi::DOUBLE - lag(aqi) OVER series, 0) AS aqi_change,
    coalesce({pct_change_sql("aqi", "(last_value(aqi IGNORE NULLS) OVER history)")}, 0)
        AS aqi_pct_change"""

LIVE_HISTORY_WINDOWS = """
    WINDOW series AS (PARTITION BY station_id ORDER BY datetime),
           history AS (series ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)"""


def _feature_rows_sql(new_rows_query: str) -> str:
    return f"""
        WITH new_rows AS ({new_rows_query})
        SELECT station_id, datetime, aqi, {", ".join(MODEL_INPUTS)}, {LIVE_HISTORY_COLUMNS},
               0::DOUBLE AS target_aqi_24h
        FROM (SELECT * FROM new_rows UNION ALL BY NAME
              SELECT station_id, datetime, aqi
              FROM {STORED_ROWS} ANTI JOIN new_rows USING (station_id, datetime))
        {LIVE_HISTORY_WINDOWS} QUALIFY poll_id IS NOT NULL"""


LATEST_POLL_FEATURES = _feature_rows_sql(f"""SELECT * FROM {DEDUPLICATED_LIVE_ROWS}
        QUALIFY datetime = max(datetime) OVER (PARTITION BY station_id)""")

MISSED_POLL_FEATURES = _feature_rows_sql(
    f"""SELECT * FROM {DEDUPLICATED_LIVE_ROWS} AS live ANTI JOIN feature_store AS kept
        ON kept.station_id = live.station_id AND kept.datetime >= live.datetime"""
)

ALL_POLL_FEATURES = _feature_rows_sql(f"SELECT * FROM {DEDUPLICATED_LIVE_ROWS}")

BACKFILLED_TARGETS = f"""
    SELECT * EXCLUDE (day_later) REPLACE (day_later::DOUBLE AS target_aqi_24h)
    FROM (SELECT *, lead(aqi, 24) OVER (PARTITION BY station_id ORDER BY datetime) AS day_later
          FROM {STORED_ROWS} QUALIFY day_later > 0 AND coalesce(target_aqi_24h, 0) = 0)"""
