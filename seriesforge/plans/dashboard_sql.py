"""DuckDB SQL equivalents of the ``dashboard`` plans."""

from seriesforge.columns import POLLUTANT_FEATURES
from seriesforge.plans.forecast_sql import AQI_FORECAST
from seriesforge.plans.shared_sql import (
    LATEST_STORED_ROWS,
    LATEST_POLLS,
    SERVED_VERSION,
    STORED_ROWS,
    each,
    status_name,
)

_VALID_AQI = "if(live_aqi BETWEEN 1 AND 5, live_aqi, NULL)"
_OVERVIEW_FILTER = "aqi IS NOT NULL AND datetime >= TIMESTAMP '2024-03-01 12:00:00'"

STATION_STATUS = f"""
    SELECT station_id, city, polled_at, live_aqi, {status_name("live_aqi")} AS status,
           coalesce(['#4ADE80', '#FACC15', '#FB923C', '#F87171', '#C084FC'][{_VALID_AQI}],
                    '#94A3B8') AS color
    FROM stations LEFT JOIN {LATEST_POLLS} USING (station_id)"""

HEALTH_ADVICE = f"""
    SELECT station_id, live_aqi,
           ['Good', 'Moderate', 'Sensitive', 'Unhealthy', 'Hazardous'][{_VALID_AQI}]
               AS guide_label,
           ['Safe for all outdoor activities.',
            'Sensitive groups (asthma/elderly) should limit exertion.',
            'Children & elderly should reduce outdoor play.',
            'Wear a mask. Avoid outdoor exercise completely.',
            'Emergency conditions. Stay indoors! Serious health risk.'][{_VALID_AQI}] AS advice
    FROM {LATEST_POLLS}"""

POLLUTANT_BARS = f"""
    SELECT station_id, pollutant, datetime, concentration,
           row_number() OVER (PARTITION BY station_id ORDER BY concentration NULLS LAST, place)::INT
               AS sort_order,
           CASE WHEN concentration < 50 THEN '#4ADE80' WHEN concentration < 100 THEN '#FACC15'
                WHEN concentration < 200 THEN '#FB923C' ELSE '#F87171' END AS color
    FROM (SELECT station_id, datetime, unnest(range(6)) AS place,
                 unnest(['PM2.5', 'PM10', 'NO2', 'O3', 'SO2', 'CO']) AS pollutant,
                 unnest([{", ".join(POLLUTANT_FEATURES)}]) AS concentration
          FROM {LATEST_STORED_ROWS})"""

CATEGORY_SHARES = f"""
    SELECT station_id, {status_name("level")} AS category, row_count,
           row_count / sum(row_count) OVER (PARTITION BY station_id) AS share,
           row_number() OVER (PARTITION BY station_id ORDER BY row_count DESC, level)::INT
               AS sort_order
    FROM (SELECT station_id, least(greatest(aqi, 1), 5) AS level, count(*) AS row_count
          FROM {STORED_ROWS} WHERE {_OVERVIEW_FILTER} GROUP BY ALL)"""

STATION_SUMMARY = f"""
    WITH served AS {SERVED_VERSION}
    SELECT station_id, city, live_aqi, status, (SELECT model_version FROM served) AS model_version,
           {each("(SELECT coalesce({c}, 0) FROM served) AS {c}", ("rmse", "mae", "r2"))},
           latest_datetime, coalesce(recent, 0) AS rows_30d, coalesce(points, 0) AS forecast_points,
           peak_aqi
    FROM ({STATION_STATUS})
    LEFT JOIN (SELECT station_id, max(datetime) AS latest_datetime,
                      count(*) FILTER ({_OVERVIEW_FILTER}) AS recent
               FROM {STORED_ROWS} GROUP BY ALL) USING (station_id)
    LEFT JOIN (SELECT station_id, count(*) AS points, max(aqi) AS peak_aqi
               FROM ({AQI_FORECAST}) GROUP BY ALL) USING (station_id)
    WHERE EXISTS (FROM served)"""
