"""DuckDB SQL equivalents of the ``ingest`` plans."""

from seriesforge.columns import AIR_MEASURES, MEASURES, WEATHER_MEASURES
from seriesforge.plans.shared_sql import (
    FORECAST_ITEMS,
    LIVE_ROWS,
    POLLUTION_ITEMS,
    USABLE_FORECAST_ITEMS,
    WEATHER_ITEMS,
    each,
    parse_json_sql,
)


def _latest_entries_sql(entries: str) -> str:
    return f"""(
        SELECT * FROM {entries}
        QUALIFY row_number() OVER (
            PARTITION BY station_id, ts
            ORDER BY fetched_at DESC, response_id DESC, item_pos DESC) = 1)"""


def _response_validation_sql(
    source: str, items: str, required_columns: tuple[str, ...]
) -> str:
    return f"""
        SELECT '{source}' AS source, response_id, station_id,
               CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                    WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
                    WHEN listed IS NULL THEN 'empty'
                    WHEN deficient > 0 THEN 'incomplete' ELSE 'ok' END AS verdict,
               coalesce(listed, 0) AS entries, coalesce(deficient, 0) AS deficient_entries
        FROM {source}_responses LEFT JOIN (
            SELECT response_id, count(*) AS listed,
                   count(*) FILTER ({each("{c} IS NULL", required_columns, " OR ")}) AS deficient
            FROM {items} GROUP BY ALL) USING (response_id)"""


STATION_COORDINATES = f"""
    SELECT station_id, city, coalesce(json_array_length(doc), 0)::INT AS hits,
           (doc->>'$[0].lat')::DOUBLE AS lat, (doc->>'$[0].lon')::DOUBLE AS lon,
           lat + lon IS NOT NULL AS located
    FROM (SELECT *, {parse_json_sql("geocode")} AS doc FROM stations)"""

POLLUTION_HISTORY_ROWS = f"SELECT * EXCLUDE (fetched_at) FROM {POLLUTION_ITEMS}"

WEATHER_HISTORY_ROWS = f"""
    SELECT response_id, item_pos, station_id, ts, epoch(ts)::BIGINT AS epoch_seconds,
           {", ".join(WEATHER_MEASURES)}
    FROM {WEATHER_ITEMS}"""

WEATHER_FORECAST_ROWS = f"SELECT * FROM {USABLE_FORECAST_ITEMS}"

LIVE_FEATURE_ROWS = f"SELECT * FROM {LIVE_ROWS}"

JOINED_READINGS = f"""
    SELECT station_id, ts, {", ".join(MEASURES)},
           pollution.response_id AS pollution_response_id,
           weather.response_id AS weather_response_id
    FROM {_latest_entries_sql(POLLUTION_ITEMS)} AS pollution
    JOIN {_latest_entries_sql(WEATHER_ITEMS)} AS weather USING (station_id, ts)"""

BACKFILLED_READINGS = f"""
    SELECT * EXCLUDE (pollution_response_id, weather_response_id) FROM ({JOINED_READINGS})
    WHERE ts::DATE BETWEEN DATE '2024-03-31' - 180 AND DATE '2024-03-31'
      AND station_id IN (SELECT station_id FROM ({STATION_COORDINATES}) WHERE located)"""

BACKFILL_COVERAGE = f"""
    SELECT station_id, ts::DATE AS obs_date, count(has_pollution + has_weather) AS matched,
           count(*) - count(has_weather) AS pollution_only,
           count(*) - count(has_pollution) AS weather_only
    FROM (SELECT DISTINCT station_id, ts, 1 AS has_pollution FROM {POLLUTION_ITEMS})
    FULL JOIN (SELECT DISTINCT station_id, ts, 1 AS has_weather FROM {WEATHER_ITEMS})
         USING (station_id, ts)
    WHERE ts IS NOT NULL GROUP BY ALL"""

RESPONSE_VALIDATION_RESULTS = " UNION ALL ".join(
    [
        _response_validation_sql("pollution", POLLUTION_ITEMS, ("ts", *AIR_MEASURES)),
        _response_validation_sql("weather", WEATHER_ITEMS, ("ts", *WEATHER_MEASURES)),
        _response_validation_sql(
            "forecast", FORECAST_ITEMS, ("datetime", *WEATHER_MEASURES)
        ),
    ]
)
