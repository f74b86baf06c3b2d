"""DuckDB SQL equivalents of the ``forecast`` plans."""

from seriesforge.columns import MODEL_INPUTS, POLLUTANT_FEATURES
from seriesforge.plans.shared_sql import (
    DERIVED_INPUTS,
    LATEST_STORED_ROWS,
    POLL_AQI,
    STORED_ROWS,
    USABLE_FORECAST_ITEMS,
    each,
    score_rows_sql,
)


def _scenario_inputs_sql(states_sql: str) -> str:
    """Build SQL for the model inputs of each response matched to a feature row in ``states_sql``."""
    return f"""(
        SELECT *, {DERIVED_INPUTS} FROM {USABLE_FORECAST_ITEMS}
        JOIN (SELECT response_id, datetime AS state_datetime,
                     {each("coalesce({c}, 0) AS {c}", POLLUTANT_FEATURES)} FROM {states_sql})
             USING (response_id)
        WHERE datetime - INTERVAL 5 HOUR <= fetched_at + INTERVAL 72 HOUR)"""


def _predictions_sql(inputs_sql: str) -> str:
    """Build SQL that adds the served model's raw and clipped AQI to each forecast step."""
    return f"""(
        SELECT *, prediction AS raw_aqi, least(greatest(prediction, 1), 5) AS aqi
        FROM {score_rows_sql(inputs_sql)})"""


_CURRENT_SCENARIOS = _scenario_inputs_sql(
    f"""(SELECT * FROM forecast_responses JOIN {LATEST_STORED_ROWS} USING (station_id)
         QUALIFY row_number() OVER (PARTITION BY station_id
                                    ORDER BY fetched_at DESC, response_id DESC) = 1)"""
)

_STATE_AT_ISSUE = f"""(
    SELECT response_id, kept.* FROM forecast_responses AS landed ASOF JOIN {STORED_ROWS} AS kept
    ON kept.station_id = landed.station_id
       AND landed.fetched_at + INTERVAL 5 HOUR >= kept.datetime)"""

ISSUED_FORECAST_POINTS = _predictions_sql(_scenario_inputs_sql(_STATE_AT_ISSUE))

SCENARIO_INPUTS = f"""
    SELECT station_id, step, datetime, state_datetime, {", ".join(MODEL_INPUTS)}
    FROM {_CURRENT_SCENARIOS}"""

AQI_FORECAST = f"""
    SELECT station_id, step, datetime, model_version, raw_aqi, aqi, temp_c, wind_speed_kph, humidity
    FROM {_predictions_sql(_CURRENT_SCENARIOS)}"""

FORECAST_MARKERS = f"""
    SELECT station_id, (place // 2)::INT AS marker_index, datetime, aqi
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY step) AS place
          FROM ({AQI_FORECAST}))
    WHERE place % 2 = 1"""

DAILY_FORECAST_PEAKS = f"""
    SELECT station_id, datetime::DATE AS local_date, count(*) AS points, max(aqi) AS peak_aqi,
           round_even(max(aqi), 0)::INT AS max_aqi
    FROM {_predictions_sql(_CURRENT_SCENARIOS)}
    WHERE local_date > (fetched_at + INTERVAL 5 HOUR)::DATE GROUP BY station_id, local_date
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY local_date) <= 3"""

ERRORS_BY_STEP = f"""
    SELECT step, count(*) AS points, avg(aqi - polled) AS bias,
           sqrt(avg((aqi - polled) ** 2)) AS rmse
    FROM (SELECT *, date_trunc('hour', datetime) AS local_hour FROM {ISSUED_FORECAST_POINTS})
    JOIN (SELECT station_id, date_trunc('hour', polled_at + INTERVAL 5 HOUR) AS local_hour,
                 avg(live_aqi) AS polled
          FROM {POLL_AQI} WHERE live_aqi BETWEEN 1 AND 5 GROUP BY ALL)
         USING (station_id, local_hour)
    GROUP BY step"""
