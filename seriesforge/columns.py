"""Column names and types shared by readings, feature rows and models."""

from collections.abc import Iterable

STATION_ID = "station_id"

# Measures in each reading: the AQI level, six pollutant concentrations in µg/m³ and the weather.
POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")
WEATHER_MEASURES = ("temp_c", "humidity", "wind_speed_kph", "precipitation_mm")
AIR_MEASURES = ("aqi", *POLLUTANTS)
MEASURES = (*AIR_MEASURES, *WEATHER_MEASURES)
READING_KEY = (STATION_ID, "ts")

# Pollutant column names in the feature table. Stored tables and models rely on these spellings.
POLLUTANT_FEATURES = (
    "pm2_5",
    "pm10",
    "nitrogen_dioxide",
    "ozone",
    "sulphor_dioxide",
    "carbon_monooxide",
)
POLLUTANT_TO_FEATURE = dict(zip(POLLUTANTS, POLLUTANT_FEATURES, strict=True))

CALENDAR_FEATURES = ("year", "month", "day", "hour", "day_of_week")
INTERACTION_FEATURES = ("temp_humid_interaction", "wind_pollution_interaction")
MODEL_INPUTS = (
    *POLLUTANT_FEATURES,
    *WEATHER_MEASURES,
    *CALENDAR_FEATURES,
    *INTERACTION_FEATURES,
)
HISTORY_FEATURES = ("aqi_lag_1", "aqi_roll_max_24h", "aqi_change", "aqi_pct_change")
TARGET = "target_aqi_24h"
FEATURES = ("aqi", *MODEL_INPUTS, *HISTORY_FEATURES, TARGET)
FEATURE_KEY = (STATION_ID, "datetime")
FEATURE_ROW_COLUMNS = (*FEATURE_KEY, *FEATURES)

_COLUMN_TYPES = {
    **dict.fromkeys((*MEASURES, *FEATURES), "double"),
    **dict.fromkeys((STATION_ID, "aqi", "humidity", *CALENDAR_FEATURES), "bigint"),
    **dict.fromkeys(("ts", "datetime"), "timestamp_ntz"),
}


def sql_type(column: str) -> str:
    """Return the SQL type of a key, measure or feature column."""
    return _COLUMN_TYPES[column]


def build_ddl_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given key, measure and feature columns."""
    return ", ".join(f"{column} {sql_type(column)}" for column in columns)
