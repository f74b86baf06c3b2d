"""Parsers for JSON responses from the geocoding, pollution and weather APIs.

Bodies are parsed in the JVM with explicit schemas. Truncated or invalid JSON yields no data,
even if part of it is parseable. All functions also support streaming DataFrames.
"""

from pyspark.sql import DataFrame

from seriesforge.columns import (
    AIR_MEASURES,
    POLLUTANT_FEATURES,
    POLLUTANTS,
    WEATHER_MEASURES,
)
from seriesforge.functions.clock import from_epoch, to_local_time, parse_iso_minute
from seriesforge.functions.projection import (
    alias_expressions,
    evaluate_once,
    with_columns,
)
from seriesforge.functions.weather import hourly_rain, mps_to_kph

HTTP_OK = 200

# API field names for the six pollutants and the four hourly weather arrays.
COMPONENTS = ("pm2_5", "pm10", "no2", "o3", "so2", "co")
WEATHER_ARRAYS = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
)

GEOCODE_BODY = "array<struct<lat: double, lon: double>>"
POLLUTION_BODY = (
    "list array<struct<dt: bigint, main: struct<aqi: bigint>, "
    f"components: struct<{', '.join(f'{name}: double' for name in COMPONENTS)}>>>"
)
WEATHER_BODY = (
    "hourly struct<time: array<string>, temperature_2m: array<double>, "
    "relative_humidity_2m: array<bigint>, wind_speed_10m: array<double>, "
    "precipitation: array<double>>"
)
FORECAST_BODY = (
    "list array<struct<dt: bigint, main: struct<temp: double, humidity: bigint>, "
    "wind: struct<speed: double>, rain: struct<`3h`: double>>>"
)
LIVE_WEATHER_BODY = (
    "main struct<temp: double, humidity: bigint>, wind struct<speed: double>, "
    "rain struct<`1h`: double>"
)

_STRICT_JSON = (
    "map('columnNameOfCorruptRecord', 'unreadable', "
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _air_measure_exprs(entry: str) -> dict[str, str]:
    fields = (
        f"{entry}.main.aqi",
        *(f"{entry}.components.{name}" for name in COMPONENTS),
    )
    return dict(zip(AIR_MEASURES, fields, strict=True))


def _zip_weather_arrays() -> str:
    """Return SQL that zips the hourly arrays to the length of ``time``, padding with nulls."""
    arrays = ", ".join(
        f"coalesce(body.hourly.{name}, array())" for name in WEATHER_ARRAYS
    )
    return f"slice(arrays_zip(body.hourly.time, {arrays}), 1, size(body.hourly.time))"


class PayloadSpec:
    """An API response's schema, its array of entries and the columns to extract from each entry."""

    def __init__(self, schema: str, entries_expr: str, columns: dict[str, str]):
        self._schema = schema
        self._entries = entries_expr
        self._columns = columns

    def rows(self, responses_df: DataFrame, complete_only: bool = False) -> DataFrame:
        """Explode successful, well-formed responses to one row per entry, indexed by ``item_pos``.

        With ``complete_only``, the whole response is dropped if any entry is incomplete. Columns
        other than ``http_status`` and ``body`` are passed through.
        """
        parsed_df = parse_json(
            responses_df.filter(f"http_status = {HTTP_OK}"), "body", self._schema
        )
        if complete_only:
            parsed_df = parsed_df.filter(
                f"NOT exists({self._entries}, {self._is_deficient})"
            )
        cols = [
            name for name in responses_df.columns if name not in ("http_status", "body")
        ]
        entries_df = parsed_df.selectExpr(
            *cols, f"posexplode({self._entries}) AS (item_pos, entry)"
        )
        return entries_df.selectExpr(
            *cols, "item_pos", *alias_expressions(self._columns)
        )

    def verdicts(self, responses_df: DataFrame) -> DataFrame:
        """Classify each response as failed, malformed, empty, incomplete or ok."""
        status_df = responses_df.selectExpr(
            "response_id",
            "station_id",
            f"http_status <=> {HTTP_OK} AS succeeded",
            "body AS text",
            f"IF(http_status = {HTTP_OK}, body, NULL) AS body",
        )
        counts_df = parse_json(status_df, "body", self._schema).selectExpr(
            "*",
            f"coalesce(array_size({self._entries}), 0L) AS entries",
            f"coalesce(array_size(filter({self._entries}, {self._is_deficient})), 0L)"
            " AS deficient_entries",
        )
        verdict_expr = """CASE
            WHEN NOT succeeded THEN 'failed'
            WHEN body IS NULL AND try_parse_json(text) IS NULL THEN 'malformed'
            WHEN entries = 0 THEN 'empty'
            WHEN deficient_entries > 0 THEN 'incomplete'
            ELSE 'ok' END AS verdict"""
        return counts_df.selectExpr(
            "response_id", "station_id", verdict_expr, "entries", "deficient_entries"
        )

    @property
    def _is_deficient(self) -> str:
        return "entry -> " + " OR ".join(
            f"{expr} IS NULL" for expr in self._columns.values()
        )


POLLUTION_HISTORY = PayloadSpec(
    POLLUTION_BODY,
    "body.list",
    {"ts": from_epoch("entry.dt"), **_air_measure_exprs("entry")},
)
WEATHER_HISTORY = PayloadSpec(
    WEATHER_BODY,
    _zip_weather_arrays(),
    {
        "ts": parse_iso_minute("entry.time"),
        **{name: f"entry.`{i}`" for i, name in enumerate(WEATHER_MEASURES, start=1)},
    },
)
WEATHER_FORECAST = PayloadSpec(
    FORECAST_BODY,
    "body.list",
    {
        "datetime": to_local_time(from_epoch("entry.dt")),
        "temp_c": "entry.main.temp",
        "humidity": "entry.main.humidity",
        "wind_speed_kph": mps_to_kph("entry.wind.speed"),
        "precipitation_mm": hourly_rain("entry.rain.`3h`", hours=3),
    },
)


def parse_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Replace a column of JSON objects with structs of the given schema, or null if malformed."""
    parsed_df = _with_parsed_json(df, column, f"{schema}, unreadable string")
    valid_struct_expr = "IF(_parsed.unreadable IS NULL, _parsed, NULL)"
    return with_columns(parsed_df, {column: valid_struct_expr}).drop("_parsed")


def parse_coordinates(stations_df: DataFrame) -> DataFrame:
    """Return each station's geocoding match count and the coordinates of its first match."""
    # Parse only arrays, since an error object would be read as a list with one match.
    json_array_expr = r"IF(geocode RLIKE r'^\s*\[', geocode, NULL)"
    return _with_parsed_json(stations_df, json_array_expr, GEOCODE_BODY).selectExpr(
        "station_id",
        "city",
        "coalesce(array_size(_parsed), 0) AS hits",
        "get(_parsed, 0).lat AS lat",
        "get(_parsed, 0).lon AS lon",
        "get(_parsed, 0).lat IS NOT NULL AND get(_parsed, 0).lon IS NOT NULL AS located",
    )


def parse_poll_aqi(polls_df: DataFrame) -> DataFrame:
    """Extract the AQI from each poll's first air quality entry, or null if it is missing."""
    return parse_json(polls_df, "air_body", POLLUTION_BODY).selectExpr(
        "poll_id",
        "station_id",
        "polled_at",
        "get(air_body.list, 0).main.aqi AS live_aqi",
    )


def parse_poll_snapshots(polls_df: DataFrame) -> DataFrame:
    """Parse each poll's measures into feature columns with a local timestamp.

    ``is_valid`` is true if the air quality and weather bodies supplied every measure.
    """
    air_exprs = _air_measure_exprs("get(air_body.list, 0)")
    measure_exprs = {
        "aqi": air_exprs["aqi"],
        **{
            name: air_exprs[raw]
            for raw, name in zip(POLLUTANTS, POLLUTANT_FEATURES, strict=True)
        },
        "temp_c": "weather_body.main.temp",
        "humidity": "weather_body.main.humidity",
        "wind_speed_kph": mps_to_kph("weather_body.wind.speed"),
        "precipitation_mm": hourly_rain("weather_body.rain.`1h`", hours=1),
    }
    parsed_df = parse_json(polls_df, "air_body", POLLUTION_BODY)
    return parse_json(parsed_df, "weather_body", LIVE_WEATHER_BODY).selectExpr(
        "poll_id",
        "station_id",
        f"{to_local_time('polled_at')} AS datetime",
        *alias_expressions(measure_exprs),
        " AND ".join(f"{expr} IS NOT NULL" for expr in measure_exprs.values())
        + " AS is_valid",
    )


def _with_parsed_json(df: DataFrame, json_expr: str, schema: str) -> DataFrame:
    parse_expr = f"from_json({json_expr}, '{schema}', {_STRICT_JSON})"
    return df.selectExpr("*", f"{evaluate_once(parse_expr)} AS _parsed")
