"""DuckDB subqueries and SQL helpers shared by the ``_sql`` modules."""

from collections.abc import Iterable

from seriesforge.columns import FEATURES, MODEL_INPUTS, MEASURES, sql_type


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(c=name) for name in names)


def parse_json_sql(column: str) -> str:
    """Build an expression that parses a string column as JSON, returning null if malformed."""
    return f"(CASE WHEN json_valid({column}) THEN {column} END)::JSON"


def pct_change_sql(current: str, previous: str) -> str:
    """Build a relative change expression. IEEE division can yield infinity; NaN becomes null."""
    return f"nullif({current}::DOUBLE / {previous}::DOUBLE - 1, 'NaN'::DOUBLE)"


def status_name(aqi: str) -> str:
    """Build an expression mapping AQI 1-5 to its status label and anything else to ``Offline``."""
    labels = "['Good', 'Fair', 'Moderate', 'Poor', 'Hazardous']"
    return f"CASE WHEN {aqi} BETWEEN 1 AND 5 THEN {labels}[{aqi}] ELSE 'Offline' END"


def _unnest_items_sql(table: str) -> str:
    return f"""(
        SELECT * EXCLUDE (items), generate_subscripts(items, 1)::INT - 1 AS item_pos,
               unnest(items) AS item
        FROM (SELECT * EXCLUDE (body), json_extract({parse_json_sql("body")}, '$.list[*]') AS items
              FROM {table} WHERE http_status = 200))"""


def _csv_lines_sql(
    files: str, time_header: str, time_column: str, numeric_columns: Iterable[str]
) -> str:
    def cast_column_sql(name: str) -> str:
        value_expr = f"try_cast(cells[list_position(header, '{name}')] AS DOUBLE)"
        integer_check = (
            f" AND {value_expr} = floor({value_expr})"
            if sql_type(name) == "bigint"
            else ""
        )
        return f"(CASE WHEN isfinite({value_expr}){integer_check} THEN {value_expr} END)::{sql_type(name)} AS {name}"

    return f"""(
        SELECT file_id, line_no, station_id, header, cells,
               try_strptime(cells[list_position(header, '{time_header}')],
                            ['%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) AS {time_column},
               {", ".join(map(cast_column_sql, numeric_columns))}
        FROM (SELECT file_id, station_id, header, generate_subscripts(lines, 1)::INT AS line_no,
                     string_split(unnest(lines), ',') AS cells
              FROM {files})
        WHERE line_no > 1 AND cells <> [''])"""


def _csv_files_sql(table: str, header_expr: str) -> str:
    return f"""(
        SELECT *, CASE WHEN csv_text <> '' THEN string_split({header_expr}, ',') ELSE [] END AS header
        FROM (SELECT *,
                     string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines
              FROM {table}))"""


READING_FILES = _csv_files_sql("reading_files", "lines[1]")
READING_LINES = _csv_lines_sql(READING_FILES, "timestamp", "ts", MEASURES)
FEATURE_FILES = _csv_files_sql(
    "feature_files", r"regexp_replace(lower(lines[1]), '[\s-]', '_', 'g')"
)
FEATURE_LINES = _csv_lines_sql(FEATURE_FILES, "datetime", "datetime", FEATURES)

POLLUTION_ITEMS = f"""(
    SELECT response_id, item_pos, station_id, fetched_at,
           make_timestamp((item->>'dt')::BIGINT * 1000000) AS ts,
           (item->>'$.main.aqi')::BIGINT AS aqi, (item->>'$.components.pm2_5')::DOUBLE AS pm25,
           {each("(item->>'$.components.{c}')::DOUBLE AS {c}", ("pm10", "no2", "o3", "so2", "co"))}
    FROM {_unnest_items_sql("pollution_responses")})"""

WEATHER_ITEMS = f"""(
    SELECT response_id, item_pos, station_id, fetched_at,
           try_strptime(moment, '%Y-%m-%dT%H:%M') AS ts, temp_c::DOUBLE AS temp_c,
           humidity::BIGINT AS humidity, wind::DOUBLE AS wind_speed_kph,
           rain::DOUBLE AS precipitation_mm
    FROM (SELECT response_id, station_id, fetched_at,
                 unnest(range(json_array_length(doc, '$.hourly.time')::INT))::INT AS item_pos,
                 unnest(doc->>'$.hourly.time[*]') AS moment,
                 unnest(doc->>'$.hourly.temperature_2m[*]') AS temp_c,
                 unnest(doc->>'$.hourly.relative_humidity_2m[*]') AS humidity,
                 unnest(doc->>'$.hourly.wind_speed_10m[*]') AS wind,
                 unnest(doc->>'$.hourly.precipitation[*]') AS rain
          FROM (SELECT *, {parse_json_sql("body")} AS doc
                FROM weather_responses WHERE http_status = 200))
    WHERE item_pos IS NOT NULL)"""

FORECAST_ITEMS = f"""(
    SELECT response_id, item_pos AS step, station_id, fetched_at,
           make_timestamp((item->>'dt')::BIGINT * 1000000) + INTERVAL 5 HOUR AS datetime,
           (item->>'$.main.temp')::DOUBLE AS temp_c, (item->>'$.main.humidity')::BIGINT AS humidity,
           (item->>'$.wind.speed')::DOUBLE * 3.6 AS wind_speed_kph,
           coalesce((item->>'$.rain.3h')::DOUBLE / 3, 0) AS precipitation_mm
    FROM {_unnest_items_sql("forecast_responses")})"""

USABLE_FORECAST_ITEMS = f"""(
    SELECT * FROM {FORECAST_ITEMS}
    QUALIFY bool_and(datetime IS NOT NULL AND temp_c + humidity + wind_speed_kph IS NOT NULL)
            OVER (PARTITION BY response_id))"""

DERIVED_INPUTS = """
    year(datetime) AS year, month(datetime) AS month, day(datetime) AS day, hour(datetime) AS hour,
    isodow(datetime) - 1 AS day_of_week, temp_c * humidity AS temp_humid_interaction,
    wind_speed_kph * pm2_5 AS wind_pollution_interaction"""

POLL_AQI = f"""(
    SELECT DISTINCT poll_id, station_id, polled_at,
           ({parse_json_sql("air_body")}->>'$.list[0].main.aqi')::BIGINT AS live_aqi
    FROM live_polls)"""

LATEST_POLLS = f"""(
    SELECT * FROM {POLL_AQI}
    QUALIFY row_number() OVER (PARTITION BY station_id
                               ORDER BY polled_at DESC, poll_id DESC) = 1)"""

LIVE_ROWS = f"""(
    SELECT DISTINCT *, {DERIVED_INPUTS}
    FROM (SELECT poll_id, station_id, polled_at + INTERVAL 5 HOUR AS datetime,
                 (air->>'$.list[0].main.aqi')::BIGINT AS aqi,
                 (air->>'$.list[0].components.pm2_5')::DOUBLE AS pm2_5,
                 (air->>'$.list[0].components.pm10')::DOUBLE AS pm10,
                 (air->>'$.list[0].components.no2')::DOUBLE AS nitrogen_dioxide,
                 (air->>'$.list[0].components.o3')::DOUBLE AS ozone,
                 (air->>'$.list[0].components.so2')::DOUBLE AS sulphor_dioxide,
                 (air->>'$.list[0].components.co')::DOUBLE AS carbon_monooxide,
                 (weather->>'$.main.temp')::DOUBLE AS temp_c,
                 (weather->>'$.main.humidity')::BIGINT AS humidity,
                 (weather->>'$.wind.speed')::DOUBLE * 3.6 AS wind_speed_kph,
                 coalesce((weather->>'$.rain.1h')::DOUBLE, 0) AS precipitation_mm
          FROM (SELECT *, {parse_json_sql("air_body")} AS air, {parse_json_sql("weather_body")} AS weather
                FROM live_polls))
    WHERE COLUMNS(*) IS NOT NULL)"""

DEDUPLICATED_LIVE_ROWS = f"""(
    SELECT * FROM {LIVE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY poll_id DESC) = 1)"""

SERIES = """(
    SELECT * FROM readings WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY reading_id DESC) = 1)"""

STORED_ROWS = "(SELECT DISTINCT * FROM feature_store)"

LATEST_STORED_ROWS = """(
    SELECT * FROM feature_store
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) = 1)"""

SPLIT_ROWS = f"""(
    SELECT station_id, datetime, row_number() OVER (ORDER BY datetime, station_id) - 1 AS row_index,
           CASE WHEN row_index < count(*) OVER () * 4 // 5 THEN 'train' ELSE 'test' END AS split,
           {each("coalesce({c}, 0) AS {c}", ("aqi", *MODEL_INPUTS))}
    FROM {STORED_ROWS})"""

HOLDOUT_ROWS = f"(SELECT * FROM {SPLIT_ROWS} WHERE split = 'test')"

COMPLETE_VERSIONS = (
    "(SELECT * FROM model_versions WHERE scaler IS NOT NULL AND model IS NOT NULL)"
)

SERVED_VERSION = f"""(
    SELECT * FROM {COMPLETE_VERSIONS}
    WHERE model_name = 'aqi_best_model' AND model_version =
          (SELECT max(model_version) FROM model_versions WHERE model_name = 'aqi_best_model'))"""


def upsert_features_sql(updates_query: str) -> str:
    """Build a query returning the feature table after upserting the rows of ``updates_query``."""
    return f"""
        WITH upserted AS MATERIALIZED ({updates_query})
        SELECT * FROM upserted UNION ALL BY NAME
        SELECT * FROM {STORED_ROWS} ANTI JOIN upserted USING (station_id, datetime)"""


def score_rows_sql(relation: str, versions: str = SERVED_VERSION) -> str:
    """Build a subquery that scores each row with each model version, traversing stored trees."""
    return f"""(
        WITH RECURSIVE
        numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {relation}),
        chosen AS MATERIALIZED (SELECT row_number() OVER () AS version_id, * FROM {versions}),
        ranges AS (
            SELECT version_id, generate_subscripts(scaler, 1) - 1 AS input_index,
                   unnest(model.weights) AS weight, unnest(scaler, recursive := true)
            FROM chosen),
        scaled AS MATERIALIZED (
            SELECT row_id, version_id, input_index, weight,
                   (coalesce(value, 0) - data_min)
                       / coalesce(nullif(data_max - data_min, 0), 1) AS x
            FROM (SELECT row_id, unnest([{each("'{c}'", MODEL_INPUTS)}]) AS feature,
                         unnest([{each("{c}::DOUBLE", MODEL_INPUTS)}]) AS value FROM numbered)
            JOIN ranges USING (feature)),
        nodes AS MATERIALIZED (
            SELECT version_id, tree, generate_subscripts(listed, 1) - 1 AS node,
                   unnest(listed, recursive := true)
            FROM (SELECT version_id, generate_subscripts(model.trees, 1) AS tree,
                         unnest(model.trees) AS listed FROM chosen)),
        linear AS MATERIALIZED (
            SELECT row_id, version_id, coalesce(sum(weight * x), 0) AS weighted
            FROM scaled GROUP BY ALL),
        walk AS (
            SELECT row_id, version_id, tree, node FROM linear JOIN nodes USING (version_id)
            WHERE node = 0
            UNION ALL
            SELECT row_id, version_id, tree, if(x <= threshold, left_child, right_child)
            FROM walk JOIN nodes USING (version_id, tree, node)
                      JOIN scaled USING (row_id, version_id, input_index)),
        reached AS (
            SELECT row_id, version_id, sum(leaf_value) AS leaves
            FROM walk JOIN nodes USING (version_id, tree, node) GROUP BY ALL)
        SELECT numbered.* EXCLUDE (row_id), model_name, model_version, algorithm,
               model.intercept + weighted + coalesce(model.tree_weight * leaves, 0) AS prediction
        FROM linear JOIN numbered USING (row_id) JOIN chosen USING (version_id)
                    LEFT JOIN reached USING (row_id, version_id))"""
