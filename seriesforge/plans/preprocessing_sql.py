"""DuckDB SQL equivalents of the ``preprocessing`` plans."""

from seriesforge.columns import AIR_MEASURES, MEASURES
from seriesforge.plans.profiling_sql import cap_outliers_sql
from seriesforge.plans.shared_sql import READING_FILES, READING_LINES, each

TYPED_READING_LINES = (
    f"SELECT * EXCLUDE (header, cells) FROM {READING_LINES} WHERE ts IS NOT NULL"
)

READING_FILE_VALIDATION = f"""
    SELECT file_id, files.station_id,
           {each("(NOT list_contains(files.header, '{c}'))::INT", ("timestamp", *MEASURES), " + ")}
               AS missing_columns,
           count(line_no) AS data_lines, count(ts) AS valid_lines,
           count(line_no) - count(ts) AS bad_time_lines,
           {each("count(ts) FILTER ({c} IS NULL)", MEASURES, " + ")} AS null_cells,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM {READING_FILES} AS files LEFT JOIN {READING_LINES} USING (file_id) GROUP BY ALL"""

EXPORTED_READINGS = "SELECT * FROM readings"

DISTINCT_READINGS = """
    SELECT min(reading_id) AS reading_id, * EXCLUDE (reading_id), count(*) AS copies
    FROM readings GROUP BY ALL"""

FILLED_READINGS = f"""
    SELECT * REPLACE ({each("coalesce({c}, 0) AS {c}", MEASURES)}),
           {each("(readings.{c} IS NULL)::INT", MEASURES, " + ")} AS filled_cells,
           filled_cells = 0 AS is_complete
    FROM readings WHERE ts IS NOT NULL AND readings.aqi IS NOT NULL"""

CAPPED_READINGS = f"SELECT * FROM {cap_outliers_sql('readings', AIR_MEASURES)}"
