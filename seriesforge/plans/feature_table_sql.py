"""DuckDB SQL equivalents of the ``feature_table`` plans."""

from seriesforge.columns import FEATURE_ROW_COLUMNS, FEATURES
from seriesforge.plans.shared_sql import (
    FEATURE_FILES,
    FEATURE_LINES,
    SERIES,
    STORED_ROWS,
    each,
)

_EXPECTED_NAMES = str(["datetime", *FEATURES])
_DEDUP_ROW_NUMBER = """row_number() OVER (PARTITION BY station_id, datetime
                                   ORDER BY file_id DESC NULLS LAST, line_no DESC)"""
_TYPE_MISMATCH_TEMPLATE = "if(bool_or(cells[list_position(header, '{c}')] <> '' AND {c} IS NULL), '{c}', NULL)"


def _join_distinct_names(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({list_expr})), ','), '')"


LOADED_FEATURE_TABLE = f"""
    SELECT {", ".join(FEATURE_ROW_COLUMNS)}
    FROM (SELECT * FROM {FEATURE_LINES} WHERE datetime IS NOT NULL
          UNION ALL BY NAME SELECT * FROM feature_store)
    QUALIFY {_DEDUP_ROW_NUMBER} = 1"""

FEATURE_SCHEMA_ISSUES = f"""
    SELECT file_id, station_id,
           {_join_distinct_names(f"[n FOR n IN {_EXPECTED_NAMES} IF NOT list_contains(header, n)]")}
               AS missing_columns,
           {_join_distinct_names(f"[n FOR n IN header IF NOT list_contains({_EXPECTED_NAMES}, n)]")}
               AS unknown_columns,
           {_join_distinct_names("doubled")} AS doubled_columns, {_join_distinct_names("mistyped")} AS mistyped_columns,
           missing_columns || unknown_columns || doubled_columns || mistyped_columns = ''
               AS conforms
    FROM {FEATURE_FILES}
    LEFT JOIN (SELECT file_id, [{each(_TYPE_MISMATCH_TEMPLATE, FEATURES)}] AS mistyped
               FROM {FEATURE_LINES} GROUP BY file_id) USING (file_id)
    LEFT JOIN (SELECT file_id, list(name) AS doubled
               FROM (SELECT * FROM (SELECT file_id, unnest(header) AS name FROM {FEATURE_FILES})
                     GROUP BY ALL HAVING count(*) > 1)
               GROUP BY file_id) USING (file_id)"""

FEATURE_LINE_OUTCOMES = f"""
    SELECT file_id, feature_files.station_id, count(outcome) AS data_lines,
           {each("count(*) FILTER (outcome = '{c}') AS {c}",
                 ("dropped", "superseded", "updated", "inserted"))}
    FROM feature_files LEFT JOIN (
        SELECT file_id, CASE WHEN datetime IS NULL THEN 'dropped'
                             WHEN {_DEDUP_ROW_NUMBER} > 1 THEN 'superseded'
                             WHEN is_stored THEN 'updated' ELSE 'inserted' END AS outcome
        FROM {FEATURE_LINES}
        LEFT JOIN (SELECT DISTINCT station_id, datetime, true AS is_stored FROM feature_store)
             USING (station_id, datetime)) USING (file_id)
    GROUP BY ALL"""

TABLE_VERSION_SUMMARY = f"""
    SELECT table_version, station_id, count(*) AS row_count, column_count,
           min(datetime) AS first_datetime, max(datetime) AS last_datetime, avg(aqi) AS mean_aqi
    FROM (SELECT 7 AS table_version, 25 AS column_count, station_id, datetime, aqi
          FROM {STORED_ROWS}
          UNION ALL SELECT 8, 13, station_id, ts, aqi FROM {SERIES})
    GROUP BY ALL"""

RECENT_FEATURE_ROWS = f"""
    SELECT station_id, datetime,
           row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC)::INT AS recency,
           {", ".join(FEATURES)}
    FROM {STORED_ROWS} QUALIFY recency <= 1000"""
