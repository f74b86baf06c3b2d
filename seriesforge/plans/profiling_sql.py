"""DuckDB SQL equivalents of the ``profiling`` plans."""

from collections.abc import Sequence

from seriesforge.columns import AIR_MEASURES, POLLUTANT_TO_FEATURE, MEASURES
from seriesforge.plans.shared_sql import SERIES, each, status_name

_CAPPED_POLLUTANTS = ("pm25", "pm10", "co", "no2")
_OUTLIER_COUNTS = ("below", "above", "outliers")
_VARIABLES = ("ts", *MEASURES)


def cap_outliers_sql(
    relation: str, measures: Sequence[str], partition_clause: str = ""
) -> str:
    """Build a subquery that clips each measure to the IQR bounds of its window partition."""
    q1, q3 = (
        f"quantile_cont({{c}}::DOUBLE, {quantile}) OVER ({partition_clause})"
        for quantile in (0.25, 0.75)
    )
    lower_bound = f"{q1} - 1.5 * ({q3} - {q1})"
    upper_bound = f"{q3} + 1.5 * ({q3} - {q1})"
    clip_template = f"CASE WHEN {{c}} IS NOT NULL THEN least(greatest({{c}}, {lower_bound}), {upper_bound}) END AS {{c}}"
    return f"(SELECT * REPLACE ({each(clip_template, measures)}) FROM {relation})"


def _unpivot_sql(relation: str, measures: Sequence[str]) -> str:
    return f"""(
        SELECT reading_id, station_id, unnest([{each("'{c}'", measures)}]) AS measure,
               unnest([{each("{c}::DOUBLE", measures)}]) AS value
        FROM {relation})"""


def _measure_names_sql(measures: Sequence[str]) -> str:
    return f"(SELECT unnest({list(measures)}) AS measure)"


def _outlier_counts_sql(group_by: str) -> str:
    return f"""
        SELECT {group_by}, q1, q3, lower_bound, upper_bound,
               count(*) FILTER (lower_bound - value > 1e-9) AS below,
               count(*) FILTER (value - upper_bound > 1e-9) AS above,
               below + above AS outliers, 100 * outliers / count(*) AS outlier_pct
        FROM {_unpivot_sql("readings", AIR_MEASURES)}
        JOIN (SELECT {group_by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
                     q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
              FROM {_unpivot_sql("readings", AIR_MEASURES)} GROUP BY {group_by}) USING ({group_by})
        GROUP BY {group_by}, q1, q3, lower_bound, upper_bound"""


def _histograms_sql(relation: str, edge_tolerance: str) -> str:
    return f"""
        WITH present AS (SELECT * FROM {relation} WHERE value IS NOT NULL),
        spans AS (
            SELECT measure, if(measure = 'aqi', 30, 50) AS bins,
                   min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
                   max(value) + if(min(value) = max(value), 0.5, 0) AS hi
            FROM present GROUP BY measure),
        counts AS (
            SELECT measure,
                   least(floor((value - lo) * bins / (hi - lo) + {edge_tolerance}), bins - 1) AS bin,
                   count(*) AS value_count
            FROM present JOIN spans USING (measure) GROUP BY ALL)
        SELECT measure, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_low,
               lo + (bin + 1) * (hi - lo) / bins AS bin_high,
               coalesce(value_count, 0) AS value_count
        FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
        LEFT JOIN counts USING (measure, bin)"""


_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
                quantile_cont(value, 0.75) AS q3"""

NULL_COUNTS = each(
    "SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    "count({c}) AS value_count FROM readings",
    ("ts", *MEASURES),
    " UNION ALL ",
)

MEASURE_SUMMARY = f"""
    SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
           stddev_samp(value) AS std_value, min(value) AS min_value, {_QUARTILES},
           max(value) AS max_value
    FROM {_measure_names_sql(MEASURES)} LEFT JOIN {_unpivot_sql("readings", MEASURES)} USING (measure)
    GROUP BY ALL"""

STATION_QUARTILES = f"""
    SELECT station_id, measure, count(value) AS value_count, {_QUARTILES}
    FROM {_unpivot_sql("readings", MEASURES)} WHERE value IS NOT NULL GROUP BY ALL"""

OUTLIER_COUNTS = f"""
    WITH measured AS (
        SELECT * REPLACE ({each("coalesce({c}, 0) AS {c}", _OUTLIER_COUNTS)})
        FROM {_measure_names_sql(AIR_MEASURES)} LEFT JOIN ({_outlier_counts_sql("measure")}) USING (measure))
    SELECT * FROM measured
    UNION ALL BY NAME
    SELECT 'total' AS measure, {each("sum({c})::BIGINT AS {c}", _OUTLIER_COUNTS)},
           sum(outlier_pct) AS outlier_pct
    FROM measured"""

STATION_OUTLIER_COUNTS = (
    f"SELECT * FROM ({_outlier_counts_sql('station_id, measure')}) WHERE q1 IS NOT NULL"
)

HISTOGRAMS = _histograms_sql(_unpivot_sql("readings", AIR_MEASURES), "0")

CAPPED_HISTOGRAMS = _histograms_sql(
    _unpivot_sql(cap_outliers_sql("readings", _CAPPED_POLLUTANTS), _CAPPED_POLLUTANTS),
    "1e-9",
)

CORRELATION_MATRIX = f"""
    WITH variables AS (SELECT * REPLACE (epoch(ts) AS ts) FROM {cap_outliers_sql("readings", AIR_MEASURES)}),
    cells AS {_unpivot_sql("variables", _VARIABLES)}
    SELECT column_a, column_b, count(x + y) AS pair_count,
           nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
    FROM (SELECT measure AS column_a, unnest({list(_VARIABLES)}) AS column_b
          FROM {_measure_names_sql(_VARIABLES)})
    LEFT JOIN (SELECT a.measure AS column_a, b.measure AS column_b, a.value AS x, b.value AS y
               FROM cells AS a JOIN cells AS b USING (reading_id)) USING (column_a, column_b)
    GROUP BY ALL"""


def aqi_correlations_sql(source_query: str) -> str:
    """Build a query ranking pollutants by AQI correlation. The source must use feature names."""
    correlations_query = each(
        "SELECT '{c}' AS pollutant, count(*) AS row_count, "
        "nullif(corr({c}, aqi), 'NaN'::DOUBLE) AS correlation FROM used",
        POLLUTANT_TO_FEATURE.values(),
        " UNION ALL ",
    )
    return f"""
        WITH used AS ({source_query})
        SELECT *, row_number() OVER (ORDER BY correlation NULLS LAST, pollutant)::INT AS sort_order
        FROM ({correlations_query})"""


POLLUTANT_CORRELATIONS = aqi_correlations_sql(
    f"""SELECT aqi, {", ".join(f"{name} AS {feature}" for name, feature in POLLUTANT_TO_FEATURE.items())}
        FROM readings WHERE {" + ".join(AIR_MEASURES)} IS NOT NULL"""
)

WIND_AQI_GRID = """
    SELECT floor(wind_speed_kph)::BIGINT AS wind_bin, aqi, count(*) AS row_count,
           avg(wind_speed_kph) AS mean_wind
    FROM readings WHERE wind_speed_kph + aqi IS NOT NULL GROUP BY ALL"""

MEAN_AQI_BY_WEEKDAY = """
    SELECT (isodow(ts) - 1)::INT AS day_of_week, dayname(ts) AS day_name, count(*) AS row_count,
           avg(aqi) AS mean_aqi
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL"""

MEAN_AQI_BY_MONTH = """
    SELECT station_id, month(ts)::INT AS month, count(*) AS row_count, avg(aqi) AS mean_aqi
    FROM readings WHERE ts IS NOT NULL GROUP BY ALL"""

DAILY_MAX_AQI = f"""
    SELECT *, CASE WHEN max_aqi IS NOT NULL
                   THEN {status_name("least(greatest(max_aqi, 1), 5)")} END AS category
    FROM (SELECT station_id, (ts + INTERVAL 5 HOUR)::DATE AS local_date, count(*) AS row_count,
                 max(aqi) AS max_aqi
          FROM {SERIES} GROUP BY ALL)"""
