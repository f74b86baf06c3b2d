"""DuckDB SQL equivalents of the ``serving`` plans."""

from seriesforge.plans.shared_sql import (
    COMPLETE_VERSIONS,
    HOLDOUT_ROWS,
    STORED_ROWS,
    score_rows_sql,
)

_ERROR_METRICS = """
    count(*) AS test_rows, sqrt(avg((aqi - prediction) ** 2)) AS rmse,
    avg(abs(aqi - prediction)) AS mae,
    1 - avg((aqi - prediction) ** 2) / nullif(var_pop(aqi), 0) AS r2"""

LATEST_VERSIONS = """
    SELECT model_name, model_version, count(*) OVER (PARTITION BY model_name) AS version_count,
           algorithm, created_at, coalesce(rmse, 0) AS rmse, coalesce(mae, 0) AS mae,
           coalesce(r2, 0) AS r2,
           if(scaler IS NULL, 'no_scaler', if(model IS NULL, 'no_model', 'ok')) AS state
    FROM model_versions QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)"""

BEST_VERSIONS = f"""
    SELECT model_name, model_version, algorithm, rmse, mae, r2, latest_version,
           model_version = latest_version AS is_latest
    FROM {COMPLETE_VERSIONS}
    JOIN (SELECT model_name, max(model_version) AS latest_version FROM model_versions GROUP BY ALL)
         USING (model_name)
    WHERE rmse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY rmse, model_version) = 1"""

SCORED_FEATURE_ROWS = f"""
    SELECT station_id, datetime, model_version, aqi, prediction, aqi - prediction AS residual
    FROM {score_rows_sql(STORED_ROWS)}"""

STATION_METRICS = f"""
    SELECT station_id, model_version, {_ERROR_METRICS} FROM {score_rows_sql(HOLDOUT_ROWS)} GROUP BY ALL"""

VERSION_METRICS = f"""
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY rmse, model_version)::INT
               AS rmse_rank
    FROM (SELECT model_name, model_version, algorithm, {_ERROR_METRICS}
          FROM {score_rows_sql(HOLDOUT_ROWS, COMPLETE_VERSIONS)} GROUP BY ALL)"""
