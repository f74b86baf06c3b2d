"""Bootstrap the full pipeline from raw API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import STATION_ID
from seriesforge.functions.numbers import finite_or_null, number
from seriesforge.functions.projection import with_columns
from seriesforge.ml.registry import load_latest
from seriesforge.ml.selection import DAILY_RECIPE, Recipe
from seriesforge.operators.series import build_complete_features
from seriesforge.plans.forecast import current_forecast
from seriesforge.plans.ingest import backfill_readings
from seriesforge.plans.training import train_and_register
from seriesforge.plans.warehouse import DEFAULT_RUN_DATE, Warehouse
from seriesforge.session import create_local_df
from seriesforge.sources.tables import read_table
from seriesforge.storage.outputs import find_output, publish

_FORECAST_SCHEMA = (
    "station_id bigint, step int, datetime timestamp_ntz, state_datetime timestamp_ntz, "
    "feature_rows bigint, model_version int, algorithm string, rmse double, "
    "raw_aqi double, aqi double"
)


def responses_to_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    warehouse: str | None = None,
    recipe: Recipe = DAILY_RECIPE,
) -> DataFrame:
    """Backfill, build features, load the table, train, register, and publish the first forecast.

    Each stage reads the previous stage's output and ends in a single commit. A rerun on the same
    warehouse skips committed stages, so the model is never registered twice.
    """
    store = Warehouse(spark, data_dir, warehouse)
    readings_path, features_path, forecast_path = map(
        store.output, ("readings", "features", "first_forecast")
    )
    table = store.feature_table(start_empty=True)
    registry = store.registry(start_empty=True)

    if find_output(spark, readings_path) is None:
        backfill_readings(spark, data_dir, run_date, readings_path)

    if find_output(spark, features_path) is None:
        # Backfilled readings are already unique, so a constant reading_id is safe.
        readings = (
            find_output(spark, readings_path).read().selectExpr("*", "0L AS reading_id")
        )
        publish(build_complete_features(readings), features_path, "csv")

    if table.is_empty():
        # Store non-finite values as null, as every other feature load does.
        features = find_output(spark, features_path).read()
        table.upsert(
            with_columns(features, {"aqi_pct_change": finite_or_null("aqi_pct_change")})
        )

    if registry.is_empty():
        train_and_register(table.read(), recipe, registry, run_date)

    if find_output(spark, forecast_path) is None:
        latest_model = load_latest(registry.versions())
        if latest_model is None:
            return create_local_df(spark, [], _FORECAST_SCHEMA)
        responses = read_table(spark, data_dir, "forecast_responses")
        first_forecast = current_forecast(
            responses, table.read(), latest_model
        ).selectExpr(
            STATION_ID,
            "step",
            "datetime",
            "state_datetime",
            f"{table.read().count()}L AS feature_rows",
            "model_version",
            f"{latest_model.algorithm!r} AS algorithm",
            f"{number(latest_model.metrics.rmse)} AS rmse",
            "raw_aqi",
            "aqi",
        )
        publish(first_forecast, forecast_path)
    return find_output(spark, forecast_path).read()
