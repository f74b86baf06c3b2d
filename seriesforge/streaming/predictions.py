"""Streaming inference jobs. Each job loads the served model once and reuses it until it stops."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import HISTORY_FEATURES, STATION_ID
from seriesforge.ml.registry import (
    ModelVersion,
    get_model_inputs,
    load_latest,
    score_if_served,
)
from seriesforge.operators.changes import StationChanges, PeriodReader
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.joins import join_as_of
from seriesforge.operators.series import DAY_ROWS
from seriesforge.operators.windows import rolling, with_window_columns
from seriesforge.plans.forecast import issued_forecasts
from seriesforge.plans.ingest import live_rows
from seriesforge.plans.warehouse import Warehouse
from seriesforge.storage.keyed_table import BatchId, TableSpec
from seriesforge.streaming.job import StreamJob
from seriesforge.workspace import materialise


class _ModelJob(StreamJob):
    """Base job that reads the model registry and feature table from its folder, if it is a warehouse."""

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir, self.folder)

    @cached_property
    def served(self) -> ModelVersion | None:
        return load_latest(self.warehouse.model_versions())


class PollScoring(_ModelJob):
    """Score each valid poll with the served model and store the prediction with the reported AQI."""

    spec = TableSpec(
        "poll_scores",
        "poll_id bigint, station_id bigint, datetime timestamp_ntz, aqi bigint, "
        "model_version int, prediction double",
        ("poll_id",),
        "datetime",
    )

    def stream(self) -> DataFrame:
        return live_rows(self.follow("live_polls"))

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        if not set(HISTORY_FEATURES).isdisjoint(get_model_inputs(self.served)):
            batch_df = _with_stored_history(
                materialise(batch_df), self.warehouse.feature_reader()
            )
        scores_df = score_if_served(batch_df, self.served).selectExpr(
            *self.table.schema.names
        )
        self.table.upsert(scores_df, batch_id)


class ForecastRefresh(_ModelJob):
    """Issue a 72-hour forecast for each usable weather forecast, using data as of its arrival."""

    spec = TableSpec(
        "forecast_issues",
        "response_id bigint, step int, station_id bigint, datetime timestamp_ntz, "
        "state_datetime timestamp_ntz, raw_aqi double, aqi double",
        ("response_id", "step"),
        "datetime",
    )

    def stream(self) -> DataFrame:
        return self.follow("forecast_responses")

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        forecasts_df = issued_forecasts(
            batch_df, self.warehouse.feature_reader(), self.served
        )
        self.table.upsert(forecasts_df.selectExpr(*self.table.schema.names), batch_id)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available polls and return one prediction per distinct valid poll."""
    return PollScoring(spark, data_dir).catch_up()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available weather forecasts and return the AQI forecasts issued for them."""
    return ForecastRefresh(spark, data_dir).catch_up()


def _with_stored_history(live_df: DataFrame, feature_reader: PeriodReader) -> DataFrame:
    """Add the lag and rolling maximum used by manually trained models, matching the hourly job."""
    changes = StationChanges(live_df, "min(datetime)")
    stored_df = materialise(
        changes.rows_with_context(feature_reader, "datetime", ["aqi"], DAY_ROWS - 1)
    )
    history_df = with_window_columns(
        stored_df.distinct(),
        ChunkBoundaries.plan(stored_df, STATION_ID, ["datetime"]),
        {"peak": rolling("max", "aqi", DAY_ROWS - 1)},
    )
    as_of_expr = "datetime - INTERVAL 1 MICROSECOND"
    return join_as_of(
        live_df, as_of_expr, history_df, "datetime", ["aqi", "peak"]
    ).selectExpr(
        *live_df.columns,
        "coalesce(double(state.aqi), 0) AS aqi_lag_1",
        "double(greatest(aqi, state.peak)) AS aqi_roll_max_24h",
    )
