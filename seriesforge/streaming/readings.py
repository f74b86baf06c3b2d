"""Streaming jobs over readings and their source pollution and weather responses."""

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import MEASURES, READING_KEY, STATION_ID, build_ddl_schema
from seriesforge.functions.clock import truncate_to_hour
from seriesforge.functions.projection import aggregate, alias_expressions
from seriesforge.operators.readings import (
    ENTRY_SCHEMA,
    select_matched_readings,
    pair_entries,
    union_response_entries,
)
from seriesforge.storage.keyed_table import BatchId, TableSpec
from seriesforge.streaming.job import StreamJob


class ReadingUpserts(StreamJob):
    """Keep the row with the highest ``reading_id`` per station and time, with a delivery count."""

    spec = TableSpec(
        "current_readings",
        f"{build_ddl_schema(READING_KEY)}, reading_id bigint, {build_ddl_schema(MEASURES)}, deliveries bigint",
        READING_KEY,
        "ts",
    )

    def stream(self) -> DataFrame:
        return (
            self.follow("readings")
            .filter("ts IS NOT NULL")
            .selectExpr("*", "1L AS deliveries")
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        latest_exprs = {
            name: f"max_by({name}, reading_id)" for name in ("reading_id", *MEASURES)
        }
        agg_exprs = latest_exprs | {"deliveries": "sum(deliveries)"}
        self.table.merge(
            batch_df, lambda df: aggregate(df, READING_KEY, agg_exprs), batch_id
        )


class HourlyMeans(StreamJob):
    """Maintain means per station and event-time hour, stored as sums and counts to merge late rows."""

    spec = TableSpec(
        "hourly_totals",
        "station_id bigint, hour_start timestamp_ntz, row_count bigint, "
        + ", ".join(f"{name}_sum double, {name}_count bigint" for name in MEASURES),
        (STATION_ID, "hour_start"),
        "hour_start",
    )

    def stream(self) -> DataFrame:
        readings_df = self.follow("readings").filter("ts IS NOT NULL")
        return readings_df.selectExpr(
            STATION_ID,
            f"{truncate_to_hour('ts')} AS hour_start",
            "1L AS row_count",
            *(f"double({name}) AS {name}_sum" for name in MEASURES),
            *(f"bigint({name} IS NOT NULL) AS {name}_count" for name in MEASURES),
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        sum_exprs = {
            name: f"sum({name})"
            for name in batch_df.columns
            if name not in self.spec.key
        }

        def sum_by_key(df: DataFrame) -> DataFrame:
            return aggregate(
                df, [name for name in df.columns if name not in sum_exprs], sum_exprs
            )

        self.table.merge(batch_df, sum_by_key, batch_id, few_repeats=True)

    def result(self) -> DataFrame:
        mean_exprs = {
            name: f"try_divide({name}_sum, {name}_count)" for name in MEASURES
        }
        return self.table.read().selectExpr(
            *self.spec.key, "row_count", *alias_expressions(mean_exprs)
        )


class ResponseJoin(StreamJob):
    """Join pollution and weather on station and timestamp, buffering unmatched rows in the table."""

    spec = TableSpec("paired_entries", ENTRY_SCHEMA, READING_KEY, "ts")

    def stream(self) -> DataFrame:
        return union_response_entries(
            self.follow("pollution_responses"), self.follow("weather_responses")
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.table.merge(batch_df, pair_entries, batch_id)

    def result(self) -> DataFrame:
        return select_matched_readings(self.table.read())


def stream_reading_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current readings, with redelivered or revised readings replacing earlier ones."""
    return ReadingUpserts(spark, data_dir).catch_up()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all available readings into hourly means per station."""
    return HourlyMeans(spark, data_dir).catch_up()


def stream_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pollution and weather responses into readings, regardless of arrival order."""
    return ResponseJoin(spark, data_dir).catch_up()
