"""Streaming jobs over live polls: feature rows, history features and station status."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesforge.columns import (
    FEATURE_KEY,
    HISTORY_FEATURES,
    MODEL_INPUTS,
    STATION_ID,
    build_ddl_schema,
)
from seriesforge.functions.levels import is_valid_level, level_text
from seriesforge.functions.projection import aggregate
from seriesforge.operators.changes import StationChanges
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.series import (
    DAY_ROWS,
    LIVE_HISTORY_ROWS,
    with_derived_inputs,
    with_live_history_features,
)
from seriesforge.plans.hourly import polled_features
from seriesforge.plans.ingest import live_rows
from seriesforge.plans.warehouse import FEATURE_TABLE, Warehouse
from seriesforge.sources.payloads import parse_poll_aqi, parse_poll_snapshots
from seriesforge.storage.keyed_table import BatchId, KeyedTable, TableSpec
from seriesforge.streaming.job import StreamJob
from seriesforge.workspace import cached, materialise

_deduplicate_polls = partial(keep_latest, key=FEATURE_KEY, order=["poll_id"])


class LiveIngest(StreamJob):
    """Ingest the valid poll with the highest ID per station and time; quarantine invalid polls."""

    spec = TableSpec(
        "live_features",
        f"{build_ddl_schema(FEATURE_KEY)}, poll_id bigint, {build_ddl_schema(('aqi', *MODEL_INPUTS))}",
        FEATURE_KEY,
        "datetime",
    )
    rejects = TableSpec(
        "invalid_polls",
        f"poll_id bigint, {build_ddl_schema(FEATURE_KEY)}",
        ("poll_id",),
        "datetime",
    )

    def stream(self) -> DataFrame:
        return parse_poll_snapshots(self.follow("live_polls"))

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as polls_df:
            valid_df = with_derived_inputs(polls_df.filter("is_valid").drop("is_valid"))
            self.table.merge(valid_df, _deduplicate_polls, batch_id)
            invalid_df = polls_df.filter("NOT is_valid").select("poll_id", *FEATURE_KEY)
            self.invalid_polls().upsert(invalid_df, batch_id)

    def invalid_polls(self) -> KeyedTable:
        """Return the quarantine table for invalid polls, creating it if needed."""
        return KeyedTable.get_or_create(self.spark, self.folder, self.rejects)


class IncrementalFeatures(StreamJob):
    """Maintain lag, change and rolling maximum features over each station's valid polls.

    Each batch recomputes a station's rows from its earliest new poll onwards, using the previous
    23 stored rows as lookback. An in-order poll writes one row; a late one also rewrites later rows.
    """

    spec = TableSpec(
        "poll_history",
        f"{build_ddl_schema(FEATURE_KEY)}, poll_id bigint, {build_ddl_schema(('aqi', *HISTORY_FEATURES))}",
        FEATURE_KEY,
        "datetime",
    )

    def stream(self) -> DataFrame:
        valid_df = parse_poll_snapshots(self.follow("live_polls")).filter("is_valid")
        return valid_df.select(*FEATURE_KEY, "poll_id", "aqi")

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as incoming_df:
            series_df = self._affected(incoming_df)
        features_df = with_live_history_features(
            series_df, ChunkBoundaries.plan(series_df, STATION_ID, ["datetime"])
        )
        self.table.upsert(
            features_df.filter("NOT is_context").drop("is_context"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("poll_id")

    def _affected(self, incoming_df: DataFrame) -> DataFrame:
        """Return the rows to recompute, plus lookback rows flagged with ``is_context``."""
        if self.table.is_empty():
            return materialise(
                _deduplicate_polls(incoming_df).selectExpr("*", "false AS is_context")
            )
        changes = StationChanges(incoming_df, "min(datetime)")
        read_table = self.table.read
        stored_df = changes.rows_since(read_table, "datetime").select(
            *incoming_df.columns
        )
        changed_df = _deduplicate_polls(stored_df.union(incoming_df)).selectExpr(
            "*", "false AS is_context"
        )
        context_df = changes.rows_before(
            read_table, "datetime", ["poll_id", "aqi"], DAY_ROWS - 1
        )
        return materialise(
            changed_df.unionByName(context_df.selectExpr("*", "true AS is_context"))
        )


class FeatureTableUpdates(StreamJob):
    """Upsert polls into the training feature table, extending each station's history.

    A side table stores the latest poll per key, since feature rows do not record their source.
    Each batch recomputes a station's polled rows from its earliest new poll onwards. Both writes
    are idempotent, so a replay or a new checkpoint causes no data loss or duplicates.
    """

    spec = FEATURE_TABLE
    polled = replace(LiveIngest.spec, name="polled_features")

    def stream(self) -> DataFrame:
        return live_rows(self.follow("live_polls"))

    def start(self, interval: str | None = None) -> StreamingQuery:
        self.table = Warehouse(self.spark, self.data_dir, self.folder).feature_table()
        return super().start(interval)

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        polled_table = KeyedTable.get_or_create(self.spark, self.folder, self.polled)
        with cached(batch_df) as incoming_df:
            polled_table.merge(incoming_df, _deduplicate_polls)
            changes = StationChanges(incoming_df, "min(datetime)")
        changed_df = changes.rows_since(polled_table.read, "datetime")
        stored_df = changes.rows_with_context(
            self.table.read, "datetime", ["aqi"], LIVE_HISTORY_ROWS
        )
        context_df = stored_df.join(changed_df, list(FEATURE_KEY), "left_anti")
        series_df = materialise(
            changed_df.unionByName(context_df, allowMissingColumns=True)
        )
        self.table.upsert(
            polled_features(
                series_df, ChunkBoundaries.plan(series_df, STATION_ID, ["datetime"])
            )
        )


class LiveStatus(StreamJob):
    """Maintain the status board with a streaming aggregation that keeps one state row per station."""

    spec = TableSpec(
        "live_status",
        "station_id bigint, polled_at timestamp_ntz, live_aqi bigint, status string, "
        "last_online_at timestamp_ntz",
        (STATION_ID,),
    )
    output_mode = "update"

    def stream(self) -> DataFrame:
        return aggregate(
            parse_poll_aqi(self.follow("live_polls")),
            [STATION_ID],
            {
                "newest": "max(struct(polled_at, poll_id, live_aqi))",
                "last_online_at": f"max(IF({is_valid_level('live_aqi')}, polled_at, NULL))",
            },
        ).selectExpr(
            STATION_ID,
            "newest.polled_at",
            "newest.live_aqi",
            f"{level_text('newest.live_aqi', 'status')} AS status",
            "last_online_at",
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        # Replayed batches must still run so Spark commits the state. The upsert is idempotent.
        self.table.upsert(batch_df)


def stream_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available polls and return the live feature table."""
    return LiveIngest(spark, data_dir).catch_up()


def stream_incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features in event-time order for all valid polls, including late ones."""
    return IncrementalFeatures(spark, data_dir).catch_up()


def stream_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available polls and return the updated feature table."""
    return FeatureTableUpdates(spark, data_dir).catch_up()


def stream_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest AQI level, status and last online time for each polled station."""
    return LiveStatus(spark, data_dir).catch_up()
