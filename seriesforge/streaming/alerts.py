"""Streaming alerts for stations reporting hazardous air quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import STATION_ID
from seriesforge.functions.levels import WORST_LEVEL, is_valid_level
from seriesforge.functions.projection import aggregate
from seriesforge.operators.changes import StationChanges
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.joins import join_per_station
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.windows import RunningAggregate, with_running_aggregates
from seriesforge.sources.payloads import parse_poll_aqi
from seriesforge.storage.keyed_table import BatchId, KeyedTable, TableSpec
from seriesforge.streaming.job import StreamJob
from seriesforge.workspace import cached

_POLL_AQI_TABLE = TableSpec(
    "poll_levels",
    "station_id bigint, polled_at timestamp_ntz, poll_id bigint, live_aqi bigint",
    (STATION_ID, "polled_at"),
    "polled_at",
)
_deduplicate_polls = partial(keep_latest, key=_POLL_AQI_TABLE.key, order=["poll_id"])


def find_hazardous_runs(aqi_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive hazardous polls, grouped by the poll that clears it."""
    cleared_at = RunningAggregate(
        "min", f"IF(live_aqi < {WORST_LEVEL}, polled_at, NULL)", later=True
    )
    chunks = ChunkBoundaries.plan(aqi_df, STATION_ID, ["polled_at"])
    return aggregate(
        with_running_aggregates(aqi_df, chunks, {"cleared_at": cleared_at}).filter(
            f"live_aqi = {WORST_LEVEL}"
        ),
        [STATION_ID, "cleared_at"],
        {
            "started_at": "min(polled_at)",
            "last_hazardous_at": "max(polled_at)",
            "polls": "count(*)",
        },
    )


class HazardAlerts(StreamJob):
    """Maintains one alert per run of hazardous polls, open until a lower AQI level clears it.

    A late poll can extend, split or merge runs. Each batch therefore recomputes a station's alerts
    from the earliest one it could affect, and marks those that no longer exist as withdrawn.
    """

    spec = TableSpec(
        "hazard_alerts",
        "station_id bigint, started_at timestamp_ntz, last_hazardous_at timestamp_ntz, "
        "polls bigint, cleared_at timestamp_ntz, withdrawn boolean",
        (STATION_ID, "started_at"),
        "started_at",
    )

    def stream(self) -> DataFrame:
        return parse_poll_aqi(self.follow("live_polls")).filter(
            is_valid_level("live_aqi")
        )

    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        aqi_table = KeyedTable.get_or_create(self.spark, self.folder, _POLL_AQI_TABLE)
        with cached(batch_df) as new_polls_df:
            aqi_table.merge(new_polls_df, _deduplicate_polls, batch_id)
            changes = StationChanges(
                self._restart_points(new_polls_df), "min(changed_from)"
            )
        self._revise_alerts(aqi_table, changes, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().filter("NOT withdrawn").drop("withdrawn")

    def _restart_points(self, new_polls_df: DataFrame) -> DataFrame:
        """Return each station's earliest new poll time and the start of each alert it may affect."""
        starts_df = aggregate(
            new_polls_df, [STATION_ID], {"changed_from": "min(polled_at)"}
        )
        if self.table.is_empty():
            return starts_df
        affected_df = join_per_station(self.result(), starts_df).filter(
            "cleared_at IS NULL OR cleared_at >= changed_from"
        )
        return starts_df.union(affected_df.select(STATION_ID, "started_at"))

    def _revise_alerts(
        self, aqi_table: KeyedTable, changes: StationChanges, batch_id: BatchId
    ) -> None:
        with cached(
            find_hazardous_runs(changes.rows_since(aqi_table.read, "polled_at"))
        ) as runs_df:
            existing_df = changes.rows_since(self.table.read, "started_at").filter(
                "NOT withdrawn"
            )
            stale_df = existing_df.drop("withdrawn").join(
                runs_df, list(self.spec.key), "left_anti"
            )
            current_df = runs_df.selectExpr("*", "false AS withdrawn")
            updates_df = current_df.unionByName(
                stale_df.selectExpr("*", "true AS withdrawn")
            )
            self.table.upsert(updates_df, batch_id)


def stream_hazard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process available polls and return all hazard alerts; open ones have a null ``cleared_at``."""
    return HazardAlerts(spark, data_dir).catch_up()
