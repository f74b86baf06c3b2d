"""Find the stored rows affected by new data without scanning a table's full history."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame

from seriesforge.columns import STATION_ID
from seriesforge.functions.clock import in_period
from seriesforge.functions.projection import aggregate
from seriesforge.operators.joins import join_per_station
from seriesforge.operators.latest import get_latest_distinct_rows
from seriesforge.workspace import materialise

# Initial lookback window. Older rows are read only for stations with too few context rows in it.
RECENT_PERIOD = timedelta(days=4)


class PeriodReader(Protocol):
    """Read a table's rows from ``since`` up to ``before``, scanning as little data as possible."""

    def __call__(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> DataFrame: ...


def make_period_reader(rows: DataFrame, time_col: str) -> PeriodReader:
    """Create a reader that applies a time filter, which Spark pushes down to the scan."""
    return lambda since=None, before=None: rows.filter(
        in_period(time_col, since, before)
    )


class StationChanges:
    """The changed stations, each with a start time computed by the ``start`` aggregate expression."""

    def __init__(self, rows: DataFrame, start: str):
        self._starts = materialise(
            aggregate(rows, [STATION_ID], {"changed_from": start})
        )
        self._stations, earliest = self._starts.selectExpr(
            "count(*)", "min(changed_from)"
        ).first()
        self._earliest = earliest or datetime.max

    def rows_since(self, reader: PeriodReader, time_col: str) -> DataFrame:
        """Return each changed station's rows at or after its start time.

        Nothing before the earliest start time is read.
        """
        recent_df = self._with_start(reader(since=self._earliest))
        return recent_df.filter(f"{time_col} >= changed_from").drop("changed_from")

    def rows_before(
        self, reader: PeriodReader, time_col: str, value_cols: Sequence[str], count: int
    ) -> DataFrame:
        """Return each changed station's latest ``count`` distinct rows before its start time.

        The lookback is unbounded, so these rows can be of any age.
        """
        columns = (STATION_ID, time_col, *value_cols)
        lookback_start = self._earliest - RECENT_PERIOD

        def materialise_latest(rows: DataFrame) -> DataFrame:
            return materialise(
                get_latest_distinct_rows(
                    rows.select(*columns), [STATION_ID], time_col, count
                )
            )

        latest_df = materialise_latest(
            self._with_start(reader(since=lookback_start)).filter(
                f"{time_col} < changed_from"
            )
        )
        older_df = self.rows_of_others(
            reader, latest_df.filter(f"recency = {count}"), lookback_start
        )
        if older_df is not None:
            latest_df = materialise_latest(
                older_df.select(*columns).union(latest_df.select(*columns))
            )
        return latest_df.select(*columns)

    def rows_with_context(
        self, reader: PeriodReader, time_col: str, value_cols: Sequence[str], count: int
    ) -> DataFrame:
        """Return the union of ``rows_before`` and ``rows_since``."""
        context_df = self.rows_before(reader, time_col, value_cols, count)
        return context_df.union(
            self.rows_since(reader, time_col).select(*context_df.columns)
        )

    def rows_of_others(
        self,
        reader: PeriodReader,
        excluded_df: DataFrame,
        before: datetime | None = None,
    ) -> DataFrame | None:
        """Return rows for changed stations not in ``excluded_df``, or None if it contains them all."""
        unmatched_df = self._starts.join(excluded_df, STATION_ID, "left_anti")
        if station_count := unmatched_df.count():
            return join_per_station(
                reader(before=before), unmatched_df, "semi", station_count
            )
        return None

    def _with_start(self, stored_df: DataFrame) -> DataFrame:
        return join_per_station(stored_df, self._starts, lookup_rows=self._stations)
