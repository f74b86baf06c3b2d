"""Join pollution and weather responses into readings.

The two sources are unioned and grouped by station and timestamp, so a single shuffle both selects
each source's latest entry and joins the sources. Re-aggregating the result with later arrivals is
equivalent to aggregating everything at once, which streaming requires.
"""

from pyspark.sql import DataFrame

from seriesforge.columns import (
    AIR_MEASURES,
    READING_KEY,
    WEATHER_MEASURES,
    build_ddl_schema,
)
from seriesforge.functions.projection import aggregate
from seriesforge.sources.payloads import POLLUTION_HISTORY, WEATHER_HISTORY

# Leading struct fields, compared in order to select the latest response, then its last entry.
_PRECEDENCE = {
    "fetched_at": "timestamp_ntz",
    "response_id": "bigint",
    "item_pos": "int",
}
_MEASURES_BY_SOURCE = {"pollution": AIR_MEASURES, "weather": WEATHER_MEASURES}

_PRECEDENCE_FIELDS = ", ".join(
    f"{name} {sql_type}" for name, sql_type in _PRECEDENCE.items()
)
ENTRY_SCHEMA = ", ".join(
    [
        build_ddl_schema(READING_KEY),
        *(
            f"{source} struct<{_PRECEDENCE_FIELDS}, {build_ddl_schema(measures)}>"
            for source, measures in _MEASURES_BY_SOURCE.items()
        ),
    ]
)


def union_response_entries(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Union pollution and weather entries that have a timestamp, with one struct column per source."""

    def pack_entries(entries: DataFrame, source: str) -> DataFrame:
        fields = ", ".join((*_PRECEDENCE, *_MEASURES_BY_SOURCE[source]))
        timestamped = entries.filter("ts IS NOT NULL")
        return timestamped.selectExpr(*READING_KEY, f"struct({fields}) AS {source}")

    return pack_entries(POLLUTION_HISTORY.rows(pollution), "pollution").unionByName(
        pack_entries(WEATHER_HISTORY.rows(weather), "weather"), allowMissingColumns=True
    )


def pair_entries(entries: DataFrame) -> DataFrame:
    """Return one row per station and timestamp with each source's latest entry, or null if missing."""
    return aggregate(
        entries,
        READING_KEY,
        {source: f"max({source})" for source in _MEASURES_BY_SOURCE},
    )


def select_matched_readings(pairs: DataFrame) -> DataFrame:
    """Flatten pairs that have both sources into readings, with the IDs of the selected responses."""
    return pairs.filter("pollution IS NOT NULL AND weather IS NOT NULL").selectExpr(
        *READING_KEY,
        *(
            f"{source}.{name}"
            for source, measures in _MEASURES_BY_SOURCE.items()
            for name in measures
        ),
        *(
            f"{source}.response_id AS {source}_response_id"
            for source in _MEASURES_BY_SOURCE
        ),
    )
