"""Skew-resistant joins on the station key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from seriesforge.columns import STATION_ID
from seriesforge.functions.projection import aggregate
from seriesforge.operators.chunks import ChunkBoundaries, get_long_series_threshold
from seriesforge.operators.latest import keep_latest
from seriesforge.operators.windows import RunningAggregate, with_running_aggregates
from seriesforge.workspace import cached, materialise

MAX_BROADCAST_ROWS_SETTING = "spark.seriesforge.maxBroadcastRows"

_DEFAULT_MAX_BROADCAST_ROWS = 250_000
# Only the largest stations are salted. Any beyond this limit holds under 1/50,000 of the rows.
_MAX_SALTED_STATIONS = 50_000


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS))
    )


def join_per_station(
    df: DataFrame, lookup: DataFrame, how: str = "inner", lookup_rows: int | None = None
) -> DataFrame:
    """Join to a narrow lookup table with one row per station, which should be cheap to recompute.

    The lookup is counted and broadcast if it is small. Otherwise the rows of skewed stations are
    salted, and those stations' lookup rows are replicated for every salt value.
    """
    spark = df.sparkSession
    if (lookup.count() if lookup_rows is None else lookup_rows) <= max_broadcast_rows(
        spark
    ):
        return df.join(broadcast(lookup), STATION_ID, how)

    threshold = get_long_series_threshold(spark)
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    counts = df.groupBy(STATION_ID).count().filter(f"count > {threshold}")
    skewed_stations = counts.orderBy("count", STATION_ID, ascending=False).limit(
        _MAX_SALTED_STATIONS
    )
    salt_counts = materialise(
        skewed_stations.selectExpr(
            STATION_ID, f"least(count div {threshold}, {num_partitions}) AS _n"
        )
    )

    def add_salt(side: DataFrame, salt_template: str) -> DataFrame:
        joined = side.join(broadcast(salt_counts), STATION_ID, "left")
        return joined.selectExpr(
            *side.columns, f"{salt_template.format('coalesce(_n, 1)')} AS _salt"
        )

    # Salting by input partition ID distributes even identical rows and is stable across task retries.
    salted = add_salt(df, "spark_partition_id() % {}")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, {} - 1))")
    return salted.join(replicated_lookup, [STATION_ID, "_salt"], how).drop("_salt")


def split_apply_by_station(
    df: DataFrame,
    stations: DataFrame,
    transform_matched: Callable[[DataFrame], DataFrame],
    transform_unmatched: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one transform to rows matching ``stations`` and another to the rest, then union them."""
    stations = materialise(stations.select(STATION_ID))
    station_count = stations.count()
    if station_count == 0:
        return transform_unmatched(df)
    unmatched = transform_unmatched(
        join_per_station(df, stations, "left_anti", station_count)
    )
    return unmatched.unionByName(
        transform_matched(join_per_station(df, stations, "left_semi", station_count))
    )


def join_as_of(
    df: DataFrame,
    time_col: str,
    history: DataFrame,
    history_time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``state``: the station's latest history row at or before each row's time, or null.

    ``state`` holds ``history_time_col`` and ``value_cols``. The history is scanned once, and records
    before a station's first input row are reduced to one ahead of the shuffle. Both sides are then
    unioned into one series and the history is forward-filled, which avoids join fan-out.
    """
    queries = df.selectExpr("*", f"{time_col} AS _time", "true AS _asks")
    range_aggs = {"_first": "min(_time)", "_last": "max(_time)"}
    with cached(aggregate(queries, [STATION_ID], range_aggs)) as time_ranges:
        pruned_history = join_per_station(history, time_ranges).filter(
            f"{history_time_col} <= _last"
        )
        clamped_history = pruned_history.selectExpr(
            STATION_ID,
            f"greatest({history_time_col}, _first) AS _time",
            history_time_col,
            *value_cols,
        )
        deduplicated_history = materialise(
            keep_latest(clamped_history, [STATION_ID, "_time"], [history_time_col])
        )

    state_expr = f"struct({', '.join((history_time_col, *value_cols))}) AS _known"
    combined = queries.unionByName(
        deduplicated_history.selectExpr(
            STATION_ID, "_time", "false AS _asks", state_expr
        ),
        allowMissingColumns=True,
    )
    chunks = ChunkBoundaries.plan(combined, STATION_ID, ("_time", "_asks"))
    forward_filled = with_running_aggregates(
        combined, chunks, {"state": RunningAggregate("max", "_known")}
    )
    return forward_filled.filter("_asks").select(*df.columns, "state")
