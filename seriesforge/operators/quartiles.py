"""Exact and approximate quartiles.

Exact quartiles interpolate linearly at position ``p * (n - 1)`` of the sorted values. Spark's
``percentile`` collects all distinct values of a group in one task. Here values are counted first,
which reduces sensor data to a few thousand rows per measure before any shuffle, and are then ranked
by a chunked running sum, which scales even if all values are distinct.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from seriesforge.columns import STATION_ID
from seriesforge.functions.projection import (
    aggregate,
    alias_expressions,
    unpivot_expr,
    string_array_literal,
)
from seriesforge.operators.chunks import (
    ChunkBoundaries,
    get_long_series_threshold,
    repartition_by_row_count,
)
from seriesforge.operators.joins import split_apply_by_station
from seriesforge.operators.windows import RunningAggregate, with_running_aggregates
from seriesforge.workspace import materialise

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# A sketch of this size has a normalised rank error below 0.02% with 99% confidence.
SKETCH_SIZE = 16_384


def collect_by_measure(summary: DataFrame) -> dict[str, Row]:
    """Collect a summary with one row per measure into a dict keyed by measure."""
    return {row.measure: row for row in summary.collect()}


def global_quartiles(rows: DataFrame, measures: Sequence[str]) -> dict[str, Row]:
    """Compute exact quartiles for each measure with non-null values."""
    return collect_by_measure(_quartiles_from_ranks(rows, measures, by=[]))


def quartiles_by_station(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and exact quartiles per station and measure with non-null values.

    Rows are first counted per station. Short series are sorted in an array, and only long series
    are ranked across tasks.
    """
    station_counts = materialise(rows.groupBy(STATION_ID).count())
    (total_rows,) = station_counts.selectExpr("coalesce(sum(count), 0)").first()
    return split_apply_by_station(
        rows,
        station_counts.filter(
            f"count > {get_long_series_threshold(rows.sparkSession)}"
        ),
        lambda long_series: _quartiles_from_ranks(long_series, measures, [STATION_ID]),
        lambda short_series: _quartiles_from_sorted_arrays(
            repartition_by_row_count(short_series, [STATION_ID], total_rows), measures
        ),
    )


def approximate_quartiles(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and approximate quartiles per measure using mergeable KLL sketches."""
    sketches = rows.selectExpr(
        *(f"count({name}) AS {name}_count" for name in measures),
        *(
            f"kll_sketch_agg_double(double({name}), {SKETCH_SIZE}) AS {name}"
            for name in measures
        ),
    )
    fields = {
        name: {"value_count": f"{name}_count", "_sketch": name} for name in measures
    }
    quartile_exprs = {
        name: f"IF(value_count > 0, kll_sketch_get_quantile_double(_sketch, {probability}D), NULL)"
        for name, probability in QUARTILES.items()
    }
    unpivoted = sketches.selectExpr(unpivot_expr("measure", fields))
    return unpivoted.selectExpr(
        "measure", "value_count", *alias_expressions(quartile_exprs)
    )


def value_counts(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each non-null ``value`` per group and measure ``_index``."""
    values_sql = ", ".join(f"double({name})" for name in measures)
    unpivoted = rows.selectExpr(
        *by, f"posexplode(array({values_sql})) AS (_index, value)"
    )
    return materialise(
        unpivoted.filter("value IS NOT NULL").groupBy(*by, "_index", "value").count()
    )


def quantile_edges(
    rows: DataFrame,
    measures: Sequence[str],
    num_bins: int,
    counts: DataFrame | None = None,
) -> list[np.ndarray]:
    """Compute each measure's equal-frequency bin edges from its exact cumulative distribution.

    Pass the result of ``value_counts`` as ``counts`` to avoid rescanning the input.
    """
    counts = value_counts(rows, measures) if counts is None else counts
    edges = _with_cumulative_counts(counts, by=[]).filter(
        f"_up_to * {num_bins} div value_count > (_up_to - count) * {num_bins} div value_count"
    )
    edge_rows = edges.filter("_up_to < value_count").select("_index", "value").collect()
    return [
        np.sort([value for index, value in edge_rows if index == measure_index])
        for measure_index in range(len(measures))
    ]


def _quartiles_from_ranks(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    quartile_exprs = _interpolate_quartiles(
        lambda rank: f"min(IF(_up_to > {rank}, value, NULL))"
    )
    ranked = _with_cumulative_counts(value_counts(rows, measures, by), by)
    return aggregate(ranked, [*by, "_index", "value_count"], quartile_exprs).selectExpr(
        *by,
        f"{string_array_literal(measures)}[_index] AS measure",
        "value_count",
        *quartile_exprs,
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's inclusive cumulative count ``_up_to`` and the group total ``value_count``."""
    key, *within = *by, "_index"
    return with_running_aggregates(
        counts,
        ChunkBoundaries.plan(counts, key, [*within, "value"]),
        {
            "_up_to": RunningAggregate("sum", "count"),
            "_from": RunningAggregate("sum", "count", later=True),
        },
        within,
    ).selectExpr("*", "_up_to + _from - count AS value_count")


def _quartiles_from_sorted_arrays(
    rows: DataFrame, measures: Sequence[str]
) -> DataFrame:
    sorted_arrays = aggregate(
        rows,
        [STATION_ID],
        {name: f"sort_array(collect_list(double({name})))" for name in measures},
    )
    fields = {
        name: {"_sorted": name, "value_count": f"bigint(size({name}))"}
        for name in measures
    }
    quartile_exprs = _interpolate_quartiles(lambda rank: f"_sorted[int({rank})]")
    return (
        sorted_arrays.selectExpr(STATION_ID, unpivot_expr("measure", fields))
        .filter("value_count > 0")
        .selectExpr(
            STATION_ID, "measure", "value_count", *alias_expressions(quartile_exprs)
        )
    )


def _interpolate_quartiles(value_at_rank: Callable[[str], str]) -> dict[str, str]:
    """Build interpolated quartile expressions, given a lookup for the value at a zero-based rank."""
    quartile_exprs = {}
    for name, probability in QUARTILES.items():
        position = f"({probability}D * (value_count - 1))"
        low = value_at_rank(f"floor({position})")
        high = value_at_rank(f"ceil({position})")
        quartile_exprs[name] = f"{low} + ({high} - {low}) * ({position} % 1)"
    return quartile_exprs
