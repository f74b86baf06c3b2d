"""Summary statistics, histograms and density curves. Output size is independent of input size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from seriesforge.functions.numbers import number
from seriesforge.functions.projection import (
    aggregate,
    alias_expressions,
    unpivot_expr,
    string_array_literal,
)
from seriesforge.operators.quartiles import QUARTILES

DENSITY_POINTS = 200
# Replacing values by their cell's mean changes a density by less than 0.05% of the curve's peak.
_CELLS_PER_BANDWIDTH = 128
# Beyond this many bandwidths a Gaussian kernel is below 1e-21 of its peak.
_KERNEL_RADIUS = 10


def describe(
    df: DataFrame, measures: Sequence[str], quartiles: Mapping[str, Row]
) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, max and global quartiles."""
    fields = {
        name: {
            "value_count": f"count({name})",
            "mean_value": f"avg({name})",
            "std_value": f"stddev_samp({name})",
            "min_value": f"double(min({name}))",
            **{
                q: number(quartiles[name][q] if name in quartiles else None)
                for q in QUARTILES
            },
            "max_value": f"double(max({name}))",
        }
        for name in measures
    }
    return df.selectExpr(unpivot_expr("measure", fields))


def ranges(df: DataFrame, measures: Sequence[str]) -> dict[str, Row]:
    """Collect ``size``, ``low``, ``high`` and ``deviation`` for each measure with non-null values."""
    summary = df.selectExpr(
        *(
            f"struct(count({name}) AS size, double(min({name})) AS low, "
            f"double(max({name})) AS high, stddev_samp({name}) AS deviation) AS {name}"
            for name in measures
        )
    ).first()
    return {name: summary[name] for name in measures if summary[name].size}


def histograms(
    df: DataFrame, bins: Mapping[str, int], edge_slack: float = 0.0
) -> DataFrame:
    """Compute equal-width histograms with the given number of bins per measure, including empty bins.

    The maximum falls in the last bin. ``edge_slack`` is a tolerance, in bin widths: values that
    floating-point error puts just below an edge are treated as being on it.
    """
    measure_stats = ranges(df, list(bins))
    spans = {name: _histogram_range(measure_stats.get(name)) for name in bins}
    bin_exprs = [
        f"floor(({name} - {number(low)}) * {bins[name]} / {number(width)} + {number(edge_slack)})"
        for name, (low, width) in spans.items()
    ]
    num_bins = _constant_by_index([str(count) for count in bins.values()])
    binned = (
        df.selectExpr(
            f"posexplode(array({', '.join(bin_exprs)})) AS (_index, position)"
        )
        .filter("position IS NOT NULL")
        .selectExpr(
            "_index",
            f"int(least(position, {num_bins} - 1)) AS bin",
            "1L AS value_count",
        )
    )
    grid_sizes = [count if name in measure_stats else 0 for name, count in bins.items()]
    zero_grid = _build_grid(df, grid_sizes, "bin").selectExpr("*", "0L AS value_count")
    low, width = (
        _constant_by_index([number(span[i]) for span in spans.values()]) for i in (0, 1)
    )
    return aggregate(
        binned.union(zero_grid), ["_index", "bin"], {"value_count": "sum(value_count)"}
    ).selectExpr(
        f"{string_array_literal(bins)}[_index] AS measure",
        "bin",
        f"{low} + bin * {width} / {num_bins} AS bin_low",
        f"{low} + (bin + 1) * {width} / {num_bins} AS bin_high",
        "value_count",
    )


def kernel_densities(
    df: DataFrame, measures: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a grid from min to max.

    Values are first binned into cells much narrower than the bandwidth, so kernels are evaluated
    per cell and nearby grid point rather than per row. Constant measures produce no rows.
    """
    non_constant = {
        name: stats
        for name, stats in ranges(df, measures).items()
        if stats.low < stats.high
    }
    kde_params = {
        name: {
            "low": stats.low,
            "step": (stats.high - stats.low) / (num_points - 1),
            "bandwidth": stats.deviation * stats.size**-0.2,
            "size": stats.size,
        }
        for name, stats in non_constant.items()
    }
    param_exprs = {
        field: _constant_by_index(
            [number(kde_params.get(name, {}).get(field)) for name in measures]
        )
        for field in ("low", "step", "bandwidth", "size")
    }
    values_sql = ", ".join(
        f"double({name if name in kde_params else 'NULL'})" for name in measures
    )
    cell_expr = f"floor((value - {param_exprs['low']}) * {_CELLS_PER_BANDWIDTH} / {param_exprs['bandwidth']})"
    cells = aggregate(
        df.selectExpr(f"posexplode(array({values_sql})) AS (_index, value)").dropna(),
        ["_index", f"{cell_expr} AS cell"],
        {"weight": "count(*)", "centre": "avg(value)"},
    ).selectExpr("*", *alias_expressions(param_exprs))

    first_index = (
        f"greatest(0, floor((centre - {_KERNEL_RADIUS} * bandwidth - low) / step))"
    )
    last_index = f"least({num_points - 1}, ceil((centre + {_KERNEL_RADIUS} * bandwidth - low) / step))"
    kernels = cells.selectExpr(
        "*", f"explode(sequence(int({first_index}), int({last_index}))) AS grid_index"
    ).selectExpr(
        "_index",
        "grid_index",
        "weight * exp(-pow((low + grid_index * step - centre) / bandwidth, 2) / 2) AS mass",
    )
    grid_sizes = [num_points if name in kde_params else 0 for name in measures]
    zero_grid = _build_grid(df, grid_sizes, "grid_index").selectExpr("*", "0D AS mass")
    return (
        aggregate(
            kernels.union(zero_grid), ["_index", "grid_index"], {"mass": "sum(mass)"}
        )
        .selectExpr("*", *alias_expressions(param_exprs))
        .selectExpr(
            f"{string_array_literal(measures)}[_index] AS measure",
            "grid_index",
            "low + grid_index * step AS x",
            "bandwidth",
            f"mass / (size * bandwidth * {number(math.sqrt(math.tau))}) AS density",
        )
    )


def _histogram_range(stats: Row | None) -> tuple[float | None, float | None]:
    """Return a histogram's lower edge and total width. A constant measure gets a width of 1."""
    if stats is None:
        return None, None
    margin = 0.5 if stats.low == stats.high else 0.0
    return stats.low - margin, (stats.high + margin) - (stats.low - margin)


def _constant_by_index(constants: Sequence[str]) -> str:
    """Build a SQL expression that looks up a measure's constant by ``_index``."""
    return f"array({', '.join(constants)})[_index]"


def _build_grid(df: DataFrame, sizes: Sequence[int], position_col: str) -> DataFrame:
    """Generate grid positions from 0 to ``size - 1`` for each measure's ``_index``."""
    return (
        df.sparkSession.range(0, len(sizes), numPartitions=1)
        .selectExpr(
            "int(id) AS _index", f"explode(sequence(0, {max(sizes)})) AS {position_col}"
        )
        .filter(f"{position_col} < {_constant_by_index([str(size) for size in sizes])}")
    )
