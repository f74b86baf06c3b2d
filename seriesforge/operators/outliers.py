"""Clip and count outliers using interquartile range (IQR) fences."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from seriesforge.columns import STATION_ID
from seriesforge.functions.numbers import clip, number
from seriesforge.functions.projection import aggregate, unpivot_expr, with_columns
from seriesforge.operators.joins import join_per_station
from seriesforge.operators.quartiles import quartiles_by_station
from seriesforge.workspace import materialise

FENCE_FACTOR = 1.5
# A value on a fence is not an outlier, even if floating-point error puts it just outside.
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Fences:
    """SQL expressions for a measure's first and third quartiles and the derived IQR bounds."""

    q1: str
    q3: str

    @property
    def lower(self) -> str:
        """The inclusive lower bound for non-outliers."""
        return f"({self.q1} - {number(FENCE_FACTOR)} * ({self.q3} - {self.q1}))"

    @property
    def upper(self) -> str:
        """The inclusive upper bound for non-outliers."""
        return f"({self.q3} + {number(FENCE_FACTOR)} * ({self.q3} - {self.q1}))"


NO_FENCES = Fences(number(None), number(None))


def pooled_fences(
    quartiles: Mapping[str, Row], measures: Sequence[str]
) -> dict[str, Fences]:
    """Build each measure's fences from SQL literals, so applying them requires no join."""
    fences = {
        name: Fences(number(row.q1), number(row.q3)) for name, row in quartiles.items()
    }
    return {measure: fences.get(measure, NO_FENCES) for measure in measures}


def with_station_iqr_bounds(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, dict[str, Fences]]:
    """Return the input with per-station quartile columns, and fences that reference those columns."""
    fences = {
        measure: Fences(f"_q1_{measure}", f"_q3_{measure}") for measure in measures
    }
    pivot_aggs = {
        f"_{quartile}_{measure}": f"max(IF(measure = '{measure}', {quartile}, NULL))"
        for measure in measures
        for quartile in ("q1", "q3")
    }
    lookup = materialise(
        aggregate(quartiles_by_station(df, measures), [STATION_ID], pivot_aggs)
    )
    return join_per_station(df, lookup, "left"), fences


def clip_to_bounds(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip each measure to its fences, as a double. Nulls are preserved."""
    return with_columns(
        df,
        {
            name: clip(name, bounds.lower, bounds.upper)
            for name, bounds in fences.items()
        },
    )


def count_outliers(
    df: DataFrame,
    fences: Mapping[str, Fences],
    group_cols: Sequence[str] = (),
    total: bool = False,
) -> DataFrame:
    """Report fences, outlier counts and outliers as a percentage of all rows, per group and measure.

    If ``total`` is set, add a ``total`` row that sums the counts across measures.
    """
    tolerance = number(FENCE_TOLERANCE)
    aggs = {"_rows": "count(*)"}
    fields = {}
    for name, bounds in fences.items():
        aggs |= {
            f"q1_{name}": f"max({bounds.q1})",
            f"q3_{name}": f"max({bounds.q3})",
            f"value_count_{name}": f"count({name})",
            f"below_{name}": f"count_if({name} < {bounds.lower} - {tolerance})",
            f"above_{name}": f"count_if({name} > {bounds.upper} + {tolerance})",
        }
        fields[name] = _outlier_report_exprs(Fences(f"q1_{name}", f"q3_{name}"), [name])
    if total:
        fields["total"] = _outlier_report_exprs(NO_FENCES, fences)
    report = aggregate(df, group_cols, aggs).selectExpr(
        *group_cols, "_rows", unpivot_expr("measure", fields)
    )
    return report.selectExpr(
        "* EXCEPT (_rows)",
        "below + above AS outliers",
        "try_divide(100 * (below + above), _rows) AS outlier_pct",
    )


def _outlier_report_exprs(bounds: Fences, measures: Iterable[str]) -> dict[str, str]:
    def sum_across_measures(prefix: str) -> str:
        return " + ".join(f"{prefix}_{name}" for name in measures)

    return {
        "value_count": sum_across_measures("value_count"),
        "q1": bounds.q1,
        "q3": bounds.q3,
        "lower_bound": bounds.lower,
        "upper_bound": bounds.upper,
        "below": sum_across_measures("below"),
        "above": sum_across_measures("above"),
    }
