"""Pearson correlations."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from seriesforge.operators.moments import Moments, collect_moments
from seriesforge.session import create_local_df

# Limits the number of null patterns, and so the summaries collected to the driver, to 2 ** 14.
MAX_VARIABLES = 14

_MATRIX_SCHEMA = (
    "column_a string, column_b string, pair_count bigint, correlation double"
)


def pairwise_correlations(df: DataFrame, variables: Mapping[str, str]) -> DataFrame:
    """Correlate each pair of named expressions over the rows where both are non-null.

    A single pass computes moments per null pattern; each pair then merges the patterns in which
    both variables are present. The correlation is null if either variable is constant.
    """
    if len(variables) > MAX_VARIABLES:
        raise ValueError(f"at most {MAX_VARIABLES} variables can be correlated at once")
    exprs = list(variables.values())
    mask_expr = " + ".join(
        f"IF({expr} IS NULL, 0, {1 << bit})" for bit, expr in enumerate(exprs)
    )
    moments_by_mask = collect_moments(df, mask_expr, exprs)

    matrix = {}
    for (a, name_a), (b, name_b) in combinations_with_replacement(
        enumerate(variables), 2
    ):
        pair_mask = 1 << a | 1 << b
        pair_moments = [
            moments
            for mask, moments in moments_by_mask.items()
            if mask & pair_mask == pair_mask
        ]
        cell = (
            _correlation_from_moments(reduce(Moments.merge, pair_moments), a, b)
            if pair_moments
            else (0, None)
        )
        matrix[name_a, name_b] = matrix[name_b, name_a] = cell
    return create_local_df(
        df.sparkSession, [(*pair, *matrix[pair]) for pair in matrix], _MATRIX_SCHEMA
    )


def ranked_correlations(
    df: DataFrame, target: str, variables: Mapping[str, str], label_col: str
) -> DataFrame:
    """Correlate each named column with ``target``, dropping rows with a null in any of them.

    ``sort_order`` ranks the columns from 1 by ascending correlation, nulls last, then by name.
    """
    complete_rows = df.dropna(subset=[target, *variables.values()])
    entries = []
    for label, column in variables.items():
        denominator = (
            f"sqrt(regr_sxx({target}, {column}) * regr_syy({target}, {column}))"
        )
        corr_expr = f"try_divide(regr_sxy({target}, {column}), {denominator})"
        entries.append(
            f"struct({corr_expr} IS NULL AS absent, {corr_expr} AS value, '{label}' AS label)"
        )
    return (
        complete_rows.selectExpr(
            "count(*) AS row_count", f"array({', '.join(entries)}) AS entries"
        )
        .selectExpr("row_count", "posexplode(sort_array(entries)) AS (position, entry)")
        .selectExpr(
            f"entry.label AS {label_col}",
            "row_count",
            "entry.value AS correlation",
            "position + 1 AS sort_order",
        )
    )


def _correlation_from_moments(
    moments: Moments, a: int, b: int
) -> tuple[int, float | None]:
    if moments.low[a] == moments.high[a] or moments.low[b] == moments.high[b]:
        return moments.count, None
    correlation = moments.scatter[a, b] / math.sqrt(
        moments.scatter[a, a] * moments.scatter[b, b]
    )
    return moments.count, max(-1.0, min(1.0, float(correlation)))
