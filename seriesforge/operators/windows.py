"""Window functions over series that may be too long for one task.

All three operators return exactly the same result as a standard window over each full series, but
no task processes more than one chunk of it (see ``chunks``):

* ``with_window_columns``: bounded row frames, such as lags and rolling means;
* ``with_running_aggregates``: unbounded frames, such as running sums and forward fills;
* ``with_row_index``: each row's position in a global ordering.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from seriesforge.functions.projection import aggregate, alias_expressions
from seriesforge.operators.chunks import CHUNK, ChunkBoundaries


@dataclass(frozen=True)
class BoundedWindow:
    """A window expression and its row bounds. ``{series}`` is the placeholder for the window spec."""

    template: str
    back: int = 0
    ahead: int = 0


def lag(expr: str, offset: int = 1) -> BoundedWindow:
    """Build a window expression for the value ``offset`` rows before the current row."""
    return BoundedWindow(f"lag({expr}, {offset}) OVER ({{series}})", back=offset)


def lead(expr: str, offset: int = 1) -> BoundedWindow:
    """Build a window expression for the value ``offset`` rows after the current row."""
    return BoundedWindow(f"lead({expr}, {offset}) OVER ({{series}})", ahead=offset)


def rolling(function: str, expr: str, window_size: int) -> BoundedWindow:
    """Aggregate the available values in the current and preceding ``window_size - 1`` rows."""
    frame = f"ROWS {window_size - 1} PRECEDING"
    return BoundedWindow(
        f"{function}({expr}) OVER ({{series}} {frame})", back=window_size - 1
    )


def strict_rolling(function: str, expr: str, window_size: int) -> BoundedWindow:
    """Build a rolling ``mean`` or ``max`` as a double, null if the window is partial or has nulls.

    Nulls are replaced with NaN, which propagates through both sum and max. This halves the work
    per frame compared with also counting its non-null values.
    """
    nan_filled = f"coalesce(double({expr}), double('nan'))"
    sql_function, divisor = {"mean": ("sum", window_size), "max": ("max", 1)}[function]
    result = f"nanvl({rolling(sql_function, nan_filled, window_size).template} / {divisor}, NULL)"
    return BoundedWindow(
        f"IF(row_number() OVER ({{series}}) >= {window_size}, {result}, NULL)",
        window_size - 1,
    )


def last_non_null(expr: str, lookback: int) -> BoundedWindow:
    """Build a window expression for the last non-null value in the preceding ``lookback`` rows."""
    frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    return BoundedWindow(f"last({expr}, true) OVER ({{series}} {frame})", back=lookback)


def with_window_columns(
    df: DataFrame, chunks: ChunkBoundaries, columns: Mapping[str, BoundedWindow]
) -> DataFrame:
    """Add columns computed over bounded row frames within each series.

    Interior rows are computed within their chunk. Rows near a chunk boundary are computed in a
    second window over only the first and last rows of every chunk in the series, which together
    cover their frames, however short some chunks may be. Overlapping chunks avoid this second
    window, which would recompute the input.
    """
    lookback = max(column.back for column in columns.values())
    lookahead = max(column.ahead for column in columns.values())
    order_clause = f"ORDER BY {', '.join(chunks.order)}"
    chunk_window = f"PARTITION BY {chunks.key}, {CHUNK} {order_clause}"
    df = chunks.assign(df)

    def build_window_exprs(window_spec: str) -> list[str]:
        return alias_expressions(
            {name: c.template.format(series=window_spec) for name, c in columns.items()}
        )

    def near_boundary_expr(preceding: int, following: int) -> str:
        near_start = (
            f"lag({chunks.order[0]}, {preceding}) OVER ({chunk_window}) IS NULL"
        )
        near_end = f"lead({chunks.order[0]}, {following}) OVER ({chunk_window}) IS NULL"
        return f"({near_start} OR {near_end})"

    if not chunks.cuts:
        return df.selectExpr("*", *build_window_exprs(chunk_window)).drop(CHUNK)
    if chunks.margins:
        if max(lookback, lookahead) > chunks.overlap:
            raise ValueError(f"the chunks overlap by only {chunks.overlap} rows")
        return chunks.without_copies(
            df.selectExpr("*", *build_window_exprs(chunk_window))
        ).drop(CHUNK)

    incomplete_frame_expr = (
        f"{chunks.is_cut} AND {near_boundary_expr(lookback, lookahead)} AS _unfinished"
    )
    interior_rows = df.selectExpr(
        "*", *build_window_exprs(chunk_window), incomplete_frame_expr
    ).filter("NOT _unfinished")
    boundary_rows = (
        df.filter(chunks.is_cut)
        .selectExpr(
            "*",
            incomplete_frame_expr,
            f"{near_boundary_expr(lookback + lookahead, lookback + lookahead)} AS _seam",
        )
        .filter("_seam")
        .selectExpr(
            "*", *build_window_exprs(f"PARTITION BY {chunks.key} {order_clause}")
        )
        .filter("_unfinished")
    )
    return interior_rows.unionByName(boundary_rows.drop("_seam")).drop(
        CHUNK, "_unfinished"
    )


_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min`` or ``max`` over preceding rows, or following rows if ``later``."""

    function: str
    value: str
    later: bool = False
    include_own: bool = True

    def over(self, partition_cols: Sequence[str], order: Sequence[str]) -> str:
        """Build the window expression. Following rows use a reversed sort to run in linear time."""
        direction = "DESC" if self.later else "ASC"
        order_by = ", ".join(f"{name} {direction}" for name in order)
        frame_end = "CURRENT ROW" if self.include_own else "1 PRECEDING"
        return (
            f"{self.function}({self.value}) OVER (PARTITION BY {', '.join(partition_cols)} "
            f"ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        )


def with_running_aggregates(
    df: DataFrame,
    chunks: ChunkBoundaries,
    columns: Mapping[str, RunningAggregate],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over each series, or each contiguous subgroup defined by ``within``.

    Each chunk is aggregated independently, then merged with the totals of the preceding chunks
    (the following chunks for ``later`` aggregates).
    """
    group_cols = (chunks.key, *within)
    partition_cols = (*group_cols, CHUNK)
    df = chunks.assign(df)
    partial_results = df.selectExpr(
        "*",
        *alias_expressions(
            {
                name: column.over(partition_cols, chunks.order)
                for name, column in columns.items()
            }
        ),
    )
    if not chunks.cuts:
        return partial_results.drop(CHUNK)

    chunk_totals = aggregate(
        df.filter(chunks.is_cut),
        partition_cols,
        {
            name: f"{column.function}({column.value})"
            for name, column in columns.items()
        },
    )
    carry_exprs = {
        f"_carried_{name}": RunningAggregate(
            column.function, name, column.later, False
        ).over(group_cols, [CHUNK])
        for name, column in columns.items()
    }
    # Only groups that span chunks need carry-over totals, so at most two rows per boundary are broadcast.
    carry_totals = chunk_totals.selectExpr(
        *partition_cols,
        *alias_expressions(carry_exprs),
        f"count(*) OVER (PARTITION BY {', '.join(group_cols)}) AS _pieces",
    ).filter("_pieces > 1")
    merge_exprs = {
        name: _MERGE_TEMPLATES[column.function].format(name, f"_carried_{name}")
        for name, column in columns.items()
    }
    return partial_results.join(
        broadcast(carry_totals), list(partition_cols), "left"
    ).selectExpr(
        *(name for name in df.columns if name != CHUNK), *alias_expressions(merge_exprs)
    )


def with_row_index(df: DataFrame, chunks: ChunkBoundaries) -> tuple[DataFrame, int]:
    """Return the input with a zero-based global ``row_index``, and the total row count.

    ``chunks`` must have no key and a unique ordering.
    """
    df = chunks.assign(df)
    chunk_sizes = dict(df.groupBy(CHUNK).count().collect())
    offsets = accumulate(
        (chunk_sizes.get(chunk, 0) for chunk in range(len(chunks.cuts))), initial=0
    )
    offset_expr = f"from_json('{list(offsets)}', 'array<bigint>')[{CHUNK}]"
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {CHUNK} ORDER BY {', '.join(chunks.order)})"
    )
    indexed = df.selectExpr(
        f"* EXCEPT ({CHUNK})", f"{offset_expr} + {row_number_expr} - 1 AS row_index"
    )
    return indexed, sum(chunk_sizes.values())
