"""Select the latest rows per key, reducing the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seriesforge.functions.projection import aggregate


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the latest row by the ``order`` columns, which must be non-null."""
    if len(order) > 1:
        return get_latest_rows(rows, key, order, 1).drop("recency")
    # One max_by per column, all selecting the same row, keeps this a hash aggregation.
    aggs = {
        name: f"max_by({name}, {order[0]})" for name in rows.columns if name not in key
    }
    return aggregate(rows, key, aggs)


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows per key by ``order``, numbered from 1 in ``recency``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task emits only its
    local top ``limit`` rows per key, so a skewed key is never shuffled in full.
    """
    order_by = ", ".join(f"{name} DESC" for name in order)
    recency_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{recency_expr} AS recency").filter(
        f"recency <= {limit}"
    )


def get_latest_distinct_rows(
    rows: DataFrame, key: Sequence[str], time_col: str, limit: int
) -> DataFrame:
    """Like ``get_latest_rows``, for input where rows with the same key and time are exact duplicates.

    Deduplication runs only on the rows that pass the rank filter.
    """
    recency_expr = (
        f"dense_rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {time_col} DESC)"
    )
    return (
        rows.selectExpr("*", f"{recency_expr} AS recency")
        .filter(f"recency <= {limit}")
        .distinct()
    )
