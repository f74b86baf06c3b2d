"""Deduplication and null handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seriesforge.functions.projection import aggregate, with_columns


def null_cells(columns: Sequence[str]) -> str:
    """Return a SQL expression that counts each row's nulls in the given columns."""
    return " + ".join(f"int({name} IS NULL)" for name in columns)


def deduplicate_with_counts(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all non-ID columns, keeping the lowest ID and the row count as ``copies``."""
    group_cols = [name for name in df.columns if name != id_col]
    deduplicated_df = aggregate(
        df, group_cols, {id_col: f"min({id_col})", "copies": "count(*)"}
    )
    return deduplicated_df.select(*df.columns, "copies")


def handle_missing_values(
    df: DataFrame, required_cols: Sequence[str], optional_cols: Sequence[str]
) -> DataFrame:
    """Drop rows with a null required value, fill optional nulls with 0, and count the fills per row."""
    valid_df = df.dropna(subset=list(required_cols)).selectExpr(
        "*", f"{null_cells(optional_cols)} AS filled_cells"
    )
    return with_columns(
        valid_df.fillna(0, list(optional_cols)), {"is_complete": "filled_cells = 0"}
    )


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the total, null and non-null counts for each column in a single pass."""
    counts_df = aggregate(
        df, [], {"row_count": "count(*)", **{c: f"count({c})" for c in columns}}
    )
    return counts_df.unpivot(
        ["row_count"], list(columns), "column_name", "value_count"
    ).selectExpr(
        "column_name",
        "row_count",
        "row_count - value_count AS null_count",
        "value_count",
    )
