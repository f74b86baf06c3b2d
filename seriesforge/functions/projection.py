"""Helpers for building projections and aggregations from named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name`` for ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator so it is evaluated only once.

    Catalyst would inline a plain projection into every downstream filter and lambda that uses it.
    """
    return f"explode(array({expression}))"


def unpivot_expr(label_col: str, fields: Mapping[str, Mapping[str, str]]) -> str:
    """Unpivot to one row per entry, with its key in ``label_col`` and a column per expression."""
    structs = (
        f"struct('{label}' AS {label_col}, {', '.join(alias_expressions(expressions))})"
        for label, expressions in fields.items()
    )
    return f"inline(array({', '.join(structs)}))"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(repr, values))})"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add a column for each named expression, replacing any existing column of the same name."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, group_by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by columns or aliased expressions and compute the named aggregates."""
    return df.groupBy(*map(expr, group_by)).agg(
        *map(expr, alias_expressions(expressions))
    )
