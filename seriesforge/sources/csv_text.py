"""Parsing of landed CSV files whose full contents are stored in a ``csv_text`` column.

Every file has its own header, so Spark's CSV reader, which applies one column order to all
files, cannot read them. This module resolves column positions once per file, then explodes and
parses the lines in the JVM without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from seriesforge.columns import FEATURES, MEASURES, sql_type
from seriesforge.functions.clock import parse_csv_time
from seriesforge.functions.numbers import parse_number
from seriesforge.functions.projection import (
    alias_expressions,
    evaluate_once,
    string_array_literal,
)

FILE_KEY = ("file_id", "station_id")


def normalise_header_expr(header: str) -> str:
    """Return SQL that lowercases a header and replaces whitespace and hyphens with underscores."""
    return rf"regexp_replace(lower({header}), r'[\s-]', '_')"


@dataclass(frozen=True)
class CsvLayout:
    """Expected columns of a CSV file type: one timestamp column and a set of numeric columns."""

    time_header: str
    time_column: str
    numbers: tuple[str, ...]
    normalise_header: bool = False

    @property
    def expected_names(self) -> str:
        """The expected header names as a SQL array literal, with the timestamp column first."""
        return string_array_literal((self.time_header, *self.numbers))

    def headers(self, files_df: DataFrame) -> DataFrame:
        """Add a ``header`` array parsed from the first line; it is empty for a null or empty file."""
        line_expr = r"trim(TRAILING '\r' FROM substring_index(csv_text, '\n', 1))"
        if self.normalise_header:
            line_expr = normalise_header_expr(line_expr)
        names_expr = f"IF(csv_text <> '', split({line_expr}, ','), array())"
        return files_df.selectExpr("*", f"{evaluate_once(names_expr)} AS header")

    def cells(self, files_df: DataFrame) -> DataFrame:
        """Return one row per data line with each expected column as a string, or null if missing.

        ``line_no`` is 1-based and counts the header and empty lines.
        """
        positions = f"transform({self.expected_names}, name -> array_position(header, name) - 1)"
        lines_df = (
            self.headers(files_df)
            .selectExpr(*FILE_KEY, "csv_text", f"{positions} AS positions")
            .selectExpr(
                *FILE_KEY,
                "positions",
                r"posexplode(split(csv_text, r'\r?\n')) AS (index, line)",
            )
            .filter("index > 0 AND line <> ''")
            .selectExpr(
                *FILE_KEY,
                "index + 1 AS line_no",
                "positions",
                "split(line, ',') AS cells",
            )
        )
        columns = (self.time_column, *self.numbers)
        exprs = {
            name: f"get(cells, int(positions[{i}]))" for i, name in enumerate(columns)
        }
        return lines_df.selectExpr(
            "file_id", "line_no", "station_id", *alias_expressions(exprs)
        )

    def lines(self, files_df: DataFrame) -> DataFrame:
        """Return one typed row per data line. Invalid timestamps and numbers become null."""
        return self.cells(files_df).selectExpr(
            "file_id",
            "line_no",
            "station_id",
            f"{parse_csv_time(self.time_column)} AS {self.time_column}",
            *alias_expressions(
                {name: parse_number(name, sql_type(name)) for name in self.numbers}
            ),
        )


READING_FILES = CsvLayout("timestamp", "ts", MEASURES)
FEATURE_FILES = CsvLayout("datetime", "datetime", FEATURES, normalise_header=True)
