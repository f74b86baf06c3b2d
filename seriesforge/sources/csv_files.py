"""Readers for directories of CSV files in which each file has its own header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, min_by, monotonically_increasing_id

from seriesforge.functions.clock import parse_exact_time
from seriesforge.functions.numbers import parse_number
from seriesforge.functions.projection import alias_expressions, string_array_literal
from seriesforge.operators.joins import max_broadcast_rows
from seriesforge.sources.csv_text import FILE_KEY, normalise_header_expr
from seriesforge.workspace import materialise


def read_station_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files into the landing table schema: ids and the full ``csv_text``.

    Each path must contain ``station_id=<n>`` and ``file_id=<n>`` in a directory or file name.
    """

    def extract_id_expr(name: str) -> str:
        id_expr = rf"try_cast(regexp_extract(path, r'.*{name}=(-?\d+)', 1) AS BIGINT)"
        return f"coalesce({id_expr}, raise_error('no {name} in ' || path)) AS {name}"

    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    with_path_df = files_df.selectExpr("_metadata.file_path AS path", "value")
    return with_path_df.selectExpr(*map(extract_id_expr, FILE_KEY), "value AS csv_text")


def read_csv_folder(
    spark: SparkSession, path: str, dtypes: Mapping[str, str]
) -> DataFrame:
    """Read a directory of CSV files of any size into one typed row per data line.

    Header names are normalised, and column order may differ between files. Missing columns,
    invalid or non-finite numbers and invalid timestamps are read as null.
    """
    lines_df = spark.read.text(path).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS start",
        "value",
    )
    indexed_df = lines_df.filter("start = 0").withColumn(
        "place", monotonically_increasing_id()
    )
    first_df = indexed_df.groupBy("file").agg(min_by("value", "place").alias("line"))
    position = (
        f"int(array_position(split({normalise_header_expr('line')}, ','), name)) - 1"
    )
    positions = (
        f"transform({string_array_literal(dtypes)}, name -> {position}) AS positions"
    )
    headers_df = materialise(
        first_df.selectExpr("file", "xxhash64(line) AS header", positions)
    )
    if headers_df.count() <= max_broadcast_rows(spark):
        headers_df = broadcast(headers_df)

    data_df = lines_df.join(headers_df, "file").filter(
        "value <> '' AND xxhash64(value) <> header"
    )
    cells_df = data_df.selectExpr("positions", "split(value, ',') AS cells").selectExpr(
        *alias_expressions(
            {name: f"get(cells, positions[{i}])" for i, name in enumerate(dtypes)}
        )
    )
    parse_exprs = {
        name: (
            parse_exact_time(name)
            if dtype == "timestamp_ntz"
            else parse_number(name, dtype)
        )
        for name, dtype in dtypes.items()
    }
    return cells_df.selectExpr(*alias_expressions(parse_exprs))
