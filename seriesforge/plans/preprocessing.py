"""Validation, parsing, cleaning and export of readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import AIR_MEASURES, MEASURES
from seriesforge.functions.projection import aggregate
from seriesforge.operators.cleaning import (
    deduplicate_with_counts,
    handle_missing_values,
    null_cells,
    count_nulls,
)
from seriesforge.operators.distributions import describe
from seriesforge.operators.outliers import clip_to_bounds, pooled_fences
from seriesforge.operators.quartiles import global_quartiles
from seriesforge.plans.profiling import capped_correlations, outlier_totals
from seriesforge.session import run_concurrently
from seriesforge.sources.csv_text import FILE_KEY, READING_FILES
from seriesforge.sources.tables import read_repartitioned, read_table
from seriesforge.storage.outputs import Output, publish
from seriesforge.workspace import cached, new_folder


def preprocess_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the landed reading files, write the rows in timestamp order, and profile them."""
    files = read_repartitioned(spark, data_dir, "reading_files")
    return preprocess_files(files, output or new_folder(spark, "preprocessed"))


def preprocess_files(files: DataFrame, output: str) -> DataFrame:
    """Parse reading files, write the rows in timestamp order, and write profiling reports.

    Writes these CSV outputs under ``output``: ``readings`` (read back and returned),
    ``rejected_lines`` (no valid timestamp), ``summary``, ``null_counts``, ``outliers`` and
    ``correlations``. Outliers are capped only for the correlations; saved values are unchanged.
    """
    with cached(READING_FILES.lines(files)) as lines:
        readings = lines.filter("ts IS NOT NULL")
        quartiles = global_quartiles(readings, MEASURES)
        bounds = pooled_fences(quartiles, AIR_MEASURES)
        output_builders = {
            "readings": lambda: readings.orderBy("ts", "file_id", "line_no"),
            "rejected_lines": lambda: lines.filter("ts IS NULL").drop("ts"),
            "summary": lambda: describe(readings, MEASURES, quartiles),
            "null_counts": lambda: count_nulls(readings, ("ts", *MEASURES)),
            "outliers": lambda: outlier_totals(readings, bounds),
            "correlations": lambda: capped_correlations(readings, bounds),
        }

        def write_output(name: str) -> Output:
            return publish(output_builders[name](), f"{output}/{name}", "csv")

        readings_output, *_ = run_concurrently(
            files.sparkSession,
            [partial(write_output, name) for name in output_builders],
        )
    return readings_output.read()


def reading_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, valid and invalid lines, null cells and time range per file."""
    files = read_repartitioned(spark, data_dir, "reading_files")
    missing_columns_expr = (
        f"size(array_except({READING_FILES.expected_names}, header)) AS missing_columns"
    )
    count_aggregates = {
        "data_lines": "count(*)",
        "valid_lines": "count(ts)",
        "bad_time_lines": "count_if(ts IS NULL)",
        "null_cells": f"sum(IF(ts IS NULL, 0, {null_cells(MEASURES)}))",
    }
    time_range_aggregates = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    file_stats = aggregate(
        READING_FILES.lines(files),
        ["file_id"],
        count_aggregates | time_range_aggregates,
    )
    headers = READING_FILES.headers(files).selectExpr(*FILE_KEY, missing_columns_expr)
    return headers.join(file_stats, "file_id", "left").fillna(0, list(count_aggregates))


def readings_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all readings losslessly to CSV for other tools, then read back and return them."""
    readings = read_repartitioned(spark, data_dir, "readings")
    return publish(readings, output or new_folder(spark, "export"), "csv").read()


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the lowest ID and a copy count. Revisions are preserved."""
    return deduplicate_with_counts(
        read_table(spark, data_dir, "readings"), "reading_id"
    )


def drop_and_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings missing a timestamp or AQI, zero-fill other measures and flag complete rows."""
    return handle_missing_values(
        read_table(spark, data_dir, "readings"), ("ts", "aqi"), MEASURES[1:]
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip AQI and pollutant values to their interquartile range (IQR) bounds."""
    readings = read_table(spark, data_dir, "readings")
    return clip_to_bounds(
        readings, pooled_fences(global_quartiles(readings, AIR_MEASURES), AIR_MEASURES)
    )
