"""Load feature files into the versioned feature table and report on the load."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import FEATURE_KEY, FEATURES, MEASURES, STATION_ID, sql_type
from seriesforge.functions.numbers import parse_number
from seriesforge.functions.projection import aggregate, alias_expressions
from seriesforge.operators.latest import keep_latest, get_latest_distinct_rows
from seriesforge.plans.warehouse import FEATURE_TABLE, Warehouse
from seriesforge.session import run_concurrently
from seriesforge.sources.csv_text import FEATURE_FILES, FILE_KEY
from seriesforge.sources.tables import read_repartitioned, read_table
from seriesforge.storage.keyed_table import KeyedTable, SchemaMismatchError, TableSpec

_log = logging.getLogger(__name__)

RECENT_ROWS = 1_000


def load_files(files: DataFrame, table: KeyedTable) -> int:
    """Upsert feature files in a single commit and return the number of rows written.

    Duplicate keys keep the last line of the latest file. A file without a timestamp column has no
    valid timestamps, so all of its lines are dropped.
    """
    lines = FEATURE_FILES.lines(files).filter("datetime IS NOT NULL")
    row_count = table.upsert(lines, latest_by=["file_id", "line_no"]).count
    _log.info(
        "loaded %d rows into %s version %d",
        row_count,
        table.spec.name,
        table.spec.version,
    )
    return row_count


def upsert_or_add_version(rows: DataFrame, root: str, spec: TableSpec) -> int:
    """Upsert into the first table version with a matching schema and return its version number.

    Versions are tried in order, starting at ``spec``. If none matches, a new version is created.
    """
    while True:
        try:
            KeyedTable.get_or_create(rows.sparkSession, root, spec).upsert(rows)
        except SchemaMismatchError as exc:
            _log.info(
                "%s version %d refused the rows: %s", spec.name, spec.version, exc
            )
            schema = rows.schema.simpleString()
            spec = TableSpec(
                spec.name, schema, spec.key, spec.event_time, spec.version + 1
            )
        else:
            return spec.version


def load_feature_table(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load the landed feature files into the feature table and return the full table.

    Header names are normalised and non-numeric values become null. An incoming row overwrites
    every column of an existing row with the same key. The load is atomic and idempotent.
    """
    table = Warehouse(spark, data_dir, warehouse).feature_table()
    load_files(read_repartitioned(spark, data_dir, "feature_files"), table)
    return table.read()


def feature_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and duplicate columns and type mismatches for each feature file."""
    files = read_repartitioned(spark, data_dir, "feature_files")
    mismatch_exprs = {
        name: f"bool_or({name} <> '' AND {parse_number(name, sql_type(name))} IS NULL)"
        for name in FEATURES
    }
    type_mismatches = aggregate(FEATURE_FILES.cells(files), ["file_id"], mismatch_exprs)
    issue_exprs = {
        "missing_columns": f"array_except({FEATURE_FILES.expected_names}, header)",
        "unknown_columns": f"array_except(header, {FEATURE_FILES.expected_names})",
        "doubled_columns": "filter(header, (name, at) -> array_position(header, name) <= at)",
        "mistyped_columns": f"array({', '.join(f'IF({n}, {n!r}, NULL)' for n in FEATURES)})",
    }
    report_exprs = {
        name: f"array_join(sort_array(array_distinct({array_expr})), ',')"
        for name, array_expr in issue_exprs.items()
    }
    return (
        FEATURE_FILES.headers(files)
        .join(type_mismatches, "file_id", "left")
        .selectExpr(*FILE_KEY, *alias_expressions(report_exprs))
        .selectExpr("*", f"concat({', '.join(report_exprs)}) = '' AS conforms")
    )


def feature_load_report(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the lines in each file by load outcome: dropped, superseded, updated or inserted."""
    files = read_repartitioned(spark, data_dir, "feature_files")
    lines = FEATURE_FILES.lines(files).select(*FEATURE_KEY, "file_id")
    line_counts = aggregate(
        lines,
        ["file_id"],
        {"data_lines": "count(*)", "dropped": "count_if(datetime IS NULL)"},
    )
    stored_keys = (
        Warehouse(spark, data_dir, warehouse).feature_rows().select(*FEATURE_KEY)
    )
    latest_file_by_key = aggregate(
        lines.filter("datetime IS NOT NULL").unionByName(
            stored_keys, allowMissingColumns=True
        ),
        FEATURE_KEY,
        {"winner": "max(file_id)", "is_stored": "bool_or(file_id IS NULL)"},
    )
    upsert_counts = aggregate(
        latest_file_by_key,
        ["winner AS file_id"],
        {"updated": "count_if(is_stored)", "inserted": "count_if(NOT is_stored)"},
    )
    counts = (
        files.select(*FILE_KEY)
        .join(line_counts, "file_id", "left")
        .join(upsert_counts, "file_id", "left")
    )
    return counts.fillna(0).selectExpr(
        *FILE_KEY,
        "data_lines",
        "dropped",
        "data_lines - dropped - updated - inserted AS superseded",
        "updated",
        "inserted",
    )


def feature_table_versions(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store feature rows and raw readings under one table name, and summarise both versions.

    The readings have a different schema, so they go to the next version and leave the current
    version unchanged.
    """
    store = Warehouse(spark, data_dir, warehouse)
    store.feature_table(start_empty=True)
    valid_df = (
        read_table(spark, data_dir, "readings")
        .filter("ts IS NOT NULL")
        .withColumnRenamed("ts", "datetime")
    )
    readings = keep_latest(valid_df, FEATURE_KEY, ["reading_id"]).selectExpr(
        *FEATURE_KEY, *MEASURES
    )
    _, new_version = run_concurrently(
        spark,
        [
            store.feature_table,
            partial(upsert_or_add_version, readings, store.root, FEATURE_TABLE),
        ],
    )
    current_summary, new_summary = (
        _station_summary(
            KeyedTable.find(spark, store.root, FEATURE_TABLE.name, version)
        )
        for version in (FEATURE_TABLE.version, new_version)
    )
    return current_summary.union(new_summary)


def recent_feature_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each station's latest 1,000 feature rows for the dashboard, ranked from 1 (latest)."""
    features = Warehouse(spark, data_dir, warehouse).feature_rows()
    recent_df = get_latest_distinct_rows(
        features, [STATION_ID], "datetime", RECENT_ROWS
    )
    return recent_df.selectExpr(*FEATURE_KEY, "recency", *FEATURES)


def _station_summary(table: KeyedTable) -> DataFrame:
    agg_exprs = {
        "row_count": "count(*)",
        "column_count": str(len(table.schema)),
        "first_datetime": f"min({table.spec.event_time})",
        "last_datetime": f"max({table.spec.event_time})",
        "mean_aqi": "avg(aqi)",
    }
    station_stats = aggregate(table.read(), [STATION_ID], agg_exprs)
    return station_stats.selectExpr(f"{table.spec.version} AS table_version", "*")
