"""Schemas and readers for the Parquet landing tables."""

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import (
    FEATURE_ROW_COLUMNS,
    MEASURES,
    READING_KEY,
    build_ddl_schema,
)

_RESPONSE_SCHEMA = "response_id bigint, station_id bigint, fetched_at timestamp_ntz, http_status int, body string"
_FILE_SCHEMA = "file_id bigint, station_id bigint, csv_text string"
_TREE_NODE_TYPE = (
    "struct<input_index: int, threshold: double, left_child: int, right_child: int, "
    "leaf_value: double, cover: bigint>"
)

SCHEMAS = {
    "stations": "station_id bigint, city string, geocode string",
    "pollution_responses": _RESPONSE_SCHEMA,
    "weather_responses": _RESPONSE_SCHEMA,
    "forecast_responses": _RESPONSE_SCHEMA,
    "live_polls": (
        "poll_id bigint, station_id bigint, polled_at timestamp_ntz, "
        "air_body string, weather_body string"
    ),
    "readings": f"reading_id bigint, {build_ddl_schema((*READING_KEY, *MEASURES))}",
    "reading_files": _FILE_SCHEMA,
    "feature_store": build_ddl_schema(FEATURE_ROW_COLUMNS),
    "feature_files": _FILE_SCHEMA,
    "model_versions": (
        "model_name string, model_version int, algorithm string, created_at timestamp_ntz, "
        "rmse double, mae double, r2 double, "
        "scaler array<struct<feature: string, data_min: double, data_max: double>>, "
        "model struct<intercept: double, weights: array<double>, tree_weight: double, "
        f"trees: array<array<{_TREE_NODE_TYPE}>>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to run costly per-row work (e.g. parsing) on all cores."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer files than cores; large scans keep their partitioning."""
    return _repartition_to_cores(df) if _has_few_files(df) else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, repartitioning it if it has JSON bodies and few files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern because the file source rejects a plain path to a single file.
    df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    has_json_body = any(column.endswith("body") for column in df.columns)
    if has_json_body and _has_few_files(read_table(spark, data_dir, name)):
        return _repartition_to_cores(df)
    return df


def _has_few_files(df: DataFrame) -> bool:
    """Check for fewer files than cores, counting partitions first to avoid listing large tables."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.select().rdd.getNumPartitions() <= num_cores
        and len(df.inputFiles()) < num_cores
    )


def _repartition_to_cores(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
