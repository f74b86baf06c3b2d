"""Three-stage pipeline from readings files to the feature table, with CSV intermediate outputs.

Each stage is idempotent and can run on its own, reading either the previous stage's ``current``
folder or external files.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import (
    FEATURE_KEY,
    FEATURE_ROW_COLUMNS,
    MEASURES,
    READING_KEY,
    sql_type,
)
from seriesforge.operators.series import build_complete_features
from seriesforge.plans.preprocessing import preprocess_files
from seriesforge.plans.warehouse import Warehouse
from seriesforge.sources.csv_files import read_csv_folder, read_station_files
from seriesforge.sources.csv_text import FILE_KEY
from seriesforge.storage.outputs import find_output, publish
from seriesforge.workspace import cached

_log = logging.getLogger(__name__)

_READING_CSV_TYPES = {
    "file_id": "bigint",
    "line_no": "bigint",
    **{name: sql_type(name) for name in (*READING_KEY, *MEASURES)},
}
_FEATURE_CSV_TYPES = {name: sql_type(name) for name in FEATURE_ROW_COLUMNS}
# Large enough to amortise task startup, small enough to sort a task's lines in a few MB.
_TASK_TEXT_BYTES = 4 * 2**20


def preprocess_csv_folder(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse and profile a folder of readings files whose paths encode the station and file id."""
    return preprocess_files(
        _repartition_small_files(read_station_files(spark, source)), output
    )


def build_features_from_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Build complete feature rows from a folder of preprocessed readings and write them as CSV.

    A station's series spans its files. Duplicate timestamps keep the last line of the latest file.
    """
    csv_df = read_csv_folder(spark, source, _READING_CSV_TYPES)
    readings = csv_df.selectExpr("*", "struct(file_id, line_no) AS reading_id")
    # Cache so that chunk planning and window computation don't each read and parse the files.
    with cached(readings):
        return publish(build_complete_features(readings), output, "csv").read()


def load_features_from_csv(
    spark: SparkSession, data_dir: str, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert feature CSVs with one row per station and timestamp, and return the full table."""
    table = Warehouse(spark, data_dir, warehouse).feature_table()
    features = read_csv_folder(spark, source, _FEATURE_CSV_TYPES).dropna(
        subset=list(FEATURE_KEY)
    )
    _log.info("loaded %d rows into %s", table.upsert(features).count, table.spec.name)
    return table.read()


def load_readings_folder(
    spark: SparkSession, data_dir: str, source: str, warehouse: str | None = None
) -> DataFrame:
    """Preprocess a folder of readings files, build their features and load the feature table."""
    store = Warehouse(spark, data_dir, warehouse)
    preprocessed_path = store.output("preprocessed")
    features_path = store.output("built_features")
    preprocess_csv_folder(spark, source, preprocessed_path)
    build_features_from_csv(
        spark, find_output(spark, f"{preprocessed_path}/readings").path, features_path
    )
    return load_features_from_csv(
        spark, data_dir, find_output(spark, features_path).path, store.root
    )


def _repartition_small_files(files: DataFrame) -> DataFrame:
    """Repartition many small files by total input size; return larger files unchanged.

    Spark adds a 4 MB open cost to each file when planning a scan. Small files therefore produce
    nearly empty partitions, and every profiling pass would launch a task for each of them.
    """
    scan = files._jdf.queryExecution().analyzed().collectLeaves().head()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(scan.stats().sizeInBytes() / _TASK_TEXT_BYTES)
    )
    if files.select().rdd.getNumPartitions() <= 2 * num_partitions:
        return files
    return files.repartition(num_partitions, *FILE_KEY)
