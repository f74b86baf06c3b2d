"""Shared Spark session and dataset fixtures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import SparkSession

from seriesforge.operators.chunks import LONG_SERIES_ROWS_SETTING
from seriesforge.operators.joins import MAX_BROADCAST_ROWS_SETTING
from seriesforge.sources.tables import SCHEMAS
from tests.support import dataset_path, read_landed, write_test_dataset

_NON_NULLABLE_COLUMNS = {"polled_at", "fetched_at", "datetime"}
_DEDUP_KEYS = {"live_polls": ["poll_id"], "feature_store": ["station_id", "datetime"]}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session. Its time zone enters DST within the data, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "16")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so small datasets exercise the chunking and salting code paths."""
    thresholds = {LONG_SERIES_ROWS_SETTING: "2", MAX_BROADCAST_ROWS_SETTING: "1"}
    for name, value in thresholds.items():
        spark.conf.set(name, value)
    yield
    for name in thresholds:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest dataset, injecting nulls into all optional columns and adding duplicate rows."""
    rng, tables = np.random.default_rng(7), {}
    for name in sorted(SCHEMAS.keys() - {"model_versions"}):
        table = read_landed(dataset_path("sf0.001"), name)
        if name in _DEDUP_KEYS:
            table = table.filter(
                ~table.to_pandas().duplicated(_DEDUP_KEYS[name]).to_numpy()
            )
        for idx, column in enumerate(table.column_names):
            if not column.endswith("_id") and column not in _NON_NULLABLE_COLUMNS:
                null_mask = rng.random(len(table)) < max(0.002, 1 / len(table))
                table = table.set_column(
                    idx, column, pc.if_else(null_mask, None, table[column])
                )
        if name in _DEDUP_KEYS:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        tables[name] = table
    return write_test_dataset(tmp_path_factory.mktemp("rough"), **tables)
