"""Test helpers for comparing results and writing small tables."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame

from seriesforge.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)


def dataset_path(name: str) -> str:
    """Return the directory of the named test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_landed(data_dir: str, table: str) -> pa.Table:
    """Read a landed table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet")


def write_table_file(
    data_dir: Path | str, table: str, rows: Iterable[dict] | pa.Table
) -> str:
    """Add a Parquet part file to a table's directory. Columns missing from a row are null."""
    if not isinstance(rows, pa.Table):
        schema = pq.read_schema(f"{dataset_path('sf0.001')}/{table}.parquet")
        rows = pa.Table.from_pylist(list(rows), schema)
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def make_poll(poll_id: int, hour: float, aqi: int | None, station_id: int = 1) -> dict:
    """Build a synthetic poll ``hour`` hours after ``START``. It is valid if it has an AQI level."""
    components = dict.fromkeys(["pm2_5", "pm10", "no2", "o3", "so2", "co"], 1)
    return {
        "poll_id": poll_id,
        "station_id": station_id,
        "polled_at": START + timedelta(hours=hour),
        "air_body": json.dumps(
            {"list": [{"main": {"aqi": aqi}, "components": components}]}
        ),
        "weather_body": json.dumps(
            {"main": {"temp": 1, "humidity": 1}, "wind": {"speed": 1}}
        ),
    }


def write_test_dataset(data_dir: Path, **overrides: Iterable[dict] | pa.Table) -> str:
    """Write the smallest dataset to ``data_dir``, replacing the tables given in ``overrides``."""
    for table in SCHEMAS:
        rows = (
            overrides[table]
            if table in overrides
            else read_landed(dataset_path("sf0.001"), table)
        )
        write_table_file(data_dir, table, rows)
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(data: DataFrame | pa.Table, *order: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by the given columns."""
    return _to_arrow_table(data).to_pandas().sort_values(list(order), ignore_index=True)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = _sort_table(_to_arrow_table(actual)), _sort_table(
        _to_arrow_table(expected)
    )
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ in {set(actual_schema) ^ set(expected_schema) or 'order'}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            np.testing.assert_array_equal(
                left.drop_null(), right.drop_null(), err_msg=name
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, adding their count to ``read_counter`` each time they are computed."""

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
