"""Tests for pipeline stages that exchange data through directories of CSV files on disk."""

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from seriesforge import cli
from seriesforge.columns import MEASURES
from seriesforge.plans import csv_chain
from seriesforge.plans.preprocessing import preprocess_files
from seriesforge.plans.warehouse import Warehouse
from seriesforge.sources.csv_files import read_csv_folder
from tests.support import (
    START,
    with_read_counter,
    write_table_file,
    get_physical_plan,
)


def make_readings_csv(readings, columns, line_sep):
    """Build synthetic CSV text from (hours after ``START``, AQI level) pairs."""
    lines = [",".join(columns)]
    for hour, aqi in readings:
        cells = {
            "timestamp": f"{START + timedelta(hours=hour):%Y-%m-%d %H:%M}",
            "aqi": str(aqi),
        }
        lines.append(",".join(cells.get(column, "2") for column in columns))
    return line_sep.join(lines)


def test_load_readings_folder_is_idempotent(spark, tmp_path):
    columns = ["timestamp", *MEASURES]
    file_contents = {
        "station_id=1/file_id=10.csv": make_readings_csv(
            [(23, 1), (23, 0), *((hour, 3) for hour in range(24, 49))],
            columns[::-1],
            "\r\n",
        ),
        "station_id=1/file_id=9.csv": make_readings_csv(
            [(h, 4) for h in range(25)], columns, "\n"
        ),
        "station_id=2_file_id=1.csv": "timestamp,aqi\nnever,1\n",
        "station_id=2_file_id=2.csv": "timestamp,aqi",
        "station_id=2_file_id=3.csv": "",
    }
    (tmp_path / "files/station_id=1").mkdir(parents=True)
    for name, text in file_contents.items():
        (tmp_path / "files" / name).write_bytes(text.encode())
    existing_rows = [
        {"station_id": 1, "datetime": START + timedelta(hours=h), "aqi": 5}
        for h in (0, 24)
    ]
    data_dir = write_table_file(tmp_path, "feature_store", existing_rows)
    warehouse_dir = str(tmp_path / "warehouse")

    cli_args = [
        "--data",
        data_dir,
        "--source",
        f"{tmp_path}/files",
        "--warehouse",
        warehouse_dir,
    ]
    for _ in range(2):
        assert cli.main(["load_readings_folder", *cli_args], spark) == 0
    features_df = (
        Warehouse(spark, data_dir, warehouse_dir).feature_rows().orderBy("datetime")
    )
    assert features_df.select(
        "aqi", "aqi_lag_1", "aqi_pct_change", "target_aqi_24h"
    ).collect() == [
        (5, None, None, None),
        (0, 4, -1, 3),
        (3, 0, None, 3),
    ]
    for output, expected_count in {
        "preprocessed/readings": 52,
        "built_features": 2,
    }.items():
        files = Path(warehouse_dir, "outputs", output, "current").glob("*.csv")
        assert (
            sum(len(list(csv.DictReader(f.read_text().splitlines()))) for f in files)
            == expected_count
        )


@pytest.mark.usefixtures("as_if_huge")
def test_parses_each_file_with_its_own_header_across_splits(spark, tmp_path):
    csv_body = "".join(f"{i},2024-03-01 00:00:00.000001\n" for i in range(2_000))
    (tmp_path / "large.csv").write_text(f"Station-Id,at\n{csv_body}")
    (tmp_path / "small.csv").write_bytes(
        b"level,at,station id\r\nInfinity,never,-1\r\n\r\n1.5"
    )
    column_types = {"station_id": "bigint", "at": "timestamp_ntz", "level": "double"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    try:
        rows = read_csv_folder(spark, str(tmp_path), column_types).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [(i, datetime(2024, 3, 1, microsecond=1), None) for i in range(2_000)]
    assert sorted(map(tuple, rows), key=str) == sorted(
        [*expected, (-1, None, None), (None, None, 1.5)], key=str
    )


@pytest.fixture
def small_files(spark, tmp_path):
    """Yield a directory of synthetic CSVs, including edge cases, scanned with one task per file."""
    input_dir = tmp_path / "files"
    columns = ["timestamp", *MEASURES]
    input_dir.mkdir()
    file_contents = [
        "",
        "timestamp,aqi",
        "timestamp,aqi\nnever,1\n\n2024-03-01 00:00,\n",
    ]
    for hour in range(2 * spark.sparkContext.defaultParallelism + 2):
        file_contents += 2 * [
            make_readings_csv([(hour, 1), (hour, hour % 5)], columns, "\n")
        ]
    for i, text in enumerate(file_contents):
        (input_dir / f"station_id={i % 2}_file_id={i // 2}.csv").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    yield input_dir
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_profiling_partition_count_scales_with_input_size(
    spark, small_files, monkeypatch
):
    monkeypatch.setattr(csv_chain, "preprocess_files", lambda files, output: files)
    cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(file.stat().st_size for file in small_files.iterdir())

    def get_profiling_input():
        return csv_chain.preprocess_csv_folder(spark, str(small_files), "unused")

    assert get_profiling_input().rdd.getNumPartitions() == cores
    monkeypatch.setattr(csv_chain, "_TASK_TEXT_BYTES", total_bytes / (cores + 0.5))
    assert get_profiling_input().rdd.getNumPartitions() == cores + 1
    monkeypatch.setattr(csv_chain, "_TASK_TEXT_BYTES", 100)
    assert "Exchange" not in get_physical_plan(get_profiling_input())


@pytest.mark.parametrize(("hours", "built"), [(0, []), (49, [(None, 2), (None, 2)])])
def test_preprocessed_lines_are_parsed_once(spark, tmp_path, monkeypatch, hours, built):
    # The rows have no station_id, and each is duplicated with the same file_id and line_no.
    readings = 2 * [(hour, 2) for hour in range(hours)]
    (tmp_path / "lines").mkdir()
    text = make_readings_csv(
        readings, ["file_id", "line_no", "timestamp", *MEASURES], "\n"
    )
    (tmp_path / "lines/part.csv").write_text(text.replace("timestamp", "ts"))
    read_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        csv_chain,
        "read_csv_folder",
        lambda *args: with_read_counter(read_csv_folder(*args), read_counter),
    )
    features_df = csv_chain.build_features_from_csv(
        spark, f"{tmp_path}/lines", f"{tmp_path}/features"
    )
    assert features_df.select("station_id", "aqi").collect() == built
    assert read_counter.value == len(readings)
