"""Test edge cases on synthetic rows with hand-computed expected results."""

import json
from datetime import timedelta

from seriesforge.operators.changes import StationChanges, make_period_reader
from seriesforge.plans import feature_table, serving
from seriesforge.sources.tables import read_table
from tests.support import START, write_table_file

LOCAL_START = START + timedelta(hours=5)


def make_feature_history(station_id, aqi_values, last_hour=-1):
    """Build hourly feature rows ending at an offset of `last_hour` hours from `LOCAL_START`."""
    hours = range(last_hour - len(aqi_values) + 1, last_hour + 1)
    return [
        {
            "station_id": station_id,
            "datetime": LOCAL_START + timedelta(hours=hour),
            "aqi": aqi,
        }
        for hour, aqi in zip(hours, aqi_values, strict=True)
    ]


def test_full_history_is_read_only_for_stations_with_too_few_recent_rows(
    spark, tmp_path
):
    history_rows = [
        *make_feature_history(1, [1] * 500),
        *make_feature_history(2, [2] * 5, last_hour=-3_000),
    ] * 2
    df = read_table(
        spark,
        write_table_file(tmp_path, "feature_store", history_rows),
        "feature_store",
    )
    unbounded_reads = []

    def reader_spy(since=None, before=None):
        unbounded_reads.append(since is None)
        return make_period_reader(df, "datetime")(since, before)

    for station_id, expect_unbounded_read in ((1, False), (2, True)):
        changes = StationChanges(
            df.filter(f"station_id = {station_id}"), f"TIMESTAMP_NTZ'{LOCAL_START}'"
        )
        assert changes.rows_before(reader_spy, "datetime", ["aqi"], 3).count() == 3
        assert any(unbounded_reads) == expect_unbounded_read


def test_load_report_accounts_for_every_line(spark, tmp_path):
    csv_by_file_id = {
        1: "DateTime\n2024-03-01 04:00\n2024-03-02 00:00\nnever\n\n2024-03-03 00:00",
        2: "datetime\r\n2024-03-02 00:00\r\n2024-03-02 00:00:00\r\n",
        3: "Date Time\n2024-03-04 00:00",
        4: None,
    }
    files = [
        {"file_id": file_id, "station_id": 1, "csv_text": text}
        for file_id, text in csv_by_file_id.items()
    ]
    data_dir = write_table_file(
        write_table_file(tmp_path, "feature_store", make_feature_history(1, [3])),
        "feature_files",
        files,
    )
    assert sorted(
        feature_table.feature_load_report(spark, data_dir).drop("station_id").collect()
    ) == [
        (1, 4, 1, 1, 1, 1),
        (2, 2, 0, 1, 0, 1),
        (3, 1, 1, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_best_model_breaks_ties_by_lowest_version(spark, tmp_path):
    scaler = [{"feature": "ozone", "data_min": 0.0, "data_max": 1.0}]
    model = {"intercept": 0.0, "weights": [1.0], "tree_weight": 0.0, "trees": []}
    common_fields = {
        "model_name": "trial",
        "created_at": START,
        "scaler": scaler,
        "model": model,
    }
    rmse_by_version = {1: 0.5, 2: 0.5, 3: 0.9, 4: None}
    versions = [
        common_fields | {"model_version": version, "rmse": rmse}
        for version, rmse in rmse_by_version.items()
    ]
    data_dir = write_table_file(tmp_path, "model_versions", versions)
    (best,) = serving.best_model_version(spark, data_dir).collect()
    assert (best.model_version, best.rmse) == (1, 0.5)
