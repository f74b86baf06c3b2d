"""Streaming jobs match batch results for any arrival order and tolerate failures and replays."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from seriesforge.streaming import alerts, polls, predictions, readings, results_sql
from tests.support import (
    assert_same_rows,
    write_table_file,
    make_poll,
    read_landed,
    run_duckdb_query,
)

POLL_TABLES = ["live_polls"]
STREAMS = {
    polls.LiveIngest: (POLL_TABLES, results_sql.LIVE_FEATURE_TABLE),
    polls.IncrementalFeatures: (POLL_TABLES, results_sql.POLL_HISTORY_FEATURES),
    polls.FeatureTableUpdates: (POLL_TABLES, results_sql.POLLED_FEATURE_TABLE),
    polls.LiveStatus: (POLL_TABLES, results_sql.STATUS_BOARD),
    alerts.HazardAlerts: (POLL_TABLES, results_sql.HAZARD_ALERTS),
    readings.ReadingUpserts: (["readings"], results_sql.CURRENT_READINGS),
    readings.HourlyMeans: (["readings"], results_sql.HOURLY_MEANS),
    readings.ResponseJoin: (
        ["pollution_responses", "weather_responses"],
        results_sql.PAIRED_READINGS,
    ),
    predictions.PollScoring: (POLL_TABLES, results_sql.POLL_SCORES),
    predictions.ForecastRefresh: (["forecast_responses"], results_sql.FORECAST_ISSUES),
}


def make_job_failing_after_write(job_type):
    class FailingJob(job_type):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

    return FailingJob


@pytest.mark.parametrize("job_type", STREAMS)
def test_out_of_order_stream_with_replay_matches_batch_result(
    spark, rough_data, tmp_path, job_type
):
    source_tables, sql = STREAMS[job_type]
    data_dir = str(tmp_path / "landed")
    job_dir = str(tmp_path / "job")
    for name in ("feature_store", "model_versions"):
        write_table_file(data_dir, name, read_landed(rough_data, name))

    def write_input_batch(batch_index):
        for name in source_tables:
            table = read_landed(rough_data, name)
            write_table_file(
                data_dir,
                name,
                table.filter(
                    np.random.default_rng(3).choice(3, len(table)) == batch_index
                ),
            )

    write_input_batch(0)
    job_type(spark, data_dir, job_dir).catch_up()
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        make_job_failing_after_write(job_type)(spark, data_dir, job_dir).catch_up()
    write_input_batch(2)
    assert_same_rows(
        job_type(spark, data_dir, job_dir).catch_up(), run_duckdb_query(rough_data, sql)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_late_polls_split_merge_and_retract_alerts(spark, tmp_path):
    data_dir = str(tmp_path / "landed")
    job = alerts.HazardAlerts(spark, data_dir, str(tmp_path / "job"))
    aqi_by_hour = {0: 5, 1: 2, 10: 5, 12: 5, 14: 5, 15: 3, 16: 5, 17: 0, 18: 5}
    batches = [
        [make_poll(hour, hour, aqi) for hour, aqi in aqi_by_hour.items()],
        [make_poll(100, 11, 1), make_poll(101, 15, 5), make_poll(-1, 18, 1)],
        [make_poll(102, 0, 4), make_poll(103, 9, 5), make_poll(104, 30, 2)],
    ]
    for batch, expected_start_hours in zip(
        batches, [[0, 10, 16], [0, 10, 12], [9, 12]], strict=True
    ):
        write_table_file(data_dir, "live_polls", batch)
        result = job.catch_up().toArrow()
        assert (
            sorted(started_at.hour for started_at in result["started_at"].to_pylist())
            == expected_start_hours
        )
        assert_same_rows(result, run_duckdb_query(data_dir, results_sql.HAZARD_ALERTS))


def test_late_poll_rewrites_only_partitions_from_its_date_onward(spark, tmp_path):
    data_dir = write_table_file(
        tmp_path,
        "live_polls",
        [make_poll(h, h, 1 + (h == 30)) for h in range(60) if h != 50],
    )
    job = polls.IncrementalFeatures(spark, data_dir, str(tmp_path / "job"))
    files_before = set(job.catch_up().inputFiles())
    write_table_file(
        data_dir, "live_polls", [make_poll(50, 50, 0), make_poll(-1, 55, 5)]
    )
    result = job.catch_up()
    assert_same_rows(
        result, run_duckdb_query(data_dir, results_sql.POLL_HISTORY_FEATURES)
    )
    # The third day in local time starts with the poll at hour 43.
    assert (
        spark.read.parquet(*set(result.inputFiles()) - files_before).count() == 60 - 43
    )


def test_new_checkpoint_on_existing_table_does_not_silently_drop_polls(spark, tmp_path):
    data_dir = write_table_file(
        write_table_file(tmp_path, "live_polls", [make_poll(1, 0, 5)]),
        "feature_store",
        [],
    )
    checkpoint_bound_job, idempotent_job = (
        job_type(spark, data_dir, str(tmp_path / "job"))
        for job_type in (polls.LiveIngest, polls.FeatureTableUpdates)
    )
    for job in (checkpoint_bound_job, idempotent_job):
        job.catch_up()
        job.checkpoint += "-new"
    write_table_file(data_dir, "live_polls", [make_poll(2, 1, 2)])
    with pytest.raises(
        StreamingQueryException, match="restore that query's checkpoint"
    ):
        checkpoint_bound_job.catch_up()
    assert sorted(idempotent_job.catch_up().select("aqi", "aqi_lag_1").collect()) == [
        (2, 5),
        (5, 0),
    ]


def test_history_persists_across_long_gap_and_empty_batch(spark, tmp_path):
    data_dir = write_table_file(
        tmp_path, "live_polls", [make_poll(1, 0, 5), make_poll(2, 1, 2)]
    )
    write_table_file(data_dir, "live_polls", [make_poll(3, 2, None)])
    job = polls.IncrementalFeatures(
        spark, data_dir, str(tmp_path / "job"), files_per_batch=1
    )
    job.catch_up()
    write_table_file(data_dir, "live_polls", [make_poll(4, 1_000, 1)])
    latest_row = job.catch_up().orderBy("datetime").tail(1)[0]
    assert (latest_row.aqi_lag_1, latest_row.aqi_roll_max_24h) == (2, 5)


def test_invalid_polls_are_quarantined(spark, tmp_path):
    # The second poll's body is intentionally truncated.
    batch = [make_poll(1, 0, 2), make_poll(2, 0, 3) | {"weather_body": '{"main":'}]
    job = polls.LiveIngest(
        spark, write_table_file(tmp_path, "live_polls", batch), str(tmp_path / "job")
    )
    assert job.catch_up().select("poll_id", "aqi").collect() == [(1, 2)]
    assert job.invalid_polls().read().select("poll_id").collect() == [(2,)]
