"""Test keyed tables and published outputs: upserts, versioning, batch replays and failed writes."""

import re
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from seriesforge.operators.latest import keep_latest
from seriesforge.session import create_local_df
from seriesforge.storage.commits import CommitLog, ConcurrentWriteError
from seriesforge.storage.keyed_table import (
    BatchId,
    CheckpointMismatchError,
    KeyedTable,
    SchemaMismatchError,
    TableSpec,
)
from seriesforge.workspace import new_folder
from tests.support import assert_same_rows, get_physical_plan

SPEC = TableSpec("levels", "id bigint, level bigint", ("id",))


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.get_or_create(spark, str(tmp_path), SPEC)


def make_levels_df(spark, levels_by_id):
    return create_local_df(spark, levels_by_id.items(), SPEC.schema)


def make_failing_df(spark):
    level_expr = "IF(id = 99, raise_error('stopped on purpose'), id) AS level"
    return spark.range(100, numPartitions=4).selectExpr("id", level_expr)


def content(table):
    rows = table.read().collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_upsert_replaces_whole_rows_and_matches_columns_by_name(spark, table):
    assert content(table) == {}
    initial_df = make_levels_df(spark, {1: 1, 2: 2})
    assert table.upsert(initial_df.union(initial_df)).count == 2
    snapshot_df = table.read()
    table.upsert(make_levels_df(spark, {2: None, 3: 3}).select("level", "id"))
    assert content(table) == {1: 1, 2: None, 3: 3}
    assert_same_rows(snapshot_df, initial_df)


def test_reads_are_plain_scans_and_upserts_rewrite_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("seriesforge.storage.keyed_table._FILE_ROWS", 10)
    spec = TableSpec("hours", "at timestamp_ntz, level bigint", ("at",), "at")
    table = KeyedTable.get_or_create(spark, str(tmp_path), spec)
    expected = {
        datetime(2024, 3, day, hour): 0 for day in (9, 10, 11) for hour in range(24)
    }
    table.upsert(create_local_df(spark, expected.items(), spec.schema))
    files_before = set(table.read().inputFiles())
    changes = {datetime(2024, 3, 10, 2): 1, datetime(2024, 3, 12): 1}
    write_result = table.upsert(create_local_df(spark, changes.items(), spec.schema))
    assert dict(table.read_back(write_result).collect()) == changes
    assert content(table) == expected | changes

    def get_partition_days(files):
        return {Path(file).parent.name[-2:] for file in files}

    files_after = set(table.read().inputFiles())
    assert (
        get_partition_days(files_after - files_before),
        get_partition_days(files_after & files_before),
    ) == ({"10", "12"}, {"09", "11"})
    assert not re.search("Join|Exchange|Aggregate", get_physical_plan(table.read()))
    single_day_df = table.read(datetime(2024, 3, 10), datetime(2024, 3, 11))
    assert (single_day_df.count(), get_partition_days(single_day_df.inputFiles())) == (
        24,
        {"10"},
    )
    assert len(single_day_df.inputFiles()) > 1


def test_partition_file_count_is_bounded_by_its_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("seriesforge.storage.keyed_table._FILE_ROWS", 12)
    spec = TableSpec("minutes", "at timestamp_ntz, level bigint", ("at",), "at")
    table = KeyedTable.get_or_create(spark, str(tmp_path), spec)
    low_volume_day = datetime(2024, 3, 8)
    high_volume_day = datetime(2024, 3, 9)
    timestamps = [low_volume_day.replace(minute=minute) for minute in range(12)]
    timestamps += [high_volume_day.replace(minute=minute) for minute in range(48)]
    for level in range(4):
        table.upsert(
            create_local_df(spark, [(ts, level) for ts in timestamps], spec.schema)
        )
        assert len(table.read(before=high_volume_day).inputFiles()) == 1
        assert len(table.read(since=high_volume_day).inputFiles()) <= 4
    assert content(table) == dict.fromkeys(timestamps, 3)


def test_upsert_does_not_overwrite_concurrent_write(spark, tmp_path, table):
    table.upsert(make_levels_df(spark, {1: 1}))
    incremented_df = table.read().selectExpr("id", "level + 1 AS level")
    KeyedTable.find(spark, str(tmp_path), SPEC.name).upsert(
        make_levels_df(spark, {1: 10})
    )
    with pytest.raises(ConcurrentWriteError):
        table.upsert(incremented_df)
    table.refresh()
    assert content(table) == {1: 10}


def test_rejects_batches_from_different_query(spark, table):
    table.upsert(make_levels_df(spark, {1: 1}), BatchId("first", 0))
    for batch_number in (0, 1):
        with pytest.raises(CheckpointMismatchError, match="first"):
            table.upsert(make_levels_df(spark, {2: 2}), BatchId("second", batch_number))


def test_merge_combines_with_stored_rows_and_ignores_replays(spark, table):
    keep_max_level = partial(keep_latest, key=["id"], order=["level"])
    table.merge(
        make_levels_df(spark, {1: 5, 2: 5}), keep_max_level, BatchId("query", 0)
    )
    table.merge(
        make_levels_df(spark, {1: 4, 2: 6}), keep_max_level, BatchId("query", 1)
    )
    table.merge(make_levels_df(spark, {1: 9}), keep_max_level, BatchId("query", 1))
    assert table.upsert(make_levels_df(spark, {3: 9}), BatchId("query", 0)) is None
    assert content(table) == {1: 5, 2: 6}


def test_table_version_enforces_its_original_schema(spark, tmp_path, table):
    table.upsert(make_levels_df(spark, {1: 1}))
    widened_spec = replace(SPEC, schema="id bigint, level double")
    assert KeyedTable.get_or_create(spark, str(tmp_path), widened_spec).spec == SPEC
    with pytest.raises(SchemaMismatchError, match="level:double"):
        table.upsert(create_local_df(spark, [(1, 2.0)], widened_spec.schema))
    assert KeyedTable.find(spark, str(tmp_path), SPEC.name, version=2) is None
    assert content(KeyedTable.find(spark, str(tmp_path), SPEC.name)) == {1: 1}


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(make_levels_df(spark, {1: -1}))
    with pytest.raises(PySparkException, match="stopped on purpose"):
        table.upsert(make_failing_df(spark))
    assert content(table) == {1: -1}


def test_commit_log_rejects_append_from_stale_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for commit_number in range(1, 12):
        base_commit = log.latest()
        log.append(base_commit, {"number": commit_number})
        assert log.latest() == (commit_number, {"number": commit_number})
    with pytest.raises(ConcurrentWriteError):
        log.append(base_commit, {})
    assert log.latest().content == {"number": 11}


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_folder(spark, "job")
    second_dir = new_folder(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.sparkContext.getCheckpointDir())
