"""Tests for jobs that write to the warehouse: outputs, reruns, failures and the CLI."""

import json
from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from seriesforge.ml.models import LEAF, LinearRegressor, Model, Tree, TreeEnsemble
from seriesforge.ml.registry import ModelRegistry
from seriesforge.ml.scaler import InputRange, Scaler
from seriesforge.plans import (
    backtests,
    feature_table,
    feature_table_sql,
)
from seriesforge.plans.warehouse import Warehouse
from seriesforge.streaming.predictions import ForecastRefresh, PollScoring
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
)

RUN_DATE = date(2024, 3, 31)


class FailingLearner:
    def fit(self, examples):
        raise RuntimeError("stopped on purpose")


@pytest.fixture
def store(spark, rough_data, tmp_path):
    return Warehouse(spark, rough_data, str(tmp_path / "warehouse"))


def get_max_version(data_dir):
    sql = "SELECT max(model_version) FROM model_versions WHERE model_name = 'aqi_best_model'"
    return run_duckdb_query(data_dir, sql)[0][0].as_py()


def test_incremental_load_and_rerun_match_single_full_load(spark, rough_data, store):
    files_df = store.landed("feature_files")
    table = store.feature_table()
    for batch_df in (files_df.filter("file_id < 5"), files_df.filter("file_id >= 5")):
        assert feature_table.load_files(batch_df, table) > 0
    expected = run_duckdb_query(rough_data, feature_table_sql.LOADED_FEATURE_TABLE)
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        feature_table.load_feature_table(spark, rough_data, store.root), expected
    )


def test_registry_rejects_invalid_models(spark, store):
    empty_leaf = Tree(*(np.array([value]) for value in (LEAF, 0.0, LEAF, LEAF, 0.0, 0)))
    registry = ModelRegistry(spark, store.root)
    scaler = Scaler((InputRange("ozone", 0.0, 1.0),))
    for regressor in (
        TreeEnsemble(0.0, 1.0, (empty_leaf,)),
        LinearRegressor(0.0, np.array([np.nan])),
    ):
        with pytest.raises(ValueError, match="unsound"):
            registry.register(
                "any", Model(scaler, regressor), None, store.feature_rows(), RUN_DATE
            )
    assert registry.is_empty()


def test_backtests_read_features_from_warehouse(spark, rough_data, store):
    station_id = (
        store.feature_rows()
        .groupBy("station_id")
        .count()
        .orderBy("count")
        .tail(1)[0][0]
    )
    station_df = store.feature_rows().filter(f"station_id = {station_id}")
    stored_count = store.feature_table(start_empty=True).upsert(station_df).count
    (model,) = backtests.station_ridge_models(spark, rough_data, store.root).collect()
    last_day = max(
        backtests.daily_retrain_backtest(spark, rough_data, store.root).collect()
    )
    assert (
        model.train_rows + model.test_rows
        == last_day.train_rows + last_day.test_rows
        == stored_count
    )
