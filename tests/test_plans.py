"""Test physical plan properties that affect performance at scale."""

import re

from seriesforge.ml.split import ChronologicalSplit
from seriesforge.plans import feature_table, features
from seriesforge.sources.tables import read_table
from tests.support import get_physical_plan


def count_plan_operators(df, operator_name):
    return len(
        re.findall(rf"^\(\d+\) {operator_name}\b", get_physical_plan(df), re.MULTILINE)
    )


def test_series_features_shuffle_once_and_prune_columns(spark, rough_data):
    lags_df = features.aqi_lags_and_target(spark, rough_data)
    assert (
        count_plan_operators(lags_df, "Exchange")
        == count_plan_operators(lags_df, "Sort")
        == count_plan_operators(lags_df, "Window")
        == 1
    )
    assert "pm25" not in get_physical_plan(lags_df)


def test_holdout_time_filter_is_pushed_down(spark, rough_data):
    holdout_df = ChronologicalSplit.of(
        read_table(spark, rough_data, "feature_store")
    ).holdout
    assert re.search(
        r"PushedFilters: .*GreaterThan\w*\(datetime", get_physical_plan(holdout_df)
    )
    assert (
        count_plan_operators(holdout_df, "Window")
        == count_plan_operators(holdout_df, "Sort")
        == 0
    )
