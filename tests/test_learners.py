"""Check the training algorithms against brute-force references and test their holdout accuracy."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from seriesforge.columns import MODEL_INPUTS, TARGET
from seriesforge.ml.examples import TrainingExamples, merge_summaries
from seriesforge.operators.quartiles import quantile_edges
from seriesforge.plans import backtests, experiments
from seriesforge.session import create_local_df
from tests import brute_force
from tests.support import dataset_path, to_sorted_pandas


@pytest.fixture(scope="module")
def examples(spark):
    """Yield training examples with low-cardinality features so that binning is lossless."""
    rng = np.random.default_rng(5)
    features = rng.integers(0, 6, (400, 3)) / 8
    labels = (
        np.sin(9 * features[:, 0])
        + 6 * features[:, 1] * features[:, 2]
        + rng.normal(0, 0.1, 400)
    )
    df = create_local_df(
        spark,
        [
            (1, datetime(2024, 1, 1) + timedelta(hours=i), *features[i], labels[i])
            for i in range(400)
        ],
        "station_id bigint, datetime timestamp_ntz, a double, b double, c double, aqi double",
    )
    with TrainingExamples(df, 400, {name: name for name in "abc"}) as cached:
        yield cached


def collect_features_and_labels(examples):
    matrix = np.vstack(examples.blocks.values().collect())
    return matrix[:, :-1], matrix[:, -1]


@pytest.mark.usefixtures("as_if_huge")
def test_bin_edges_are_exact_quantiles(spark):
    df = spark.range(1, 1_001).selectExpr("id * id AS a", "id % 2 AS b", "7 AS c")
    edges = quantile_edges(df, ["a", "b", "c"], 4)
    assert list(map(list, edges)) == [[250**2, 500**2, 750**2], [0], []]


def test_merge_summaries_includes_all_partitions(spark):
    assert merge_summaries(spark.sparkContext.parallelize(range(100), 40)) == sum(
        range(100)
    )


def test_ridge_matches_least_squares(spark, rough_data):
    train, holdout = brute_force.split_train_holdout(
        brute_force.load_sorted_features(rough_data)
    )
    actual = experiments.ridge_coefficients(spark, rough_data).toPandas()
    assert list(actual.term) == ["intercept", *MODEL_INPUTS]
    assert set(actual.train_rows) == {len(train)}
    np.testing.assert_allclose(
        actual.coefficient, brute_force.fit_ridge(train, holdout)[0], atol=1e-9
    )


@pytest.mark.usefixtures("as_if_huge")
def test_station_models_match_independent_fits(spark, rough_data):
    expected = []
    for station_id, station_pdf in brute_force.load_sorted_features(rough_data).groupby(
        "station_id"
    ):
        train, holdout = brute_force.split_train_holdout(station_pdf)
        if len(train):
            coefficients, errors = brute_force.fit_ridge(train, holdout)
            r2 = 1 - np.mean(errors**2) / (holdout.aqi.var(ddof=0) or np.nan)
            metrics = (brute_force.rmse(errors), np.abs(errors).mean(), r2)
            expected.append(
                (station_id, len(train), len(holdout), coefficients[0], *metrics)
            )
    actual = to_sorted_pandas(
        backtests.station_ridge_models(spark, rough_data), "station_id"
    )
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_backtest_matches_daily_retraining(spark, rough_data):
    pdf = brute_force.load_sorted_features(rough_data)
    days = pdf.datetime.dt.date
    actual = to_sorted_pandas(
        backtests.daily_retrain_backtest(spark, rough_data), "run_date"
    )
    assert list(actual.run_date) == sorted(set(days))[1:]
    for day, *metrics in actual.itertuples(index=False):
        _, errors = brute_force.fit_ridge(pdf[days < day], pdf[days == day])
        expected = (
            (days < day).sum(),
            len(errors),
            brute_force.rmse(errors),
            abs(errors).mean(),
        )
        np.testing.assert_allclose(metrics, expected, atol=1e-8)


@pytest.mark.parametrize(
    ("job", "share_of_mean_error"),
    [
        (experiments.random_forest_holdout, 0.5),
        (experiments.boosted_trees_holdout, 0.5),
        (experiments.leafwise_boosting_holdout, 0.5),
        (experiments.lstm_holdout, 0.8),
    ],
)
def test_models_beat_training_mean_baseline_on_holdout(spark, job, share_of_mean_error):
    train, holdout = brute_force.split_train_holdout(
        brute_force.load_sorted_features(dataset_path("sf0.01"))
    )
    actual = to_sorted_pandas(
        job(spark, dataset_path("sf0.01")), "datetime", "station_id"
    )
    key_and_label_columns = ["station_id", "datetime", "aqi"]
    np.testing.assert_array_equal(
        actual[key_and_label_columns], holdout[key_and_label_columns]
    )
    max_rmse = share_of_mean_error * brute_force.rmse(holdout.aqi - train.aqi.mean())
    assert brute_force.rmse(actual.aqi - actual.prediction) <= max_rmse


def test_day_ahead_forest_beats_persistence_baseline(spark):
    pdf = brute_force.load_sorted_features(dataset_path("sf0.01"))
    train, holdout = brute_force.split_train_holdout(pdf[pdf[TARGET] > 0])
    predictions_df = experiments.next_day_aqi_model(spark, dataset_path("sf0.01"))
    actual = to_sorted_pandas(predictions_df, "datetime", "station_id")
    np.testing.assert_array_equal(
        actual[[TARGET, "baseline"]], holdout[[TARGET, "aqi"]]
    )
    assert actual.prediction.between(train[TARGET].min(), train[TARGET].max()).all()
    errors = (actual[TARGET] - actual[name] for name in ("prediction", "baseline"))
    model_rmse, baseline_rmse = map(brute_force.rmse, errors)
    assert model_rmse < baseline_rmse
