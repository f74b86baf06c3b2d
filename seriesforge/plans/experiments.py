"""Standalone training steps: the training matrix, the scaler and each individual algorithm.

All use the same split as ``training``. Results that need training rows are empty if there are none.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import FEATURE_KEY, MODEL_INPUTS, TARGET
from seriesforge.functions.numbers import number
from seriesforge.functions.projection import alias_expressions, unpivot_expr
from seriesforge.ml.ridge import Ridge
from seriesforge.ml.scaler import InputRange, Scaler
from seriesforge.ml.scoring import with_prediction
from seriesforge.ml.selection import (
    FOREST,
    LEAFWISE_BOOSTING,
    LSTM,
    SHALLOW_BOOSTING,
    Algorithm,
    fit_models,
)
from seriesforge.ml.split import (
    TIME_ORDER,
    TRAIN_FRACTION,
    ChronologicalSplit,
    select_model_columns,
)
from seriesforge.operators.chunks import ChunkBoundaries
from seriesforge.operators.windows import with_row_index
from seriesforge.plans.warehouse import Warehouse
from seriesforge.session import create_local_df
from seriesforge.storage.outputs import publish
from seriesforge.workspace import materialise

_SCALER_SCHEMA = "feature string, data_min double, data_max double"


def training_matrix_split(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each distinct feature row's label, inputs, chronological index and train/test tag."""
    features = Warehouse(spark, data_dir, warehouse).feature_rows()
    df = materialise(select_model_columns(features).distinct())
    indexed_df, row_count = with_row_index(
        df, ChunkBoundaries.plan(features, None, TIME_ORDER)
    )
    split_expr = _split_label_expr(
        f"row_index < {math.floor(row_count * TRAIN_FRACTION)}"
    )
    return indexed_df.selectExpr(
        *FEATURE_KEY, "row_index", split_expr, "aqi", *MODEL_INPUTS
    )


def minmax_scaler_fit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and save the scaler, and compare each input's hold-out range with its training range."""
    store = Warehouse(spark, data_dir, warehouse)
    split = ChronologicalSplit.of(store.feature_rows())
    scaler = _fit_scaler_or_default(split)
    range_exprs = {
        input_range.feature: _holdout_range_exprs(input_range)
        for input_range in scaler.ranges
    }
    report = split.holdout.selectExpr(unpivot_expr("feature", range_exprs))
    if not split.train_rows:
        return report.limit(0)
    publish(
        create_local_df(spark, scaler.ranges, _SCALER_SCHEMA), store.output("scaler")
    )
    return report


def minmax_scaled_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Min-max scale each distinct feature row's inputs by the training ranges, without clipping."""
    split = ChronologicalSplit.of(Warehouse(spark, data_dir, warehouse).feature_rows())
    input_exprs = alias_expressions(_fit_scaler_or_default(split).columns)
    scaled = split.rows.selectExpr(
        *FEATURE_KEY, _split_label_expr(split.is_train), *input_exprs
    )
    return scaled if split.train_rows else scaled.limit(0)


def ridge_coefficients(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the intercept and coefficients of a ridge regression of AQI on the scaled inputs."""
    split, terms = (
        ChronologicalSplit.of(Warehouse(spark, data_dir, warehouse).feature_rows()),
        {},
    )
    if split.train_rows:
        model = Ridge().fit_with_scaler(split).regressor
        terms = {
            "intercept": model.intercept,
            **dict(zip(MODEL_INPUTS, model.weights, strict=True)),
        }
    rows = [(term, value, split.train_rows) for term, value in terms.items()]
    return create_local_df(
        spark, rows, "term string, coefficient double, train_rows bigint"
    )


def random_forest_holdout(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return hold-out predictions from a random forest of 100 trees of depth 10."""
    return _predict_holdout_aqi(Warehouse(spark, data_dir, warehouse), FOREST)


def boosted_trees_holdout(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return hold-out predictions from 100 gradient-boosted trees of depth 3."""
    return _predict_holdout_aqi(Warehouse(spark, data_dir, warehouse), SHALLOW_BOOSTING)


def leafwise_boosting_holdout(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return hold-out predictions from 100 gradient-boosted trees grown leaf-wise to 31 leaves."""
    return _predict_holdout_aqi(
        Warehouse(spark, data_dir, warehouse), LEAFWISE_BOOSTING
    )


def lstm_holdout(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return hold-out predictions from a 50-unit LSTM trained for 10 epochs."""
    return _predict_holdout_aqi(Warehouse(spark, data_dir, warehouse), LSTM)


def next_day_aqi_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict next-day AQI with a random forest, alongside a persistence (no-change) ``baseline``.

    Rows with an unknown target (null or 0) are dropped before the split.
    """
    labelled_df = (
        Warehouse(spark, data_dir, warehouse).feature_rows().filter(f"{TARGET} > 0")
    )
    split = ChronologicalSplit.of(labelled_df, (TARGET, "aqi", *MODEL_INPUTS))
    return _predict_holdout(split, FOREST, TARGET).selectExpr(
        *FEATURE_KEY, TARGET, "double(aqi) AS baseline", "prediction"
    )


def _split_label_expr(is_train: str) -> str:
    return f"IF({is_train}, 'train', 'test') AS split"


def _fit_scaler_or_default(split: ChronologicalSplit) -> Scaler:
    """Fit a scaler on the training rows.

    If there are none, return an identity scaler so that empty results keep their schema.
    """
    if split.train_rows:
        return Scaler.fit(split.train_with_repeats, MODEL_INPUTS)
    return Scaler(tuple(InputRange(name, 0.0, 1.0) for name in MODEL_INPUTS))


def _holdout_range_exprs(input_range: InputRange) -> dict[str, str]:
    """Build aggregate expressions that compare the hold-out set with one input's training range."""
    name = input_range.feature
    low = number(input_range.data_min)
    high = number(input_range.data_max)
    return {
        "data_min": low,
        "data_max": high,
        "train_min": input_range.scale(low),
        "train_max": input_range.scale(high),
        "test_min": input_range.scale(f"min({name})"),
        "test_max": input_range.scale(f"max({name})"),
        "test_outside": f"count_if({name} < {low} OR {name} > {high})",
    }


def _predict_holdout(
    split: ChronologicalSplit, algorithm: Algorithm, label: str
) -> DataFrame:
    if not split.train_rows:
        return split.holdout.selectExpr("*", "0D AS prediction").limit(0)
    (model,) = fit_models(split, [algorithm], label=label)
    return with_prediction(split.holdout, model)


def _predict_holdout_aqi(store: Warehouse, algorithm: Algorithm) -> DataFrame:
    predictions = _predict_holdout(
        ChronologicalSplit.of(store.feature_rows()), algorithm, "aqi"
    )
    return predictions.selectExpr(*FEATURE_KEY, "aqi", "prediction")
