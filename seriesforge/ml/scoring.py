"""Model scoring and evaluation.

Inputs are always matched to a scaler by name. Linear models are scored with a column expression.
Other models are broadcast and evaluated on Arrow batches, since a forest of 100,000 nodes is too
large for code generation.
"""

import pickle
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, posexplode

from seriesforge.functions.numbers import number
from seriesforge.functions.projection import aggregate
from seriesforge.functions.vectors import to_matrix, to_vectors, vector
from seriesforge.ml.models import LinearRegressor, Model

_MEAN_SQUARED_ERROR = "avg((aqi - prediction) * (aqi - prediction))"
ERROR_METRICS = {
    "test_rows": "count(*)",
    "rmse": f"sqrt({_MEAN_SQUARED_ERROR})",
    "mae": "avg(abs(aqi - prediction))",
    "r2": f"1 - try_divide({_MEAN_SQUARED_ERROR}, var_pop(aqi))",
}


class Metrics(NamedTuple):
    """Regression metrics for a model. ``r2`` is undefined when the label is constant."""

    rmse: float | None
    mae: float | None
    r2: float | None


def apply_matrix_udf(
    spark: SparkSession,
    function: Callable[[np.ndarray], np.ndarray],
    array_expr: str,
    result_type: str = "double",
) -> Column:
    """Apply a matrix function to an array expression, returning a double or an array per row.

    The function is broadcast with the model it captures, whose size is bounded by its hyperparameters.
    """
    broadcast_fn = spark.sparkContext.broadcast(_PickleByValue(function))

    @arrow_udf(result_type)
    def apply_model(vectors: pa.Array) -> pa.Array:
        result = broadcast_fn.value(to_matrix(vectors))
        return pa.array(result) if result.ndim == 1 else to_vectors(result)

    return apply_model(expr(array_expr))


def with_prediction(
    df: DataFrame, model: Model, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column without rounding or clipping. Also supports streaming DataFrames."""
    if isinstance(model.regressor, LinearRegressor):
        terms = zip(model.regressor.weights, model.scaler.columns.values(), strict=True)
        weighted_sum = " + ".join(
            f"{number(weight)} * ({scaled})" for weight, scaled in terms
        )
        return df.withColumn(
            output_col, expr(f"{number(model.regressor.intercept)} + ({weighted_sum})")
        )
    prediction = apply_matrix_udf(
        df.sparkSession, model.regressor.predict, model.scaler.vector
    )
    return df.withColumn(output_col, prediction)


def evaluate(df: DataFrame, models: Sequence[Model]) -> list[Metrics]:
    """Compute each model's metrics against ``aqi`` in a single pass. Requires at least one row.

    The unscaled inputs are transferred to Python once, regardless of the number of models.
    """
    input_cols = sorted({name for model in models for name in model.scaler.inputs})

    def predict_all(inputs: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [m.regressor.predict(m.scaler.apply(inputs, input_cols)) for m in models]
        )

    predictions = apply_matrix_udf(
        df.sparkSession, predict_all, vector(input_cols), "array<double>"
    )
    scored_df = df.select(
        "aqi", posexplode(predictions).alias("position", "prediction")
    )
    metric_rows = sorted(aggregate(scored_df, ["position"], ERROR_METRICS).collect())
    return [Metrics(row.rmse, row.mae, row.r2) for row in metric_rows]


class _PickleByValue:
    """A wrapper that serializes a broadcast value with cloudpickle.

    Broadcasts use standard pickle, which would require this package on the executors.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
