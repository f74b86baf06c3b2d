"""Model version selection, batch scoring and holdout evaluation.

The served model is the latest version of ``aqi_best_model``, provided it is complete (has both a
scaler and a model). If there is no served model, plans that depend on it return empty results.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from seriesforge.columns import FEATURE_KEY, HISTORY_FEATURES, MODEL_INPUTS, STATION_ID
from seriesforge.functions.projection import aggregate
from seriesforge.ml.registry import (
    IS_COMPLETE,
    SERVED_NAME,
    STATE,
    ModelVersion,
    get_model_inputs,
    load_latest,
    load_versions,
    score_if_served,
)
from seriesforge.ml.scoring import ERROR_METRICS, Metrics, evaluate
from seriesforge.ml.split import ChronologicalSplit
from seriesforge.plans.warehouse import Warehouse
from seriesforge.session import create_local_df

# Limits how many models are held in memory at once, regardless of registry size.
MODELS_PER_PASS = 32

_VERSION_KEY = ["model_name", "model_version"]


def load_split_and_latest_model(
    store: Warehouse, name: str = SERVED_NAME
) -> tuple[ChronologicalSplit, ModelVersion | None]:
    """Return the train/test split with the model's inputs, and its latest version if complete."""
    latest_version = load_latest(store.model_versions(), name)
    return (
        ChronologicalSplit.of(
            store.feature_rows(), ("aqi", *get_model_inputs(latest_version))
        ),
        latest_version,
    )


def latest_model_version(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each model's latest version, serving readiness and metrics (nulls filled with 0)."""
    metrics_sql = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in Metrics._fields
    )
    details_struct = f"struct(algorithm, created_at, {metrics_sql}, {STATE} AS state)"
    return aggregate(
        Warehouse(spark, data_dir, warehouse).model_versions(),
        ["model_name"],
        {
            "model_version": "max(model_version)",
            "version_count": "count(*)",
            "latest": f"max_by({details_struct}, model_version)",
        },
    ).selectExpr(*_VERSION_KEY, "version_count", "latest.*")


def best_model_version(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each model's complete version with the lowest recorded RMSE, flagged if latest."""
    ranking_struct = "struct(rmse, model_version, algorithm, mae, r2)"
    best_by_model = aggregate(
        Warehouse(spark, data_dir, warehouse).model_versions(),
        ["model_name"],
        {
            "best": f"min({ranking_struct}) FILTER (WHERE {IS_COMPLETE} AND rmse IS NOT NULL)",
            "latest_version": "max(model_version)",
        },
    )
    return best_by_model.filter("best IS NOT NULL").selectExpr(
        "model_name",
        *(f"best.{name}" for name in ("model_version", "algorithm", *Metrics._fields)),
        "latest_version",
        "best.model_version = latest_version AS is_latest",
    )


def batch_scoring(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the served model's prediction and residual for each distinct feature row."""
    store = Warehouse(spark, data_dir, warehouse)
    served_version = load_latest(store.model_versions())
    features = (
        store.feature_rows()
        .selectExpr(*FEATURE_KEY, "aqi", *get_model_inputs(served_version))
        .distinct()
    )
    return score_if_served(features, served_version).selectExpr(
        *FEATURE_KEY,
        "model_version",
        "aqi",
        "prediction",
        "aqi - prediction AS residual",
    )


def station_holdout_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the served model's holdout error metrics per station."""
    split, served_version = load_split_and_latest_model(
        Warehouse(spark, data_dir, warehouse)
    )
    predictions = score_if_served(split.holdout, served_version)
    return aggregate(predictions, [STATION_ID, "model_version"], ERROR_METRICS)


def registry_holdout_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Evaluate all complete versions on the current holdout set and rank them by RMSE per model.

    Recorded metrics were computed on different data, so they cannot show if the latest is the best.
    """
    store = Warehouse(spark, data_dir, warehouse)
    split = ChronologicalSplit.of(
        store.feature_rows(), ("aqi", *MODEL_INPUTS, *HISTORY_FEATURES)
    )
    complete_versions = store.model_versions().filter(IS_COMPLETE)
    version_keys = complete_versions.select(*_VERSION_KEY)
    metric_rows = []
    for batch in batched(
        version_keys.collect() if split.test_rows else [], MODELS_PER_PASS
    ):
        batch_keys = create_local_df(spark, batch, version_keys.schema)
        versions = load_versions(
            complete_versions.join(batch_keys, _VERSION_KEY, "left_semi")
        )
        batch_metrics = evaluate(split.holdout, [version.model for version in versions])
        metric_rows += [
            (version.name, version.number, version.algorithm, split.test_rows, *metrics)
            for version, metrics in zip(versions, batch_metrics, strict=True)
        ]
    schema = (
        "model_name string, model_version int, algorithm string, test_rows bigint, "
        "rmse double, mae double, r2 double"
    )
    return create_local_df(spark, metric_rows, schema).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY model_name ORDER BY rmse, model_version) AS rmse_rank",
    )
