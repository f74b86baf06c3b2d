"""The model registry: a table with one row per version, storing its model, scaler and metrics."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass, fields
from datetime import date, datetime, time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesforge.columns import MODEL_INPUTS
from seriesforge.functions.clock import timestamp_literal
from seriesforge.ml.models import (
    LEAF,
    LinearRegressor,
    Model,
    LstmNetwork,
    Regressor,
    Tree,
    TreeEnsemble,
)
from seriesforge.ml.scaler import InputRange, Scaler
from seriesforge.ml.scoring import Metrics, with_prediction
from seriesforge.session import create_local_df
from seriesforge.sources.tables import SCHEMAS
from seriesforge.storage.keyed_table import KeyedTable, TableSpec, require_schema

_log = logging.getLogger(__name__)

SERVED_NAME = "aqi_best_model"
IS_COMPLETE = "scaler IS NOT NULL AND model IS NOT NULL"
STATE = "CASE WHEN scaler IS NULL THEN 'no_scaler' WHEN model IS NULL THEN 'no_model' ELSE 'ok' END"

# Extra columns for locally registered versions; a source registry does not have them.
_ADDED_COLUMNS = {
    "network": "struct<kernel: array<array<double>>, bias: array<double>, output: array<double>>",
    "description": "string",
    "input_schema": "string",
    "input_example": "string",
}
REGISTRY_TABLE = TableSpec(
    name="model_versions",
    schema=", ".join(
        [SCHEMAS["model_versions"], *map(" ".join, _ADDED_COLUMNS.items())]
    ),
    key=("model_name", "model_version"),
)


@dataclass(frozen=True)
class ModelVersion:
    """A complete version loaded from the registry. Imported versions have no ``input_schema``."""

    name: str
    number: int
    algorithm: str | None
    metrics: Metrics
    model: Model
    input_schema: str | None

    def check_inputs(self, df: DataFrame) -> DataFrame:
        """Validate input column names and types against the registered schema, if there is one."""
        if self.input_schema is not None:
            present_cols = [
                name for name in self.model.scaler.inputs if name in df.columns
            ]
            require_schema(
                df.select(*present_cols), StructType.fromDDL(self.input_schema)
            )
        return df

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the ``model_version`` and prediction columns."""
        versioned_df = self.check_inputs(df).selectExpr(
            "*", f"{self.number} AS model_version"
        )
        return with_prediction(versioned_df, self.model, output_col)


def get_model_inputs(version: ModelVersion | None) -> tuple[str, ...]:
    """Return the version's inputs, which may include history features, or the defaults for None."""
    return MODEL_INPUTS if version is None else version.model.scaler.inputs


def score_if_served(
    df: DataFrame, version: ModelVersion | None, output_col: str = "prediction"
) -> DataFrame:
    """Score with ``version``; if it is None, return an empty DataFrame with the output columns."""
    if version is not None:
        return version.score(df, output_col)
    return df.selectExpr("*", "0 AS model_version", f"0D AS {output_col}").filter(
        "false"
    )


def load_versions(versions_df: DataFrame) -> list[ModelVersion]:
    """Load a bounded set of registry rows on the driver, logging and skipping incomplete ones."""
    table = versions_df.selectExpr("*", f"{STATE} AS state").toArrow()
    versions = []
    for row, model_struct in zip(
        table.drop_columns("model").to_pylist(), table["model"], strict=True
    ):
        name = row["model_name"]
        version_number = row["model_version"]
        if row["state"] != "ok":
            _log.warning(
                "version %d of %s cannot be served: %s",
                version_number,
                name,
                row["state"],
            )
            continue
        scaler = Scaler(tuple(InputRange(**entry) for entry in row["scaler"]))
        model = Model(scaler, _deserialize_regressor(model_struct, row.get("network")))
        metrics = Metrics(row["rmse"], row["mae"], row["r2"])
        versions.append(
            ModelVersion(
                name,
                version_number,
                row["algorithm"],
                metrics,
                model,
                row.get("input_schema"),
            )
        )
    return versions


def load_latest(versions_df: DataFrame, name: str = SERVED_NAME) -> ModelVersion | None:
    """Load a model's latest version if it is complete. Never fall back to an older version."""
    matching_df = versions_df.filter(versions_df.model_name == name)
    versions = load_versions(
        matching_df.orderBy("model_version", ascending=False).limit(1)
    )
    if not versions:
        _log.warning("no model is served under the name %s", name)
    return versions[0] if versions else None


class ModelRegistry:
    """A writable registry. Each version is written atomically, as one row in a single commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable.get_or_create(spark, root, REGISTRY_TABLE)

    def is_empty(self) -> bool:
        """Return whether the registry contains no versions."""
        return self._table.is_empty()

    def versions(self) -> DataFrame:
        """Read all versions of all models from storage."""
        return self._table.read()

    def has_run(self, run_date: date, name: str = SERVED_NAME) -> bool:
        """Return whether the model has a locally registered version for this run date or timestamp."""
        registered_df = self.versions().filter(
            f"description IS NOT NULL AND model_name = {name!r}"
        )
        return not registered_df.filter(
            f"created_at = {timestamp_literal(_to_datetime(run_date))}"
        ).isEmpty()

    def import_versions(self, source_df: DataFrame) -> None:
        """Upsert the versions from a source registry unchanged."""
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _ADDED_COLUMNS.items()
        )
        self._table.upsert(source_df.selectExpr("*", *null_exprs))

    def register(
        self,
        algorithm: str,
        model: Model,
        metrics: Metrics,
        train_df: DataFrame,
        run_date: date,
        name: str = SERVED_NAME,
    ) -> int:
        """Register the model's next version and return its version number.

        One training row is stored as the input example. ``run_date`` may also be a datetime.
        Invalid models are rejected, since they would otherwise be served.
        """
        if not model.is_sound():
            raise ValueError(f"the {algorithm} model is unsound and was not registered")
        versions_df = self.versions()
        max_version_df = versions_df.filter(versions_df.model_name == name).selectExpr(
            "max(model_version)"
        )
        version_number = (max_version_df.first()[0] or 0) + 1
        inputs_df = train_df.select(*model.scaler.inputs)
        title = algorithm.replace("_", " ").title()
        row = {
            "model_name": name,
            "model_version": version_number,
            "algorithm": algorithm,
            "created_at": _to_datetime(run_date),
            **metrics._asdict(),
            "scaler": [entry._asdict() for entry in model.scaler.ranges],
            **_serialize_regressor(model.regressor),
            "description": f"Run Date: {run_date:%Y-%m-%d} | Algo: {title}",
            "input_schema": inputs_df.schema.simpleString(),
            "input_example": json.dumps(inputs_df.first().asDict()),
        }
        spark = self._table.spark
        schema = self._table.schema
        self._table.upsert(
            create_local_df(spark, [[row.get(name) for name in schema.names]], schema)
        )
        _log.info("registered %s as version %d of %s", algorithm, version_number, name)
        return version_number


def _to_datetime(run_date: date) -> datetime:
    return (
        run_date
        if isinstance(run_date, datetime)
        else datetime.combine(run_date, time.min)
    )


def _serialize_regressor(regressor: Regressor) -> dict:
    """Serialize a regressor to values for the ``model`` and ``network`` columns."""
    model = {
        "intercept": regressor.intercept,
        "weights": [],
        "tree_weight": 0.0,
        "trees": [],
    }
    match regressor:
        case LinearRegressor(weights=weights):
            return {"model": model | {"weights": weights}}
        case TreeEnsemble(tree_weight=weight, trees=trees):
            return {
                "model": model
                | {
                    "tree_weight": weight,
                    "trees": list(map(_serialize_tree_nodes, trees)),
                }
            }
        case LstmNetwork(kernel=kernel, bias=bias, output=output):
            network = {"kernel": list(kernel), "bias": bias, "output": output}
            return {"model": model, "network": network}


def _serialize_tree_nodes(tree: Tree) -> list[tuple]:
    columns = (getattr(tree, field.name).tolist() for field in fields(Tree))
    return [
        (
            (None, None, None, None, value, cover)
            if split[0] == LEAF
            else (*split, None, cover)
        )
        for *split, value, cover in zip(*columns, strict=True)
    ]


def _deserialize_regressor(model: pa.StructScalar, network: dict | None) -> Regressor:
    intercept = model["intercept"].as_py()
    if network is not None:
        return LstmNetwork(
            intercept, **{name: np.array(values) for name, values in network.items()}
        )
    if not model["trees"].is_valid or len(model["trees"]) == 0:
        return LinearRegressor(intercept, np.array(model["weights"].as_py()))
    trees = tuple(
        Tree(
            *(
                nodes.values.field(f.name).fill_null(LEAF).to_numpy()
                for f in fields(Tree)
            )
        )
        for nodes in model["trees"]
    )
    return TreeEnsemble(intercept, model["tree_weight"].as_py(), trees)
