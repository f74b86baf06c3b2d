"""Min-max scaling by input name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from seriesforge.functions.numbers import number


class InputRange(NamedTuple):
    """The minimum and maximum of an input in the training data."""

    feature: str
    data_min: float
    data_max: float

    @property
    def span(self) -> float:
        """The scaling denominator: the width of the range, or 1 for a constant input."""
        return self.data_max - self.data_min or 1.0

    def scale(self, expr: str) -> str:
        """Return a SQL expression that fills nulls with 0, then scales without clipping."""
        return f"(coalesce(double({expr}), 0D) - {number(self.data_min)}) / {number(self.span)}"


@dataclass(frozen=True)
class Scaler:
    """A min-max scaler holding one range per input, in model input order.

    A constant input scales to 0, whereas Spark ML's ``MinMaxScaler`` returns 0.5 for any value.
    """

    ranges: tuple[InputRange, ...]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> Scaler:
        """Compute each input's range. Requires at least one row and no nulls."""
        min_max = df.selectExpr(
            *(f"array(min({name}), max({name}))" for name in input_cols)
        ).first()
        bounds = zip(input_cols, min_max, strict=True)
        return cls(
            tuple(
                InputRange(name, float(low), float(high))
                for name, (low, high) in bounds
            )
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input names, in the order the model expects."""
        return tuple(entry.feature for entry in self.ranges)

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each input column name to the SQL expression that scales it."""
        return {entry.feature: entry.scale(entry.feature) for entry in self.ranges}

    @property
    def vector(self) -> str:
        """A SQL array expression containing all scaled inputs."""
        return f"array({', '.join(self.columns.values())})"

    def apply(self, matrix: np.ndarray, column_names: Sequence[str]) -> np.ndarray:
        """Select the inputs from a matrix by column name and scale them, for use inside a task."""
        low, span = np.array([(entry.data_min, entry.span) for entry in self.ranges]).T
        return (
            matrix.take([column_names.index(name) for name in self.inputs], axis=1)
            - low
        ) / span
