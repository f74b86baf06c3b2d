"""Chronological train/holdout split.

The split avoids sorting or indexing the full dataset. It looks up only the first holdout key,
using just the key columns. Both sets are then time filters pushed down to the Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession

from seriesforge.columns import FEATURE_KEY, MODEL_INPUTS, STATION_ID
from seriesforge.functions.clock import timestamp_literal
from seriesforge.functions.projection import aggregate
from seriesforge.operators.chunks import ChunkBoundaries, get_long_series_threshold
from seriesforge.operators.windows import with_row_index

TRAIN_FRACTION = Fraction(4, 5)
TIME_ORDER = ("datetime", STATION_ID)

# Key rows are narrow, so a top-k can handle several times the long-series threshold.
_TOP_K_FACTOR = 8


def select_model_columns(
    features_df: DataFrame, columns: Sequence[str] = ("aqi", *MODEL_INPUTS)
) -> DataFrame:
    """Select the feature key and the given columns, filling nulls in those columns with 0."""
    return features_df.selectExpr(
        *FEATURE_KEY, *(f"coalesce({c}, 0) AS {c}" for c in columns)
    )


@dataclass(frozen=True)
class ChronologicalSplit:
    """A dataset and the predicate selecting its training rows, the earliest by time and station."""

    with_repeats: DataFrame
    is_train: str
    train_rows: int
    test_rows: int

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        columns: Sequence[str] = ("aqi", *MODEL_INPUTS),
        train_fraction: Fraction = TRAIN_FRACTION,
    ) -> ChronologicalSplit:
        """Split the distinct feature rows, using the first ``floor(train_fraction * n)`` for training."""
        df = select_model_columns(features_df, columns)
        keys_df = features_df.select(*FEATURE_KEY).distinct()
        daily_counts = sorted(
            aggregate(
                keys_df, ["date(datetime) AS day"], {"size": "count(*)"}
            ).collect()
        )
        total = sum(count for _, count in daily_counts)
        train_rows = remaining = math.floor(total * train_fraction)
        for day, count in daily_counts:
            if remaining < count:
                start, end = (
                    timestamp_literal(datetime.combine(day, bound))
                    for bound in (time.min, time.max)
                )
                cutoff_key = _find_key_at_position(
                    keys_df.filter(f"datetime BETWEEN {start} AND {end}"),
                    count,
                    remaining,
                )
                return cls(df, _is_before(cutoff_key), train_rows, total - train_rows)
            remaining -= count
        return cls(df, "false", 0, 0)

    @property
    def spark(self) -> SparkSession:
        """The dataset's SparkSession."""
        return self.with_repeats.sparkSession

    @property
    def rows(self) -> DataFrame:
        """All training and holdout rows, deduplicated."""
        return self.with_repeats.distinct()

    @property
    def train_with_repeats(self) -> DataFrame:
        """The training rows without the deduplication shuffle, for duplicate-insensitive operations."""
        return self.with_repeats.filter(self.is_train)

    @property
    def train(self) -> DataFrame:
        """The deduplicated training rows."""
        return self.rows.filter(self.is_train)

    @property
    def holdout(self) -> DataFrame:
        """The deduplicated holdout rows."""
        return self.rows.filter(f"NOT {self.is_train}")


def _is_before(key: Row) -> str:
    cutoff = timestamp_literal(key.datetime)
    return f"(datetime <= {cutoff} AND (datetime < {cutoff} OR station_id < {key.station_id}))"


def _find_key_at_position(keys_df: DataFrame, key_count: int, position: int) -> Row:
    """Return the key at ``position`` in time order, using top-k for small inputs or else a row index."""
    if key_count <= _TOP_K_FACTOR * get_long_series_threshold(keys_df.sparkSession):
        return keys_df.orderBy(*TIME_ORDER).offset(position).first()
    indexed_df, _ = with_row_index(
        keys_df, ChunkBoundaries.plan(keys_df, None, TIME_ORDER, key_count)
    )
    return indexed_df.filter(f"row_index = {position}").first()
