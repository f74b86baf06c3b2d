"""Scaled training data, cached for iterative algorithms."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched, starmap
from threading import Lock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from seriesforge.columns import FEATURE_KEY
from seriesforge.functions.projection import alias_expressions
from seriesforge.functions.vectors import to_matrix, vector
from seriesforge.operators.quartiles import quantile_edges, value_counts
from seriesforge.workspace import materialise

T = TypeVar("T")
# A batch of rows within a task: key hashes, bin indices per input, and labels.
BinnedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]

# Below this row count, launching a task takes longer than processing its rows.
_MIN_TASK_ROWS = 16_384
_FULL_TASK_ROWS = 500_000
_TASKS_FOR_SMALL_DATA = 8
# Multiples of this value give full task waves for most core counts.
_TASKS_STEP = 12
_BLOCKS_PER_BINNED_BATCH = 8
_MAX_DIRECT_RESULTS = 32


class TrainingExamples:
    """Deduplicated inputs and labels, evenly partitioned and in pseudorandom order.

    The partition count is derived from the row count, and rows are partitioned and sorted by key
    hash, so the trained model is independent of the cluster and the input partitioning. The
    repartitioned rows are checkpointed.

    ``blocks`` holds the same rows as one (key hashes, matrix) pair per Arrow batch, with the label
    in the last column. It is cached from first use until the ``with`` block exits. Using an RDD
    avoids repeating query planning and Arrow conversion on each of hundreds of short passes.
    """

    blocks: RDD[tuple[np.ndarray, np.ndarray]]

    def __init__(
        self, rows: DataFrame, size: int, inputs: Mapping[str, str], label: str = "aqi"
    ):
        self.size = size
        self.inputs = tuple(inputs)
        labelled_df = rows.selectExpr(
            *FEATURE_KEY, *alias_expressions(inputs), f"double({label}) AS label"
        )
        self.rows = materialise(
            _repartition_and_deduplicate(labelled_df, self._partitions(_MIN_TASK_ROWS))
        )
        self._counts = None
        self._edges = {}
        self._edges_lock = Lock()

    def __enter__(self) -> TrainingExamples:
        self.blocks = self._as_blocks(self.rows).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def vectors(self, min_task_rows: int = _MIN_TASK_ROWS) -> DataFrame:
        """Return ``features`` and ``label`` for Spark ML. Expensive algorithms can request smaller tasks."""
        df = self._rows_in(self._partitions(min_task_rows))
        return df.select(
            array_to_vector(expr(vector(self.inputs))).alias("features"), "label"
        )

    def edges(self, num_bins: int) -> list[np.ndarray]:
        """Return exact quantile bin edges for each input, cached across algorithms."""
        with self._edges_lock:
            if self._counts is None:
                self._counts = value_counts(self.rows, self.inputs)
            if num_bins not in self._edges:
                self._edges[num_bins] = quantile_edges(
                    self.rows, self.inputs, num_bins, self._counts
                )
            return self._edges[num_bins]

    def binned(
        self, num_bins: int, num_partitions: int | None = None
    ) -> RDD[BinnedBatch]:
        """Return batches with binned inputs, optionally overriding the partition count."""
        df = self.rows if num_partitions is None else self._rows_in(num_partitions)
        blocks = self.blocks if df is self.rows else self._as_blocks(df)
        return blocks.mapPartitions(partial(_bin_blocks, self.edges(num_bins)))

    def _partitions(self, min_task_rows: int) -> int:
        if self.size // _FULL_TASK_ROWS > _TASKS_FOR_SMALL_DATA:
            return _TASKS_STEP * round(self.size / _FULL_TASK_ROWS / _TASKS_STEP)
        return max(2, min(_TASKS_FOR_SMALL_DATA, self.size // min_task_rows))

    def _rows_in(self, num_partitions: int) -> DataFrame:
        if num_partitions == self._partitions(_MIN_TASK_ROWS):
            return self.rows
        return _repartition_and_deduplicate(self.rows, num_partitions)

    def _as_blocks(self, rows: DataFrame) -> RDD[tuple[np.ndarray, np.ndarray]]:
        values_col = expr(vector((*self.inputs, "label"))).alias("numbers")
        hashed_df = rows.select(xxhash64(*FEATURE_KEY).alias("hash"), values_col)
        return hashed_df.mapInArrow(
            _serialize_batches, "hashes binary, numbers binary"
        ).rdd.map(_deserialize_block)


def merge_summaries(
    summaries: RDD[T], combine: Callable[[T, T], T] = operator.add
) -> T:
    """Merge fixed-size summaries, using a tree reduction when there are many partitions."""
    if summaries.getNumPartitions() <= _MAX_DIRECT_RESULTS:
        return summaries.reduce(combine)
    return summaries.treeReduce(combine, depth=3)


def _repartition_and_deduplicate(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and deduplicate in a single shuffle, since duplicates share the same key."""
    deduplicated_df = rows.repartition(num_partitions, *FEATURE_KEY).dropDuplicates(
        list(FEATURE_KEY)
    )
    return deduplicated_df.sortWithinPartitions(xxhash64(*FEATURE_KEY), *FEATURE_KEY)


def _bin_blocks(
    edges: list[np.ndarray], blocks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Iterator[BinnedBatch]:
    def bin_block(hashes: np.ndarray, matrix: np.ndarray) -> BinnedBatch:
        bins = np.empty(
            (len(edges), len(hashes)), np.min_scalar_type(max(map(len, edges)))
        )
        for i, input_edges in enumerate(edges):
            bins[i] = np.searchsorted(input_edges, matrix[:, i])
        return hashes, bins, matrix[:, -1].copy()

    for group in batched(starmap(bin_block, blocks), _BLOCKS_PER_BINNED_BATCH):
        yield tuple(map(np.hstack, zip(*group, strict=True)))


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        arrays = batch["hash"].to_numpy(), to_matrix(batch["numbers"])
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], ["hashes", "numbers"]
        )


def _deserialize_block(packed: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(packed[0], np.uint64)
    return hashes, np.frombuffer(packed[1]).reshape(len(hashes), -1)
