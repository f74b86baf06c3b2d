"""Split long series into ordered chunks of roughly equal size to mitigate data skew.

A window partitioned by station sends a station with a third of all rows to a single task. Random
salting would break its ordering, and fixed time buckets fail on bursty data, so rows are salted by
range, with boundaries taken from a sample. The sample affects only load balancing, never results.
Series of typical length are not split.

Chunks can optionally overlap. Each then also receives a copy of the rows just beyond its
boundaries, so that a fixed-size row window can be computed entirely within the chunk.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    explode,
    expr,
    from_json,
    get,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from seriesforge.functions.projection import aggregate, evaluate_once
from seriesforge.workspace import materialise

CHUNK = "_chunk"
LONG_SERIES_ROWS_SETTING = "spark.seriesforge.longSeriesRows"

_DEFAULT_LONG_SERIES_ROWS = 32_768
_TASK_ROWS = 250_000
_PREFERRED_MAX_CHUNK_ROWS = _TASK_ROWS // 8
_CHUNKS_PER_PARTITION = 8
# Together these cap the collected sample at about a million keys, regardless of data size.
_MAX_CHUNKS = 32_768
_SAMPLES_PER_CHUNK = 32
# Overlaps use a denser sample that stays on the executors. Higher density replicates fewer rows.
_DENSE_SAMPLES_PER_CHUNK = 128


def get_long_series_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a series is always processed by a single task."""
    return int(spark.conf.get(LONG_SERIES_ROWS_SETTING, str(_DEFAULT_LONG_SERIES_ROWS)))


def repartition_by_row_count(
    rows: DataFrame, by: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition so that task count, rather than task size, grows with the estimated ``row_count``.

    By default, Spark uses at most its configured shuffle partitions and coalesces them by
    compressed size, which is a poor estimate of the memory needed to aggregate and sort them.
    """
    if row_count <= _TASK_ROWS:
        return rows.repartition(*by)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(row_count / _TASK_ROWS / cores), *by)


@dataclass(frozen=True)
class ChunkBoundaries:
    """Boundaries that split each series, identified by ``key``, on its non-null ``order`` columns.

    Without a key, all rows form one series. A row's sort key is its key and order values.
    ``cuts`` holds the boundaries, each the sort key of a chunk's first row. ``crowded`` flags a hot
    sort key that accounts for a large part of a chunk. ``row_count`` is the number of rows the
    boundaries were planned for. For overlapping chunks, ``margins`` holds the first and last sort
    key shared across each boundary, both at least ``overlap`` distinct sort keys away from it.
    """

    key: str | None
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    crowded: bool = False
    row_count: int = 0
    overlap: int = 0
    margins: tuple[tuple[tuple, tuple], ...] = ()

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        key: str | None,
        order: Sequence[str],
        row_count: int | None = None,
        sample_fraction: float = 1.0,
    ) -> ChunkBoundaries:
        """Compute chunk boundaries, reading only the key and order columns.

        ``rows`` may be a random sample, drawn at ``sample_fraction``, of the ``row_count`` rows to split.
        """
        total = rows.count() if row_count is None else row_count
        unsplit_plan = cls(key, tuple(order), row_count=total)
        chunk_size = _target_chunk_rows(rows.sparkSession, total)
        split_threshold = (
            max(chunk_size, get_long_series_threshold(rows.sparkSession))
            if key
            else chunk_size
        )
        if total <= split_threshold:
            return unsplit_plan

        step = min(_SAMPLES_PER_CHUNK, chunk_size)
        sample_df = rows.select(*unsplit_plan.columns).sample(
            step / chunk_size / sample_fraction, seed=0
        )
        sample = sorted(map(tuple, sample_df.collect()))
        boundaries = set()
        for _, series in groupby(sample, lambda sort_key: sort_key[0] if key else None):
            sort_keys = list(series)
            if len(sort_keys) * chunk_size / step > split_threshold:
                boundaries.update(sort_keys[step::step])
        has_hot_key = any(
            a == b for a, b in zip(sample, sample[step // 2 + 1 :], strict=False)
        )
        return cls(
            key, unsplit_plan.order, tuple(sorted(boundaries)), has_hot_key, total
        )

    @classmethod
    def plan_overlapping(
        cls, rows: DataFrame, key: str, order: Sequence[str], overlap: int
    ) -> ChunkBoundaries:
        """Plan chunks that extend ``overlap`` distinct sort keys beyond their boundaries.

        A single scan counts the rows and samples them densely enough for the smallest chunk size.
        """
        sample_fraction = min(
            1.0, _DENSE_SAMPLES_PER_CHUNK / _target_chunk_rows(rows.sparkSession, 0)
        )
        observation = Observation()
        sort_keys_df = rows.select(key, *order).observe(
            observation, expr("count(*) AS rows")
        )
        # ``plan`` subsamples this sample, so use a different seed to avoid correlated draws.
        sample_df = materialise(
            sort_keys_df.sample(sample_fraction, seed=1).dropna(subset=[key])
        )
        chunks = cls.plan(
            sample_df, key, order, observation.get["rows"], sample_fraction
        )
        return chunks._with_margins(sample_df, overlap) if chunks.cuts else chunks

    @property
    def columns(self) -> tuple[str, ...]:
        """The sort key columns that define a boundary."""
        return self.order if self.key is None else (self.key, *self.order)

    @property
    def partition(self) -> tuple[str, ...]:
        """Partition columns for keyed series. Omits a constant chunk column to avoid extra shuffles."""
        return (self.key, CHUNK) if self.cuts else (self.key,)

    @property
    def is_cut(self) -> str:
        """A SQL predicate matching rows whose series has more than one chunk."""
        if not self.cuts or self.key is None:
            return str(bool(self.cuts))
        return f"{self.key} IN ({', '.join(map(repr, sorted({boundary[0] for boundary in self.cuts})))})"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the chunk ID column if missing: the number of boundaries at or before each row.

        Uses a binary search, unrolled into one compiled step per bit of the ID.
        """
        if CHUNK in rows.columns:
            return rows
        chunked_df = rows.selectExpr("*", f"0 AS {CHUNK}")
        if not self.cuts:
            return chunked_df
        chunked_df = chunked_df.withColumn("_cuts", self._literal(self.cuts, rows))
        for bit in reversed(range(len(self.cuts).bit_length())):
            boundary_reached = f"struct({', '.join(self.columns)}) >= get(_cuts, {CHUNK} + {2**bit - 1})"
            chunk_expr = evaluate_once(f"{CHUNK} + IF({boundary_reached}, {2**bit}, 0)")
            chunked_df = chunked_df.selectExpr(
                f"* EXCEPT ({CHUNK})", f"{chunk_expr} AS {CHUNK}"
            )
        return chunked_df.drop("_cuts")

    def gather(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Deduplicate the rows and repartition them by chunk.

        Normally both steps and any subsequent window share one shuffle. With a hot sort key,
        duplicates are removed first in a separate shuffle, which combines them map-side.
        """
        rows = self.assign(rows)
        row_count = self.row_count
        if self.margins:
            # Leave headroom: replicated rows enlarge the chunks, and a task may receive several.
            rows = self._with_copies(rows)
            row_count = 2 * row_count
        if self.crowded:
            return repartition_by_row_count(
                deduplicate(rows), self.partition, row_count
            )
        return deduplicate(repartition_by_row_count(rows, self.partition, row_count))

    def without_copies(self, rows: DataFrame) -> DataFrame:
        """Drop replicated overlap rows, keeping only rows within their own chunk's boundaries."""
        boundaries = self._literal(self.cuts, rows)
        sort_key = struct(*self.columns)
        chunk = col(CHUNK)
        is_copy = (sort_key < get(boundaries, chunk - 1)) | (
            sort_key >= get(boundaries, chunk)
        )
        return rows.filter(~is_copy.eqNullSafe(True))

    def _with_margins(self, sample_df: DataFrame, overlap: int) -> ChunkBoundaries:
        """Set the margins ``overlap`` sampled sort keys from each boundary.

        The full data has at least as many sort keys in that range. If a series' last chunk is too
        short, it is merged into the previous one. If any other chunk is too short, for example
        because of hot keys, the plan is returned unchanged, without overlap.
        """
        sampled_keys_df = aggregate(
            self.assign(sample_df.filter(self.is_cut)),
            self.partition,
            {"known": f"sort_array(collect_set(struct({', '.join(self.columns)})))"},
        ).filter(f"size(known) >= {overlap}")
        endpoints_df = sampled_keys_df.select(
            *self.partition, element_at("known", overlap), element_at("known", -overlap)
        )
        head_end, tail_start = {}, {}
        for key, chunk, head, tail in endpoints_df.collect():
            head_end[key, chunk], tail_start[key, chunk] = tuple(head), tuple(tail)

        last_boundaries = {boundary[0]: boundary for boundary in self.cuts}
        margins = {}
        for chunk, boundary in enumerate(self.cuts):
            margin = tail_start.get((boundary[0], chunk)), head_end.get(
                (boundary[0], chunk + 1)
            )
            if all(margin):
                margins[boundary] = margin
            elif boundary != last_boundaries[boundary[0]]:
                return self
        return replace(
            self, cuts=tuple(margins), overlap=overlap, margins=tuple(margins.values())
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        """Replicate rows within a boundary's margins to the adjacent chunk."""
        starts, ends = (
            self._literal(endpoints, rows)
            for endpoints in zip(*self.margins, strict=True)
        )
        sort_key = struct(*self.columns)
        chunk = col(CHUNK)
        first_chunk = when(sort_key <= get(ends, chunk - 1), chunk - 1).otherwise(chunk)
        last_chunk = when(sort_key >= get(starts, chunk), chunk + 1).otherwise(chunk)
        return rows.withColumn(CHUNK, explode(sequence(first_chunk, last_chunk)))

    def _literal(self, sort_keys: Sequence[tuple], rows: DataFrame) -> Column:
        records = [
            dict(zip(self.columns, sort_key, strict=True)) for sort_key in sort_keys
        ]
        array_type = ArrayType(rows.select(*self.columns).schema)
        return from_json(lit(json.dumps(records, default=str)), array_type)


def _target_chunk_rows(spark: SparkSession, total: int) -> int:
    """Return the target chunk size. Hash partitioning balances only with several chunks per partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    balanced_size = (
        max(total // num_partitions, get_long_series_threshold(spark))
        // _CHUNKS_PER_PARTITION
    )
    return max(
        1, min(balanced_size, _PREFERRED_MAX_CHUNK_ROWS), math.ceil(total / _MAX_CHUNKS)
    )
