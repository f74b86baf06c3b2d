"""A Parquet table with a primary key and upserts, for clusters without a lakehouse format.

The table is partitioned by event date, and each commit lists every partition's active directory.
An upsert rewrites only the affected partitions, and a read is a plain scan of the requested ones.
A given key must therefore always have the same event date.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from seriesforge.functions.clock import in_period
from seriesforge.operators.latest import keep_latest
from seriesforge.session import create_local_df
from seriesforge.storage.commits import Commit, CommitLog
from seriesforge.workspace import materialise

_DATE_COLUMN = "event_date"
# The single partition of a table with no event time column. It sorts after all dates.
_NULL_DATE_PARTITION = "none"
_TASK_COLUMN = "_task"
_FILE_ROWS = 2_000_000
# Tasks that aggregate while writing hold about three copies of each row, so they get fewer rows.
_COMBINING_TASKS_PER_CORE = 4
_MIN_COMBINED_ROWS = 50_000
_MAX_COMBINED_ROWS = 250_000
# Skewed partitions with less than this fraction of the rows do not justify an extra full pass.
_SKEW_THRESHOLD = 0.02


class SchemaMismatchError(ValueError):
    """Raised when column names and types do not exactly match the target schema."""


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint has changed, so its batch ids refer to different data."""


def require_schema(rows: DataFrame, expected: StructType) -> DataFrame:
    """Validate column names and types against ``expected`` and select the columns in its order."""
    actual, required = (
        {field.simpleString() for field in schema} for schema in (rows.schema, expected)
    )
    if actual != required:
        raise SchemaMismatchError(
            f"missing {sorted(required - actual)}, unexpected {sorted(actual - required)}"
        )
    return rows.selectExpr(*expected.names)


@dataclass(frozen=True)
class TableSpec:
    """Immutable metadata stored with a table. A schema change requires a new version."""

    name: str
    schema: str
    key: tuple[str, ...]
    event_time: str | None = None
    version: int = 1


class BatchId(NamedTuple):
    """Identifies a micro-batch by the query id and batch number in its checkpoint."""

    query: str
    number: int


class UpsertResult(NamedTuple):
    """The upserted rows and their count per date partition."""

    rows: DataFrame
    dates: dict[str, int]

    @property
    def count(self) -> int:
        """The total number of upserted rows."""
        return sum(self.dates.values())


class KeyedTable:
    """A snapshot of a named, versioned table under a root directory, taken when it is opened.

    The snapshot reflects its own writes. If another job has committed since, the next write raises
    ``ConcurrentWriteError``, so rows derived from a stale read are never committed.
    """

    def __init__(self, spark: SparkSession, commits: CommitLog, base: Commit):
        stored_spec = base.content["spec"]
        self.spark = spark
        self.spec = TableSpec(**{**stored_spec, "key": tuple(stored_spec["key"])})
        self.schema = StructType.fromDDL(self.spec.schema)
        self._commits = commits
        self._base = base

    @classmethod
    def find(
        cls, spark: SparkSession, root: str, name: str, version: int = 1
    ) -> KeyedTable | None:
        """Open a table by name and version, or return ``None`` if it does not exist."""
        commits = CommitLog(spark, _table_path(root, name, version))
        latest = commits.latest()
        return cls(spark, commits, latest) if latest.number else None

    @classmethod
    def get_or_create(
        cls, spark: SparkSession, root: str, spec: TableSpec
    ) -> KeyedTable:
        """Return the existing table with this name and version unchanged, or create an empty one."""
        commits = CommitLog(spark, _table_path(root, spec.name, spec.version))
        latest = commits.latest()
        if not latest.number:
            latest = commits.append(latest, {"spec": asdict(spec), "folders": {}})
        return cls(spark, commits, latest)

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit to pick up writes from other jobs."""
        self._base = self._commits.latest()

    def is_empty(self) -> bool:
        """Return whether the table has no committed rows."""
        return not self._base.folders

    def end(self) -> datetime:
        """Return the midnight after the latest event time. The table must not be empty."""
        return datetime.fromisoformat(max(self._base.folders)) + timedelta(days=1)

    def read(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> DataFrame:
        """Read one row per key, optionally in a time range. Later writes do not affect the result."""
        first = (since or datetime.min).date().isoformat()
        last = (
            (before - timedelta.resolution).date().isoformat()
            if before
            else _NULL_DATE_PARTITION
        )
        dates = {day for day in self._base.folders if first <= day <= last}
        return self._scan(dates).filter(in_period(self.spec.event_time, since, before))

    def read_back(self, result: UpsertResult) -> DataFrame:
        """Read the stored rows that match the keys of an upsert."""
        key = list(self.spec.key)
        matched_df = self._scan(result.dates).join(
            result.rows.select(*key), key, "left_semi"
        )
        return matched_df.select(*self.schema.names)

    def upsert(
        self,
        rows: DataFrame,
        batch_id: BatchId | None = None,
        latest_by: Sequence[str] = (),
    ) -> UpsertResult | None:
        """Insert rows, fully replacing existing rows with the same key.

        The input is deduplicated by key, keeping the row with the greatest values in the extra
        ``latest_by`` columns. Without them, rows that share a key are assumed to be identical.
        Streaming callers pass a ``batch_id``, which is committed together with the rows; a replayed
        batch writes nothing and returns ``None``.
        """
        require_schema(rows.drop(*latest_by), self.schema)
        key = list(self.spec.key)
        deduped_df = (
            keep_latest(rows, key, latest_by) if latest_by else rows.dropDuplicates(key)
        )

        def replace_by_key(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return target_df.join(source_df.select(*key), key, "left_anti").unionByName(
                source_df
            )

        return self._rewrite(
            deduped_df.select(*self.schema.names), replace_by_key, batch_id
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
        few_repeats: bool = False,
    ) -> None:
        """Aggregate incoming rows with the existing rows that have the same keys.

        ``combine`` reduces rows of the table's schema to one per key. If it is associative and
        commutative, the result does not depend on how the input is batched.

        Set ``few_repeats`` when duplicate keys are rare, so aggregation removes too few rows to
        justify separate shuffles. It then reuses the write shuffle, and ``combine`` must group by
        the key plus any columns that are not in the table's schema.
        """
        if few_repeats:
            source_df = require_schema(rows, self.schema)
            self._rewrite(
                source_df, lambda old, new: old.unionByName(new), batch_id, combine
            )
        else:
            source_df = require_schema(combine(rows), self.schema)
            self._rewrite(
                source_df, lambda old, new: combine(old.unionByName(new)), batch_id
            )

    def _rewrite(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> UpsertResult | None:
        if batch_id is not None and self._is_replay(batch_id):
            return None
        rows = materialise(rows)
        rows, dates = (
            self._uncrowded(rows, combine) if combine else (rows, self._sizes(rows))
        )
        folders = self._base.folders
        if dates:
            merged_df, sizes = rows, dates
            if folders.keys() & dates:
                merged_df = merge_fn(self._scan(dates), rows)
                sizes = {
                    day: folders.get(day, ("", 0))[1] + size
                    for day, size in dates.items()
                }
                # These estimates include replaced rows. Recount to stop the file count inflating.
                if max(sizes.values()) > (
                    _MIN_COMBINED_ROWS if combine else _FILE_ROWS
                ):
                    sizes = self._sizes(merged_df)
            if combine:
                folders |= self._write(
                    self._combined_by_file(merged_df, sizes, combine), sizes
                )
            else:
                folders |= self._write(self._by_file(merged_df, sizes), sizes)
        content = self._base.content | {"folders": folders}
        if batch_id is not None:
            content["batch_id"] = batch_id
        self._base = self._commits.append(self._base, content)
        return UpsertResult(rows, dates)

    def _uncrowded(
        self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Pre-aggregate dates with many duplicate keys and return the rows and per-date counts.

        Map-side aggregation avoids sending every row of a hot key to a single task.
        """
        distinct_keys_expr = (
            f"approx_count_distinct(xxhash64({', '.join(self.spec.key)}))"
        )
        counts = self._sizes(rows, f"struct(count(*), {distinct_keys_expr})")
        sizes = {day: size for day, (size, _) in counts.items()}
        skewed = [
            day
            for day, (size, keys) in counts.items()
            if size - keys > min(keys, _FILE_ROWS)
        ]
        if sum(map(sizes.get, skewed)) <= min(
            _SKEW_THRESHOLD * sum(sizes.values()), _FILE_ROWS
        ):
            return rows, sizes
        combined_df = materialise(combine(rows.filter(self._date().isin(skewed))))
        non_skewed_df = rows.filter(self._date().isin(sizes.keys() - skewed))
        return non_skewed_df.unionByName(combined_df), sizes | self._sizes(combined_df)

    def _is_replay(self, batch_id: BatchId) -> bool:
        last = BatchId(*self._base.content.get("batch_id", (batch_id.query, -1)))
        if last.query != batch_id.query:
            raise CheckpointMismatchError(
                f"{self._commits.folder} was fed by query {last.query}, not {batch_id.query}: "
                "restore that query's checkpoint, or start the stream with a new table"
            )
        return batch_id.number <= last.number

    def _by_file(self, rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """Repartition by date, splitting large dates into buckets by key hash."""
        num_files = {day: math.ceil(size / _FILE_ROWS) for day, size in sizes.items()}
        cases = (
            when(col(_DATE_COLUMN) == day, n) for day, n in num_files.items() if n > 1
        )
        buckets = coalesce(*cases, lit(1))
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(
            sum(num_files.values()),
            max(num_cores, 2 * sum(sizes.values()) // _FILE_ROWS),
        )
        df = rows.select(*self.schema.names, self._date())
        return df.repartition(
            num_tasks, _DATE_COLUMN, pmod(xxhash64(*self.spec.key), buckets)
        )

    def _combined_by_file(
        self,
        rows: DataFrame,
        sizes: dict[str, int],
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Repartition by date and aggregate by key in a single shuffle.

        Dates are assigned consecutive offset ranges, which are split evenly across tasks. A row's
        offset within its date comes from its key hash, so rows with the same key are co-located.
        """
        total = sum(sizes.values())
        num_cores = self.spark.sparkContext.defaultParallelism
        target_rows = math.ceil(total / num_cores / _COMBINING_TASKS_PER_CORE)
        rows_per_task = min(max(target_rows, _MIN_COMBINED_ROWS), _MAX_COMBINED_ROWS)
        range_entries = ", ".join(
            f"'{day}', struct({end - size}L AS start, {size}L AS size)"
            for (day, size), end in zip(
                sizes.items(), accumulate(sizes.values()), strict=True
            )
        )
        offset_range = expr(f"map({range_entries})")[self._date()]
        offset = offset_range["start"] + pmod(
            xxhash64(*self.spec.key), offset_range["size"]
        )
        df = rows.withColumn(_TASK_COLUMN, (offset / rows_per_task).cast("int"))
        combined_df = combine(
            df.repartitionById(math.ceil(total / rows_per_task), _TASK_COLUMN)
        )
        return require_schema(combined_df.drop(_TASK_COLUMN), self.schema).select(
            "*", self._date()
        )

    def _write(
        self, df: DataFrame, sizes: dict[str, int]
    ) -> dict[str, tuple[str, int]]:
        """Write complete date partitions. ``sizes`` holds upper bounds on their row counts."""
        name = self._commits.new_name()
        df.write.partitionBy(_DATE_COLUMN).parquet(self._commits.data_path(name))
        return {day: (name, size) for day, size in sizes.items()}

    def _sizes(self, rows: DataFrame, agg_expr: str = "count(*)") -> dict[str, Any]:
        return dict(rows.groupBy(self._date()).agg(expr(agg_expr)).collect())

    def _scan(self, dates: Collection[str]) -> DataFrame:
        paths = [
            f"{self._commits.data_path(name)}/{_DATE_COLUMN}={day}"
            for day, (name, _) in self._base.folders.items()
            if day in dates
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _date(self) -> Column:
        day = expr(f"string(date({self.spec.event_time or 'NULL'}))")
        return coalesce(day, lit(_NULL_DATE_PARTITION)).alias(_DATE_COLUMN)


def _table_path(root: str, name: str, version: int) -> str:
    return f"{root}/tables/{name}/v{version}"
