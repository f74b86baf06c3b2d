"""A log of sequentially numbered commit files that tracks the active data directories."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. Nothing was changed, so the job is safe to retry."""


class Commit(NamedTuple):
    """A commit's number and content. Number 0 represents an empty commit log."""

    number: int
    content: dict[str, Any]

    @property
    def folders(self) -> dict[str, tuple[str, int]]:
        """Each active partition's data directory name and an upper bound on its row count."""
        return dict(self.content.get("folders", {}))


class CommitLog:
    """Manages the commits and data directories under one Hadoop-compatible file system path."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> Commit:
        """Return the latest commit. Numbers are contiguous, so binary search avoids listing files."""
        low, high = 0, 1
        while self._files.exists(self._commit_file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._commit_file(mid)):
                low = mid
            else:
                high = mid
        return Commit(low, self._read(low) if low else {})

    def append(self, parent: Commit, content: dict[str, Any]) -> Commit:
        """Atomically append the commit that follows ``parent``."""
        target = self._commit_file(parent.number + 1)
        temp_path = self._path(f"{self.folder}/_commits/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise ConcurrentWriteError(
                f"{self.folder} already has commit {parent.number + 1}"
            )
        return Commit(parent.number + 1, content)

    def new_name(self) -> str:
        """Generate a name for a new data directory, which stays invisible until it is committed."""
        return uuid.uuid4().hex

    def data_path(self, name: str) -> str:
        """Return a data directory's path. Spark and Hive skip underscore-prefixed directories."""
        return f"{self.folder}/_data/{name}"

    def expose(self, name: str, path: str) -> None:
        """Move a data directory to ``path``, retaining existing data as an unreferenced directory."""
        moves = [(self.data_path(name), path)]
        if self._files.exists(self._path(path)):
            moves.insert(0, (path, self.data_path(self.new_name())))
        for source, target in moves:
            if not self._files.rename(self._path(source), self._path(target)):
                raise ConcurrentWriteError(f"{source} could not be renamed to {target}")

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest commit, for a retention job to expire.

        They were superseded or orphaned by an interrupted job. Recent ones may still be in use.
        """
        referenced = {name for name, _ in self.latest().folders.values()}
        statuses = self._files.globStatus(self._path(self.data_path("*")))
        names = sorted(status.getPath().getName() for status in statuses)
        return [self.data_path(name) for name in names if name not in referenced]

    def _commit_file(self, number: int) -> Any:
        return self._path(f"{self.folder}/_commits/{number:010d}.json")

    def _read(self, number: int) -> dict[str, Any]:
        stream = self._files.open(self._commit_file(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
