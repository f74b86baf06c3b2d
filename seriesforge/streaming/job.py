"""Base class for checkpointed streaming jobs with exactly-once writes to a keyed table."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesforge.sources.tables import stream_table
from seriesforge.storage.keyed_table import BatchId, KeyedTable, TableSpec
from seriesforge.workspace import new_folder


class StreamJob(ABC):
    """Streams the landing tables in ``data_dir`` into a keyed table under ``folder``.

    The checkpoint is also stored under ``folder``, so a job recreated with that path resumes where
    the last one stopped. The table commits each batch id with its rows and ignores replayed batches.
    If the checkpoint is lost or replaced, the write fails instead of silently skipping rows.
    """

    spec: ClassVar[TableSpec]
    output_mode: ClassVar[str] = "append"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        folder: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder or new_folder(spark, self.spec.name)
        self.table = KeyedTable.get_or_create(spark, self.folder, self.spec)
        self.checkpoint = f"{self.folder}/checkpoints/{self.spec.name}"
        self._files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the target table."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.table.read()

    def follow(self, table_name: str) -> DataFrame:
        """Read a landing table as a stream."""
        return stream_table(
            self.spark, self.data_dir, table_name, self._files_per_batch
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._write_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _write_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.table.refresh()
        self.write(batch_df, BatchId(query_id, batch_number))
