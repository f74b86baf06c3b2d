"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="seriesforge-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output location."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage with a checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared folder. It is removed when the application ends."""
    folder = new_folder(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialise_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialise``, but write Parquet for compression, pruning and size statistics."""
    folder = f"{scratch_folder(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
