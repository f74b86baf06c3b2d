"""Helpers for applying NumPy and Arrow functions to columns in size-limited batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from seriesforge.functions.vectors import splitmix64

BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, unless the user has already configured it.

    Splitting text into words uses many times the input's memory, so Spark's default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def apply_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF, marked nondeterministic so Catalyst evaluates it once."""
    limit_arrow_batch_size(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, return_type).asNondeterministic()(*cols)


def sanitize_text(column: str) -> Column:
    """Make text safe for Python: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def hash_seeds(count: int) -> np.ndarray:
    """Return deterministic seeds, each defining a hash function ``splitmix64(values ^ seed)``."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64))


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a bucket key, seeded by the band index."""
    keys = hash_seeds(num_bands)
    for band_values in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = splitmix64(keys ^ band_values)
    return keys
