"""Join and ranking helpers that keep partitions balanced when keys are heavily skewed."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from seriesforge.operators.joins import max_broadcast_rows

_ROWS_PER_SALT_BUCKET = 128
_MAX_SALT_BUCKETS = 4096
# Only the most frequent keys are salted. Any other key holds fewer than 1 in 2,000 rows.
_MAX_SALTED_KEYS = 2_000

# Maps a salt bucket count (a power of two) to the hashes of the keys that use that count.
HotKeys = dict[int, list[int]]


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the most frequent keys, given one row per key with its ``count``."""
    frequent_keys = key_counts.filter(col("count") >= 2 * _ROWS_PER_SALT_BUCKET).select(
        xxhash64(*keys), "count"
    )
    hot = defaultdict(list)
    for key_hash, count in (
        frequent_keys.orderBy(desc("count")).limit(_MAX_SALTED_KEYS).collect()
    ):
        hot[
            min(
                1 << (count // _ROWS_PER_SALT_BUCKET - 1).bit_length(),
                _MAX_SALT_BUCKETS,
            )
        ].append(key_hash)
    return hot


def with_salt(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Add the key's salt bucket count (``_slices``) and a salt (``_slice``) from ``salt_cols``."""
    salt = pmod(xxhash64(*salt_cols), "_slices")
    return _with_salt_bucket_count(df, keys, hot).withColumn("_slice", salt)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table that has few rows per key.

    Rows with a hot key are salted by a hash of ``salt_cols``, and their lookup rows are replicated
    for each salt value. Pass ``hot`` from ``find_hot_keys`` to avoid counting the keys of ``df``.
    """
    if hot is None:
        hot = find_hot_keys(df.groupBy(*keys).count(), keys)
    salted = with_salt(df, keys, salt_cols, hot).drop("_slices")
    all_salts = explode(sequence(lit(0).cast("long"), col("_slices") - 1))
    replicated = (
        _with_salt_bucket_count(lookup, keys, hot)
        .withColumn("_slice", all_salts)
        .drop("_slices")
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Broadcast-join a narrow, materialised lookup if small enough, else use ``salted_join``."""
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_cols, how, hot)


def can_broadcast(df: DataFrame) -> bool:
    """Count a narrow, materialised DataFrame to check whether it fits the broadcast row limit."""
    return df.count() <= max_broadcast_rows(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame if small enough, avoiding a shuffle in a non-skewed join."""
    return broadcast(df) if can_broadcast(df) else df


def top_ranks_per_group(
    df: DataFrame, group_col: str, order: Sequence[str | Column], limit: int
) -> DataFrame:
    """Add a dense ``rank`` within each group and keep the rows ranked up to ``limit``.

    For limits below 1,000, Spark applies the limit in every task before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _with_salt_bucket_count(
    df: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    cases = (
        when(
            expr(f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in hashes)})"),
            bucket_count,
        )
        for bucket_count, hashes in hot.items()
    )
    return df.withColumn("_slices", coalesce(*cases, lit(1)).cast("long"))
