"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
Codes are split into m segments and indexed by each. Two codes within distance m * (r + 1) - 1
differ by at most r bits in at least one segment. Each iteration increases the probe radius r by
one bit, and a query finishes once its k-th verified distance is within that bound.
The index, probes and results are all DataFrames, so neither rows nor queries need to fit in memory.
"""

import math
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    when,
)

from seriesforge.llm.skew import (
    top_ranks_per_group,
    find_hot_keys,
    can_broadcast,
    salted_join,
)
from seriesforge.workspace import materialise, materialise_as_parquet

_WORD_BITS = 64
# Widths that split a word about evenly. The widest needs at most 705,432 bitmasks per radius.
_SEGMENT_WIDTHS = (4, 8, 16, 22)


class _Segment(NamedTuple):
    word: int
    shift: int
    width: int


def sign_code(vector: Column, dimensions: int) -> Column:
    """Binarise a vector into 64-bit words, setting bit i if component i is positive."""

    def pack_word(offset: int) -> Column:
        return aggregate(
            reverse(F.slice(vector, offset + 1, _WORD_BITS)),
            lit(0).cast("long"),
            lambda bits, value: shiftleft(bits, 1).bitwiseOR((value > 0).cast("long")),
        )

    return array(*map(pack_word, range(0, dimensions, _WORD_BITS)))


def find_nearest_codes(
    rows: DataFrame,
    queries: DataFrame,
    bits: int,
    k: int,
    segment_bits: int | None = None,
) -> DataFrame:
    """Return each query's top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance``.

    Both inputs need a ``vec_id`` and a ``code`` of length ``bits``, packed into an array of 64-bit
    words; other columns are ignored. Self-matches are excluded and ties are broken by ascending id.
    If there are fewer than k candidates, all are returned. Null ids and null or malformed codes are
    dropped, and duplicate ids keep their minimum code. Segments default to about log2(rows) bits.
    """
    # Among identical codes only the k + 1 smallest ids can be returned, and one search is enough.
    codes = top_ranks_per_group(
        _filter_valid_codes(rows, bits), "code", ["vec_id"], k + 1
    ).drop("rank")
    codes = materialise_as_parquet(codes, "codes")
    query_codes = materialise_as_parquet(
        _filter_valid_codes(queries, bits), "query-codes"
    )
    ideal_bits = math.log2(max(codes.count(), 1))
    width = segment_bits or min(
        _SEGMENT_WIDTHS, key=lambda width: abs(width - ideal_bits)
    )
    if not 1 <= width <= max(_SEGMENT_WIDTHS):
        raise ValueError(f"segments have from 1 to {max(_SEGMENT_WIDTHS)} bits")

    distinct_queries = query_codes.select(col("code").alias("query")).distinct()
    neighbours = _search(codes, distinct_queries, _plan_segments(bits, width), k + 1)
    matches = salted_join(
        query_codes.toDF("query_id", "query"), neighbours, ["query"], ["query_id"]
    )
    top_k = top_ranks_per_group(
        matches.filter("vec_id <> query_id"), "query_id", ["distance", "vec_id"], k
    )
    return top_k.select("query_id", "rank", "vec_id", "distance")


def _search(
    codes: DataFrame, queries: DataFrame, segments: list[_Segment], k: int
) -> DataFrame:
    """Return the k nearest neighbours (``vec_id``, ``distance``) per distinct ``query`` code."""
    spark = codes.sparkSession
    bits = sum(segment.width for segment in segments)
    index = codes.select("vec_id", "code", inline(_segment_buckets("code", segments)))
    index = index.select("bucket", "vec_id", "code")
    hot_keys = find_hot_keys(index.groupBy("bucket").count(), ["bucket"])
    use_broadcast = can_broadcast(index)
    effective_k = min(k, codes.count())
    distance = sum(
        bit_count(col("code")[word].bitwiseXOR(col("query")[word]))
        for word in range(segments[-1].word + 1)
    )

    active_queries = queries.withColumn("bound", lit(bits))
    neighbours = None
    for radius in count():
        masks = spark.range(1 << max(segment.width for segment in segments))
        probes = _generate_probes(
            active_queries, masks.filter(bit_count("id") == radius), radius, segments
        )
        if use_broadcast:
            candidates = probes.join(broadcast(index), "bucket")
        else:
            candidates = salted_join(
                index, probes, ["bucket"], ["vec_id"], hot=hot_keys
            )
        matches = candidates.filter(distance <= col("bound"))
        matches = matches.select("query", "vec_id", distance.alias("distance"))
        combined = matches if neighbours is None else neighbours.union(matches)
        neighbours = (
            top_ranks_per_group(combined, "query", ["distance", "vec_id"], k)
            .drop("rank")
            .distinct()
        )
        neighbours = materialise_as_parquet(neighbours, "neighbours")

        kth_distance = when(F.count("*") == effective_k, F.max("distance")).alias("kth")
        bounds = active_queries.select("query").join(
            neighbours.groupBy("query").agg(kth_distance), "query", "left"
        )
        bounds = bounds.select("query", coalesce("kth", lit(bits)).alias("bound"))
        active_queries = materialise(
            bounds.filter(col("bound") >= len(segments) * (radius + 1))
        )
        if effective_k == 0 or active_queries.isEmpty():
            return neighbours


def _generate_probes(
    queries: DataFrame, masks: DataFrame, radius: int, segments: list[_Segment]
) -> DataFrame:
    """Return the buckets ``radius`` bits from each query, skipping segments its bound rules out."""
    widths = explode(lit(sorted({segment.width for segment in segments}))).alias(
        "width"
    )
    masks_by_width = masks.select("id", widths).filter("shiftright(id, width) = 0")
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_segments = queries.repartition(num_partitions, "query").select(
        "*", inline(_segment_buckets("query", segments))
    )
    active_segments = query_segments.filter(
        len(segments) * radius + col("number") <= col("bound")
    )
    probe_bucket = col("bucket").bitwiseXOR(col("id")).alias("bucket")
    return active_segments.join(broadcast(masks_by_width), "width").select(
        "query", "bound", probe_bucket
    )


def _plan_segments(bits: int, max_width: int) -> list[_Segment]:
    """Split each word as evenly as possible into segments of at most ``max_width`` bits."""
    segments = []
    for word in range(math.ceil(bits / _WORD_BITS)):
        used_bits = min(_WORD_BITS, bits - word * _WORD_BITS)
        num_segments = math.ceil(used_bits / max_width)
        boundaries = (used_bits * i // num_segments for i in range(num_segments + 1))
        segments += [
            _Segment(word, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _segment_buckets(code_col: str, segments: list[_Segment]) -> Column:
    """Return each segment's ``number``, ``width`` and a ``bucket`` key packing number and value."""

    def build_struct(segment_id: int, segment: _Segment) -> Column:
        shifted = shiftrightunsigned(col(code_col)[segment.word], segment.shift)
        bucket = shifted.bitwiseAND((1 << segment.width) - 1) + (segment_id << 32)
        width = lit(segment.width).alias("width")
        return struct(lit(segment_id).alias("number"), width, bucket.alias("bucket"))

    return array(
        *(
            build_struct(segment_id, segment)
            for segment_id, segment in enumerate(segments)
        )
    )


def _filter_valid_codes(rows: DataFrame, bits: int) -> DataFrame:
    codes = rows.select("vec_id", col("code").cast("array<bigint>"))
    is_valid = (size("code") == math.ceil(bits / _WORD_BITS)) & forall(
        "code", isnotnull
    )
    if bits % _WORD_BITS:
        last_word = try_element_at("code", lit(-1))
        is_valid &= shiftrightunsigned(last_word, bits % _WORD_BITS) == 0
    valid_df = codes.filter(col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy("vec_id").agg(F.min("code").alias("code"))
